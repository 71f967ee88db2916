"""Physical plans: filters reach the Parquet scan, columns are pruned, lookups broadcast, no stray Python."""

import os

from parkcast.plans import readings, steps
from tests.support import data_root


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    # Show scan metadata (pushed filters, read schema) in full.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _folder():
    return os.path.join(data_root(), "sf0.001")


def test_reading_checks_are_pushed_into_the_scan(spark):
    plan = _plan(readings.hour_of_week_profile(spark, _folder()))
    pushed = plan[plan.index("PushedFilters: ") :].split("]")[0]
    for f in (
        "IsNotNull(carpark_id)",
        "IsNotNull(processing_time)",
        "GreaterThanOrEqual(processing_time,946684800)",
        "GreaterThanOrEqual(slot_occupancy,0.0)",
        "LessThan(slot_occupancy,65535.0)",
    ):
        assert f in pushed


def test_only_needed_columns_are_read(spark):
    plan = _plan(readings.daily_reading_counts(spark, _folder()))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "received_at" not in schema and "reading_id" in schema


def test_calendar_features_stay_in_the_jvm(spark):
    plan = _plan(steps.calendar_features(spark, _folder()))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_lookups_are_broadcast(spark):
    df = readings.profile_baseline_mse(spark, _folder())
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
