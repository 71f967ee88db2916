"""The single-step jobs, the drift report and the hourly lags on a few readings with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.plans import readings, steps

# Made-up readings: 2020-08-01 00:00 UTC was a Saturday. Reading 2 came twice, 3 has no time, 4 no occupancy.
DAY = 1596240000
ROWS = [
    (1, DAY, 1000, 10.0, DAY + 60),
    (2, DAY + 3600, 1000, 30.0, DAY + 3700),
    (2, DAY + 3600, 1000, 30.0, DAY + 3700),
    (3, None, 1001, 5.0, DAY),
    (4, DAY + 86400, 1001, float("nan"), DAY + 86500),
    (5, DAY + 3660, 1000, 50.0, DAY + 3700),
    (6, DAY + 90000, 1000, 7.0, DAY + 90000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = spark.createDataFrame(ROWS, "reading_id long, processing_time long, carpark_id int, slot_occupancy double, t long")
    rows.select("reading_id", "processing_time", "carpark_id", "slot_occupancy", F.timestamp_seconds("t").alias("received_at")).write.parquet(f"{path}/observations.parquet")
    return path


FIRST = [1000.0, 7.0, 1.0, 1.0, 2020.0, 8.0, 0.0, 0.0, 0.0]


def by_id(df):
    return {r.reading_id: r for r in df.collect()}


def test_projections(spark, folder):
    assert FIRST in [[float(x) for x in r] for r in steps.select_columns(spark, folder).dropna().collect()]
    assert steps.drop_columns(spark, folder).columns == ["reading_id", "carpark_id", "slot_occupancy"]
    assert {i: r.label for i, r in by_id(steps.rename_label(spark, folder)).items()} == {1: 10.0, 2: 30.0, 5: 50.0, 6: 7.0}
    split = by_id(steps.feature_label_split(spark, folder))
    assert (sorted(split[1].features), split[1].label, len(split)) == ([1000.0, float(DAY)], 10.0, 4)


def test_feature_vectors(spark, folder):
    assembled, arrays = by_id(steps.assemble_features(spark, folder)), by_id(steps.feature_array(spark, folder))
    assert assembled[1].features == arrays[1].features == FIRST and assembled[1].label == 10.0
    assert arrays[6].features == [1000.0, 1.0, 2.0, 2.0, 2020.0, 8.0, 1.0, 0.0, 0.0]


def test_preview_and_refined_features(spark, folder):
    assert [r.reading_id for r in steps.preview(spark, folder, 3).collect()] == [1, 2, 3]
    assert [r.reading_id for r in readings.preview_rows(spark, folder, 4).collect()] == [1, 2, 3, 4]
    refined = by_id(steps.refined_features(spark, folder))
    assert (refined[5].dayOfWeek, refined[5].year, refined[5].month, refined[5].timeOfDay) == (7, 2020, 8, 101)


def test_csv_steps_keep_every_reading(spark, folder):
    assert {(r["processing-time"], r.carparkID) for r in steps.csv_sink(spark, folder).collect()} == {(t, c) for _, t, c, _, _ in ROWS}
    scanned = steps.csv_scan_timestamps(spark, folder)
    times = by_id(scanned.select("reading_id", F.unix_seconds("processing_time").alias("t")))
    assert {i: r.t for i, r in times.items()} == {i: t for i, t, *_ in ROWS}
    # Scanned timestamps go into the calendar stage as they are.
    parts = by_id(cal.with_calendar(scanned, "processing_time"))
    assert (parts[6].dayOfWeek, parts[6].hour, parts[3].hour) == (1, 1, None)
    same = scanned.select(cal.epoch_to_timestamp("processing_time").alias("x"), "processing_time")
    assert same.filter("not (x <=> processing_time)").count() == 0


def test_hourly_lags(spark, folder):
    got = {r.start: r for r in readings.hourly_lag_training_set(spark, folder).withColumn("start", F.unix_seconds("hour_start")).collect()}
    facts = lambda r: (r.readings, r.occupancy, r.lag_1h, r.lag_24h, r.lag_168h)
    assert {k: facts(r) for k, r in got.items()} == {
        DAY: (1, 10.0, None, None, None),
        DAY + 3600: (2, 40.0, 10.0, None, None),
        DAY + 90000: (1, 7.0, None, 40.0, None),
    }


def test_drift_report(spark, folder):
    row = readings.scoring_drift_report(spark, folder, "2020-08-02 00:00:00").first()
    train = {i: y for i, _, _, y, _ in ROWS if i in (1, 2, 5) and not _is_test(i)}
    usual = sum(train.values()) / len(train)
    assert (row.carpark_id, row.recent_readings, row.observed_mean) == (1000, 1, 7.0)
    assert math.isclose(row.expected_mean, usual) and math.isclose(row.recent_mse, (7 - usual) ** 2)


def _is_test(reading_id):
    import hashlib

    return int(hashlib.md5(f"42:{reading_id}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32
