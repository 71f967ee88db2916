"""Calendar parts on edge-case epochs, in any session time zone."""

import pytest
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal

# (epoch, dayOfWeek, dayOfMonth, weekOfMonth, timeOfDay, year) for dates whose answers are known.
EDGE_CASES = [
    (-1, 4, 31, 5, 2359, 1969),
    (0, 5, 1, 1, 0, 1970),
    (1577836799, 3, 31, 5, 2359, 2019),
    (1577836800, 4, 1, 1, 0, 2020),
    (1582979696, 7, 29, 5, 1234, 2020),
    (1596240000, 7, 1, 1, 0, 2020),
    (1596326400, 1, 2, 2, 0, 2020),
    (1598832300, 2, 31, 6, 5, 2020),
    (2147483648, 3, 19, 4, 314, 2038),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_edge_cases_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e,) for e, *_ in EDGE_CASES] + [(None,)], "t long")
        out = df.select("t", *[c.alias(n) for n, c in cal.calendar_columns("t", cal.ALL_PARTS).items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = {r.t: r for r in out}
    for epoch, dow, dom, wom, tod, yr in EDGE_CASES:
        r = got[epoch]
        assert (r.dayOfWeek, r.dayOfMonth, r.weekOfMonth, r.timeOfDay, r.year) == (dow, dom, wom, tod, yr), epoch
    assert all(v is None for k, v in got[None].asDict().items())


def test_week_of_month_on_every_day_matches_the_sunday_rule(spark):
    days = spark.range(0, 366 * 8).select((F.lit(1577836800) + F.col("id") * 86400).alias("t"))
    rows = days.select(
        cal.week_of_month("t").alias("w"), cal.day_of_month("t").alias("d"), cal.day_of_week("t").alias("dow")
    ).collect()
    # Walk the calendar: the week number rises after every Saturday and resets on the 1st.
    week = None
    for r in rows:
        if r.d == 1:
            week = 1
        elif r.dow == 1:
            week += 1
        assert r.w == week


def test_no_python_in_the_plan(spark):
    df = spark.range(5).select(*cal.calendar_columns(F.col("id")).values())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
