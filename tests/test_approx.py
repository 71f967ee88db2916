"""Approximate summaries against brute-force answers computed from the collected rows."""

import bisect
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.functions.quality import received_epoch, time_in_range
from parkcast.plans import readings
from parkcast.sources import tables
from tests.support import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _rank_ok(sorted_vals, v, q, tol):
    target = math.ceil(q * len(sorted_vals))
    lo = bisect.bisect_left(sorted_vals, v) + 1
    hi = bisect.bisect_right(sorted_vals, v)
    return lo <= hi and lo - tol <= target <= hi + tol


def test_occupancy_quantiles_are_within_one_percent_of_rank(spark, folder):
    values = {}
    for r in readings.clean_readings(spark, folder).select("carpark_id", "slot_occupancy").collect():
        values.setdefault(r.carpark_id, []).append(r.slot_occupancy)
    out = readings.approx_occupancy_quantiles(spark, folder).collect()
    assert {r.carpark_id for r in out} == set(values)
    for r in out:
        s = sorted(values[r.carpark_id])
        assert r.readings == len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(s, v, q, max(1, 0.01 * len(s)))


def test_arrival_delay_quantiles(spark, folder):
    delays = sorted(
        r.d
        for r in readings.distinct_readings(spark, folder)
        .filter(time_in_range())
        .select((received_epoch() - F.col("processing_time")).alias("d"))
        .collect()
    )
    r = readings.approx_arrival_delay_quantiles(spark, folder).first()
    assert r.readings == len(delays)
    for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        assert _rank_ok(delays, v, q, 0.005 * len(delays))


def test_distinct_carparks_per_day(spark, folder):
    obs = tables.observations(spark, folder).filter("carpark_id IS NOT NULL AND processing_time IS NOT NULL")
    exact = {
        r.day: r.n
        for r in obs.groupBy(cal.utc_date("processing_time").alias("day"))
        .agg(F.count_distinct("carpark_id").alias("n"))
        .collect()
    }
    approx = {r.day: r.carparks for r in readings.approx_distinct_carparks_per_day(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_busiest_carparks_meet_the_share_bounds(spark, folder):
    rows = [r.carpark_id for r in tables.observations(spark, folder).select("carpark_id").collect()]
    exact, total = Counter(rows), len(rows)
    got = {r.carpark_id: r.readings for r in readings.approx_busiest_carparks(spark, folder).collect()}
    for key, count in exact.items():
        if key is not None and count >= 0.01 * total:
            assert key in got
    for key, estimate in got.items():
        assert exact[key] >= 0.009 * total
        assert abs(estimate - exact[key]) <= 0.001 * total
    assert 1000 in got
