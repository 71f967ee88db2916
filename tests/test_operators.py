"""Row index, hold-out split, delivery dedupe and lookup join."""

import os

from pyspark.sql import functions as F

from parkcast.functions.split import is_test
from parkcast.operators.dedupe import with_delivery_count
from parkcast.sources import tables
from tests.support import data_root


def _obs(spark):
    return tables.observations(spark, os.path.join(data_root(), "sf0.001"))


def test_split_is_disjoint_complete_and_repeatable(spark):
    ids = _obs(spark).select("reading_id").distinct()
    a = ids.repartition(2).withColumn("t", is_test("reading_id"))
    b = ids.repartition(9).withColumn("t", is_test("reading_id"))
    left = {r.reading_id: r.t for r in a.collect()}
    right = {r.reading_id: r.t for r in b.collect()}
    assert left == right
    share = sum(left.values()) / len(left)
    assert 0.17 < share < 0.23
    assert {r.t for r in ids.withColumn("t", is_test("reading_id", seed=7)).collect()} == {True, False}


def test_delivery_count_keeps_nan_and_nulls(spark):
    # Made-up readings: one delivered three times with a NaN value, one with nulls.
    rows = [(1, float("nan"), None), (1, float("nan"), None), (1, float("nan"), None), (2, None, 5)]
    df = spark.createDataFrame(rows, "reading_id long, slot_occupancy double, carpark_id int")
    out = {r.reading_id: r for r in with_delivery_count(df, "reading_id").collect()}
    assert out[1].deliveries == 3 and out[1].slot_occupancy != out[1].slot_occupancy
    assert out[2].deliveries == 1 and out[2].slot_occupancy is None and out[2].carpark_id == 5
