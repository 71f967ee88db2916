"""The insert-only merge of late readings is idempotent and never duplicates a reading."""

import os

from pyspark.sql import functions as F

from parkcast.functions.calendar import utc_instant
from parkcast.plans.features import merge_new_readings, write_calendar_base
from parkcast.sources import tables
from tests.support import data_root


def test_merging_again_changes_nothing(spark, tmp_path):
    obs = tables.observations(spark, os.path.join(data_root(), "odd"))
    cut = utc_instant("2024-06-01 00:00:00")
    path = str(tmp_path / "calendar")
    write_calendar_base(obs.filter(F.col("received_at") < cut), path)
    later = obs.filter(F.col("received_at") >= cut)
    merge_new_readings(spark, later, path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).select("reading_id", "received_at").collect())
    merge_new_readings(spark, later, path)
    merge_new_readings(spark, obs, path)
    again = sorted(tuple(r) for r in spark.read.parquet(path).select("reading_id", "received_at").collect())
    assert first == again
    ids = [r[0] for r in again]
    assert len(ids) == len(set(ids)) == obs.select("reading_id").distinct().count()
