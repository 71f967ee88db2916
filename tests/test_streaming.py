"""A streaming job restarted between two landing waves ends with each reading exactly once."""

import os

from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.sources.tables import OBSERVATIONS_SCHEMA
from parkcast.streaming import jobs

# Made-up readings; reading 2 is delivered again in the second wave, reading 4 arrives very late.
WAVE_1 = [
    (1, 1596240000, 1000, 83.0, "2020-08-01 00:01:00"),
    (2, 1596240060, 1000, float("nan"), "2020-08-01 00:02:00"),
    (3, None, None, None, "2020-08-01 00:03:00"),
]
WAVE_2 = [
    (2, 1596240060, 1000, float("nan"), "2020-08-01 00:02:00"),
    (4, 1577836800, 1001, 5.0, "2020-08-03 00:00:00"),
]


def _land(spark, rows, landing):
    df = spark.createDataFrame(rows, "reading_id long, processing_time long, carpark_id int, slot_occupancy double, t string")
    df.select(*[c for c in OBSERVATIONS_SCHEMA.fieldNames() if c != "received_at"], F.to_timestamp("t").alias("received_at")).coalesce(1).write.mode("append").parquet(landing)


def test_calendar_stream_survives_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(spark, WAVE_1, landing)
    jobs.run_to_end(jobs.start_calendar_features(spark, landing, out, ckpt))
    _land(spark, WAVE_2, landing)
    jobs.run_to_end(jobs.start_calendar_features(spark, landing, out, ckpt))
    rows = {r.reading_id: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[4].year == 2020 and rows[4].dayOfWeek == 4 and rows[3].hour is None
    assert rows[2].slot_occupancy != rows[2].slot_occupancy


def test_feed_files_are_ingested_once(spark, tmp_path):
    landing, root, ckpt = (str(tmp_path / n) for n in ("landing", "tables", "ckpt"))
    os.makedirs(os.path.join(landing, "p0"))
    # Made-up export files: one with CRLF line ends and a bad line.
    with open(os.path.join(landing, "p0", "one.csv"), "w", newline="") as fh:
        fh.write("processing-time,carparkID,slotOccupancy\r\n1596240000,1000,5\r\nbad\r\n\r\n")
    jobs.run_to_end(jobs.start_feed_ingest(spark, landing, root, ckpt))
    with open(os.path.join(landing, "p0", "two.csv"), "w", newline="") as fh:
        fh.write("carparkID,processing-time,slotOccupancy\n1001,1596240060,\n")
    jobs.run_to_end(jobs.start_feed_ingest(spark, landing, root, ckpt))
    jobs.run_to_end(jobs.start_feed_ingest(spark, landing, root, ckpt))
    readings = sorted((r.file_name, r.line_no, r.carpark_id) for r in spark.read.parquet(f"{root}/readings").collect())
    assert readings == [("p0/one.csv", 2, 1000), ("p0/two.csv", 2, 1001)]
    bad = [(r.file_name, r.line_no, r.reason, r.line) for r in spark.read.parquet(f"{root}/quarantine").collect()]
    assert bad == [("p0/one.csv", 3, "field_count", "bad\r")]


def test_calendar_columns_match_batch(spark):
    df = spark.createDataFrame([(1596326400,)], "processing_time long")
    assert cal.with_calendar(df, "processing_time").first().weekOfMonth == 2


def test_hourly_windows_have_known_means(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    # Made-up readings: two in one hour and one in the next; a much later one closes both windows but not its own.
    rows = [(1, 1596240000, 1000, 10.0), (2, 1596243599, 1000, 20.0), (2, 1596243599, 1000, 20.0), (3, 1596243600, 1000, 7.0), (4, 1597240000, 1000, 1.0)]
    _land(spark, [(*r, "2021-01-01 00:00:00") for r in rows], landing)
    jobs.run_to_end(jobs.start_hourly_windows(spark, landing, out, ckpt))
    got = spark.read.parquet(out).select(F.unix_seconds("window_start"), "readings", "mean_occupancy").collect()
    assert sorted(map(tuple, got)) == [(1596240000, 2, 15.0), (1596243600, 1, 7.0)]
