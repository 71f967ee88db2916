"""Single-step jobs: one operator of the occupancy pipeline applied to the readings table.

Each function runs one building block on its own (a scan, a sink, one
calendar part, one projection, the split, the loss) so it can be timed,
tested and used in isolation. Inputs come from ``observations``; jobs that
need a CSV write one first from the table, in the controllers' layout
(``processing-time``, ``carparkID``, ``slotOccupancy``).
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.functions.network import with_prediction
from parkcast.functions.split import is_test
from parkcast.operators.row_index import with_row_index
from parkcast.plans.features import CALENDAR_FEATURES, calendar_table
from parkcast.plans.networks import model_rows, start_weights
from parkcast.plans.readings import (
    CLEAN_CTE,
    DISTINCT_OBS_CTE,
    SPLIT_EXPR,
    clean_readings,
    distinct_readings,
    duckdb_calendar,
    preview_rows,
)
from parkcast.session import scratch_path
from parkcast.sources import csv

# Column names of the controllers' observation exports.
EXPORT_COLUMNS = {"processing_time": "processing-time", "carpark_id": "carparkID", "slot_occupancy": "slotOccupancy"}


def _readings_in_export_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = distinct_readings(spark, tables_dir)
    return readings.select("reading_id", *[F.col(c).alias(n) for c, n in EXPORT_COLUMNS.items()])


def csv_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the readings as a headed CSV folder in the export layout, replacing earlier output; read it back."""
    path = output_path or scratch_path(spark, "readings-export")
    csv.write_csv(_readings_in_export_layout(spark, tables_dir), path)
    return csv.read_csv(spark, path)


def csv_scan(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Scan an observations CSV with a header and inferred types (the export is written from the table first)."""
    path = export_path or scratch_path(spark, "readings-export")
    csv.write_csv(_readings_in_export_layout(spark, tables_dir), path)
    scanned = csv.read_csv(spark, path)
    return scanned.select(
        F.col("reading_id").cast("long"),
        F.col("`processing-time`").cast("long").alias("processing-time"),
        F.col("carparkID").cast("int"),
        F.col("slotOccupancy").cast("double"),
    )


CSV_SCAN_SQL = (
    f"WITH {DISTINCT_OBS_CTE} SELECT reading_id, processing_time AS \"processing-time\", carpark_id AS carparkID, "
    "slot_occupancy AS slotOccupancy FROM obs"
)


def csv_scan_timestamps(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Scan a CSV whose times are text like ``2020/08/01 10:00:00 +0000`` into a timestamp column.

    The readings are written with their time as offset text; the scan's
    timestamp format turns the column back into instants during inference.
    """
    path = export_path or scratch_path(spark, "readings-timetext")
    readings = distinct_readings(spark, tables_dir)
    t = "processing_time"
    text = F.format_string(
        "%04d/%02d/%02d %02d:%02d:%02d +0000", cal.year(t), cal.month(t), cal.day_of_month(t), cal.hour(t), cal.minute(t), cal.second(t)
    )
    text = F.when(F.col(t).isNotNull(), text)
    csv.write_csv(readings.select("reading_id", text.alias("processing-time")), path)
    scanned = csv.read_csv(spark, path)
    return scanned.select(F.col("reading_id").cast("long"), F.col("`processing-time`").alias("processing_time"))


CSV_SCAN_TIMESTAMPS_SQL = (
    f"WITH {DISTINCT_OBS_CTE} SELECT reading_id, make_timestamp(processing_time * 1000000) AS processing_time "
    "FROM obs"
)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free zero-based index of every reading in reading-id order, computed in parallel."""
    return with_row_index(distinct_readings(spark, tables_dir).select("reading_id"), ["reading_id"]).select(
        "row_index", "reading_id"
    )


ROW_INDEX_SQL = f"WITH {DISTINCT_OBS_CTE} SELECT row_number() OVER (ORDER BY reading_id) - 1 AS row_index, reading_id FROM obs"


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the eight calendar parts appended and the time column dropped."""
    return calendar_table(distinct_readings(spark, tables_dir).drop("received_at"))


CALENDAR_FEATURES_SQL = (
    f"WITH {DISTINCT_OBS_CTE} SELECT reading_id, carpark_id, slot_occupancy, "
    f"{duckdb_calendar('processing_time')} FROM obs"
)


def refined_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with day of week, year, month and HHMM time of day appended and the time column dropped."""
    return calendar_table(distinct_readings(spark, tables_dir).drop("received_at"), cal.REFINED_PARTS)


def _one_part(part: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        readings = distinct_readings(spark, tables_dir)
        return readings.select("reading_id", cal.PART_FUNCTIONS[part]("processing_time").cast("int").alias(part))

    job.__name__ = part
    job.__doc__ = f"``{part}`` of every reading's UTC time (null when the time is null)."
    return job


day_of_week = _one_part("dayOfWeek")
day_of_month = _one_part("dayOfMonth")
week_of_month = _one_part("weekOfMonth")
year = _one_part("year")
month = _one_part("month")
hour = _one_part("hour")
minute = _one_part("minute")
second = _one_part("second")
time_of_day = _one_part("timeOfDay")


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's epoch seconds as a timestamp instant."""
    readings = distinct_readings(spark, tables_dir)
    return readings.select("reading_id", cal.epoch_to_timestamp("processing_time").alias("processing_time"))


EPOCH_TO_TIMESTAMP_SQL = (
    f"WITH {DISTINCT_OBS_CTE} SELECT reading_id, make_timestamp(processing_time * 1000000) AS processing_time FROM obs"
)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model inputs of every reading, in the network's order."""
    return model_rows(distinct_readings(spark, tables_dir)).select(*CALENDAR_FEATURES)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without the arrival time and reading time columns."""
    return distinct_readings(spark, tables_dir).drop("received_at", "processing_time")


def rename_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with the target renamed to ``label``."""
    return clean_readings(spark, tables_dir).withColumnRenamed("slot_occupancy", "label")


def feature_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column but the target, the row key and the arrival time as features, beside the label.

    The feature list is read from the table's columns, so its length sizes
    the network that will take it.
    """
    clean = clean_readings(spark, tables_dir)
    features = [c for c in clean.columns if c not in ("slot_occupancy", "reading_id", "received_at")]
    return clean.select(
        "reading_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col("slot_occupancy").alias("label"),
    )


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine calendar inputs packed by ``VectorAssembler``, read out as an array of doubles."""
    rows = model_rows(clean_readings(spark, tables_dir)).select("reading_id", *CALENDAR_FEATURES, "slot_occupancy")
    assembled = VectorAssembler(inputCols=list(CALENDAR_FEATURES), outputCol="vector").transform(rows)
    return assembled.select(
        "reading_id", vector_to_array("vector").alias("features"), F.col("slot_occupancy").alias("label")
    )


def feature_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine calendar inputs of every clean reading as an array of doubles."""
    rows = model_rows(clean_readings(spark, tables_dir))
    return rows.select("reading_id", F.array(*[F.col(c).cast("double") for c in CALENDAR_FEATURES]).alias("features"))


def train_test_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every clean reading's side of the repeatable split, as 'train' or 'test'."""
    clean = clean_readings(spark, tables_dir)
    return clean.select(
        "reading_id",
        F.when(is_test("reading_id", test_share, seed), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


TRAIN_TEST_SPLIT_SQL = (
    f"WITH {CLEAN_CTE} SELECT reading_id, CASE WHEN {SPLIT_EXPR} THEN 'test' ELSE 'train' END AS split FROM clean"
)


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the calendar table in reading-id order."""
    return calendar_table(preview_rows(spark, tables_dir, n).drop("received_at")).orderBy("reading_id")


def mse_loss(spark: SparkSession, tables_dir: str, weight_set: str = "a_start") -> DataFrame:
    """Mean squared error of a weight set's predictions over clean readings, from ``RegressionEvaluator``."""
    _, weights = start_weights(spark, tables_dir, weight_set)
    rows = model_rows(clean_readings(spark, tables_dir))
    scored = with_prediction(rows, CALENDAR_FEATURES, weights)
    mse = RegressionEvaluator(labelCol="slot_occupancy", predictionCol="prediction", metricName="mse").evaluate(scored)
    return spark.createDataFrame([(weight_set, float(mse))], "weight_set string, mse double")


def mlp_predict(spark: SparkSession, tables_dir: str, weight_set: str = "a_start") -> DataFrame:
    """Forward pass of a weight set over every reading's calendar inputs, keyed by reading id."""
    _, weights = start_weights(spark, tables_dir, weight_set)
    rows = model_rows(distinct_readings(spark, tables_dir))
    return with_prediction(rows, CALENDAR_FEATURES, weights).select("reading_id", "prediction")
