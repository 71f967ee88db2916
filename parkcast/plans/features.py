"""Feature exports and training sets.

The calendar export turns readings into the nine-feature table the
calendar network trains on and writes it as a headed CSV folder with a
zero-based index first; the refined export does the same with a compact
set of parts. Training-set jobs read such a table back and assemble the
feature vector and label, leaving the index and the row key out of the
features.

Each export is a job of input and output paths (``export_*``) and also has
a form taking the folder of tables (the ``(spark, tables_dir)`` functions),
which writes under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.functions import calendar as cal
from parkcast.functions.quality import is_clean
from parkcast.functions.split import is_test
from parkcast.operators.dedupe import distinct_by_key
from parkcast.operators.partitions import by_key, partitions_for
from parkcast.operators.row_index import with_row_index
from parkcast.plans.readings import (
    CLEAN_CTE,
    DISTINCT_OBS_CTE,
    SPLIT_EXPR,
    clean_readings,
    distinct_readings,
    duckdb_calendar,
)
from parkcast.session import scratch_path
from parkcast.sources import csv
from parkcast.sources.tables import OBSERVATIONS_SCHEMA, observations

# The nine inputs of the calendar network, in the order the network takes them.
CALENDAR_FEATURES = ("carpark_id",) + cal.CALENDAR_PARTS

# The five inputs of the refined table, in order.
REFINED_FEATURES = ("carpark_id",) + cal.REFINED_PARTS

CALENDAR_EXPORT_TYPES = {
    "row_index": "bigint",
    "reading_id": "bigint",
    "carpark_id": "int",
    "slot_occupancy": "double",
    **{p: "int" for p in cal.CALENDAR_PARTS},
}

REFINED_EXPORT_TYPES = {
    "row_index": "bigint",
    "reading_id": "bigint",
    "carpark_id": "int",
    "slot_occupancy": "double",
    **{p: "int" for p in cal.REFINED_PARTS},
}


def calendar_table(readings: DataFrame, parts: Sequence[str] = cal.CALENDAR_PARTS) -> DataFrame:
    """Readings with calendar parts of ``processing_time`` appended and the time dropped."""
    return cal.with_calendar(readings, "processing_time", parts, drop=True)


def _export(
    spark: SparkSession, observations_path: str, output_path: str, parts: Sequence[str], types: dict[str, str]
) -> DataFrame:
    obs = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(observations_path)
    # Ranges of the id serve both the removal of repeats and the index's order: one shuffle.
    columns = obs.select("reading_id", "carpark_id", "slot_occupancy", "processing_time")
    partitions = partitions_for(obs)
    ranged = columns.repartitionByRange(partitions, "reading_id") if partitions else columns.repartitionByRange("reading_id")
    features = calendar_table(distinct_by_key(ranged, "reading_id"), parts)
    csv.write_indexed_csv(features, output_path, order_by=["reading_id"])
    return read_feature_export(spark, output_path, types)


def read_feature_export(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read an exported feature CSV; the unnamed index becomes ``row_index``.

    With ``types``, the export's columns in order, nothing is inferred, which saves a pass over the files.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in types.items()) if types else None
    return csv.read_csv(spark, path, schema).withColumnRenamed(csv.INDEX_READ_NAME, "row_index")


def export_calendar_features(spark: SparkSession, observations_path: str, output_path: str) -> DataFrame:
    """Job: readings file to the nine-feature calendar CSV; returns the export read back."""
    return _export(spark, observations_path, output_path, cal.CALENDAR_PARTS, CALENDAR_EXPORT_TYPES)


def export_refined_features(spark: SparkSession, observations_path: str, output_path: str) -> DataFrame:
    """Job: readings file to the compact refined CSV (day of week, year, month, HHMM)."""
    return _export(spark, observations_path, output_path, cal.REFINED_PARTS, REFINED_EXPORT_TYPES)


def calendar_feature_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    path = output_path or scratch_path(spark, "calendar-features")
    return export_calendar_features(spark, f"{tables_dir.rstrip('/')}/observations.parquet", path)


CALENDAR_FEATURE_EXPORT_SQL = f"""
WITH {DISTINCT_OBS_CTE}
SELECT (row_number() OVER (ORDER BY reading_id) - 1) AS row_index, reading_id, carpark_id, slot_occupancy,
       {duckdb_calendar('processing_time')}
FROM obs
"""


def refined_feature_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    path = output_path or scratch_path(spark, "refined-features")
    return export_refined_features(spark, f"{tables_dir.rstrip('/')}/observations.parquet", path)


REFINED_FEATURE_EXPORT_SQL = f"""
WITH {DISTINCT_OBS_CTE}, t AS (SELECT *, make_timestamp(processing_time * 1000000) AS ts FROM obs)
SELECT (row_number() OVER (ORDER BY reading_id) - 1) AS row_index, reading_id, carpark_id, slot_occupancy,
       (dayofweek(ts) + 1)::INT AS dayOfWeek, year(ts)::INT AS "year", month(ts)::INT AS "month",
       (hour(ts) * 100 + minute(ts))::INT AS timeOfDay
FROM t
"""


def csv_export_roundtrip(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the readings as headed CSV and read them back with inferred types.

    Timestamps are written with microseconds and their offset, NaN as ``NaN``
    and null as an empty field, so every value survives the trip; integer
    columns inferred narrower than their declared type are widened back.
    """
    path = output_path or scratch_path(spark, "readings-csv")
    readings = distinct_readings(spark, tables_dir)
    csv.write_csv(readings, path)
    back = csv.read_csv(spark, path, timestamp_format=csv.EXPORT_TIMESTAMP_FORMAT)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATIONS_SCHEMA.fields])


CSV_EXPORT_ROUNDTRIP_SQL = f"WITH {DISTINCT_OBS_CTE} SELECT * FROM obs"


def indexed_export_subset(spark: SparkSession, tables_dir: str, carpark_id: int = 1000) -> DataFrame:
    """Number one car park's readings 0..n-1 in time order (nulls last, ties by reading_id)."""
    # Repeats are exact copies, so the filter can come first and reach the scan.
    readings = distinct_by_key(observations(spark, tables_dir).filter(F.col("carpark_id") == carpark_id), "reading_id")
    indexed = with_row_index(
        readings.select("reading_id", "processing_time"),
        [F.col("processing_time").asc_nulls_last(), F.col("reading_id").asc()],
    )
    return indexed.select("row_index", "reading_id", "processing_time")


INDEXED_EXPORT_SUBSET_SQL = f"""
WITH {DISTINCT_OBS_CTE}
SELECT row_number() OVER (ORDER BY processing_time ASC NULLS LAST, reading_id) - 1 AS row_index,
       reading_id, processing_time
FROM obs WHERE carpark_id = 1000
"""


# ---------------------------------------------------------------------------
# Training sets
# ---------------------------------------------------------------------------


def assemble_features(df: DataFrame, features: Sequence[str], label: str, key: str = "reading_id") -> DataFrame:
    """``(key, features array<double>, label)``; rows with a null feature or label are rejected first."""
    complete = df.dropna(subset=[*features, label])
    return complete.select(
        key,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def training_set_from_export(
    spark: SparkSession, export_path: str, clean_ids: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Training rows from an exported calendar CSV, kept only for clean readings.

    The export no longer carries the reading time or arrival time, so the
    clean reading ids come from validation and are matched by a semi-join on
    ``reading_id`` (an even, high-cardinality key).
    """
    kept = clean_export(read_feature_export(spark, export_path), clean_ids, partitions)
    return assemble_features(kept, CALENDAR_FEATURES, "slot_occupancy")


def clean_export(exported: DataFrame, clean_ids: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exported rows whose ``reading_id`` is among ``clean_ids``, which may repeat."""
    exported, clean_ids = (by_key(x, "reading_id", partitions) for x in (exported, clean_ids.select("reading_id")))
    return exported.join(clean_ids, "reading_id", "left_semi")


def training_set_build(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Calendar export, read back with inferred types, to ``(reading_id, features, label)``."""
    path = export_path or scratch_path(spark, "calendar-features")
    calendar_feature_export(spark, tables_dir, path)
    readings = observations(spark, tables_dir)
    return training_set_from_export(spark, path, readings.filter(is_clean()), partitions_for(readings))


TRAINING_SET_BUILD_SQL = f"""
WITH {CLEAN_CTE}, f AS (SELECT reading_id, carpark_id, {duckdb_calendar('processing_time')}, slot_occupancy FROM clean)
SELECT reading_id,
       [carpark_id::DOUBLE, dayOfWeek::DOUBLE, dayOfMonth::DOUBLE, weekOfMonth::DOUBLE, "year"::DOUBLE,
        "month"::DOUBLE, "hour"::DOUBLE, "minute"::DOUBLE, "second"::DOUBLE] AS features,
       slot_occupancy AS label
FROM f
"""


def refined_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings to ``(reading_id, [carpark, weekday, year, month, HHMM], label)``."""
    refined = calendar_table(
        clean_readings(spark, tables_dir).select("reading_id", "carpark_id", "slot_occupancy", "processing_time"),
        cal.REFINED_PARTS,
    )
    return assemble_features(refined, REFINED_FEATURES, "slot_occupancy")


REFINED_TRAINING_SET_SQL = f"""
WITH {CLEAN_CTE}, t AS (SELECT *, make_timestamp(processing_time * 1000000) AS ts FROM clean)
SELECT reading_id,
       [carpark_id::DOUBLE, (dayofweek(ts) + 1)::DOUBLE, year(ts)::DOUBLE, month(ts)::DOUBLE,
        (hour(ts) * 100 + minute(ts))::DOUBLE] AS features,
       slot_occupancy AS label
FROM t
"""


def calendar_inputs(readings: DataFrame) -> DataFrame:
    """Readings with the nine calendar-network inputs as columns (time kept)."""
    return readings.withColumns(cal.calendar_columns("processing_time"))


def standardized_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine standardised inputs per clean reading, scaled by training-split statistics only.

    A Spark ML ``StandardScaler`` is fitted on the non-test rows (sample
    standard deviation; a constant input maps to 0) and keeps the means and
    deviations in the fitted stage, which then transforms every row.
    """
    rows = calendar_inputs(clean_readings(spark, tables_dir)).withColumn("is_test", is_test("reading_id"))
    assembled = VectorAssembler(inputCols=list(CALENDAR_FEATURES), outputCol="raw_features").transform(
        rows.select("reading_id", *CALENDAR_FEATURES, "slot_occupancy", "is_test")
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=True, withStd=True)
    model = scaler.fit(assembled.filter(~F.col("is_test")))
    return model.transform(assembled).select(
        "reading_id",
        vector_to_array("scaled").alias("features"),
        F.col("slot_occupancy").alias("label"),
        "is_test",
    )


STANDARDIZED_TRAINING_SET_SQL = f"""
WITH {CLEAN_CTE},
f AS (SELECT reading_id, carpark_id::DOUBLE AS x0, {duckdb_calendar('processing_time')}, slot_occupancy AS label,
             {SPLIT_EXPR} AS is_test FROM clean),
g AS (SELECT reading_id, label, is_test, x0, dayOfWeek::DOUBLE AS x1, dayOfMonth::DOUBLE AS x2,
             weekOfMonth::DOUBLE AS x3, "year"::DOUBLE AS x4, "month"::DOUBLE AS x5, "hour"::DOUBLE AS x6,
             "minute"::DOUBLE AS x7, "second"::DOUBLE AS x8 FROM f),
s AS (SELECT {", ".join(f"avg(x{k}) AS m{k}, stddev_samp(x{k}) AS s{k}" for k in range(9))} FROM g WHERE NOT is_test)
SELECT reading_id,
       [{", ".join(f"CASE WHEN s{k} = 0 THEN 0 ELSE (x{k} - m{k}) / s{k} END" for k in range(9))}] AS features,
       label, is_test
FROM g, s
"""


# ---------------------------------------------------------------------------
# Merging late arrivals
# ---------------------------------------------------------------------------

UPSERT_COLUMNS = ("reading_id", "carpark_id", "slot_occupancy") + cal.CALENDAR_PARTS + ("received_at",)


def _calendar_rows(readings: DataFrame) -> DataFrame:
    return calendar_table(readings).select(*UPSERT_COLUMNS)


def write_calendar_base(readings: DataFrame, table_path: str) -> None:
    """Write the base calendar table: one row per reading_id of ``readings``."""
    _calendar_rows(distinct_by_key(readings, "reading_id")).write.mode("overwrite").parquet(table_path)


def merge_new_readings(spark: SparkSession, readings: DataFrame, table_path: str) -> None:
    """Insert-only merge by reading_id: unknown ids are appended, known ids change nothing.

    The anti-join reads only the key column of the table (both sides are
    keyed by the unique reading id, so the shuffle is even). Running the
    same merge again finds every id known and appends no rows, so the merge
    is idempotent.
    """
    known = spark.read.parquet(table_path).select("reading_id")
    fresh = distinct_by_key(readings, "reading_id").join(known, "reading_id", "left_anti")
    _calendar_rows(fresh).write.mode("append").parquet(table_path)


def late_reading_upsert(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2024-06-01 00:00:00",
    table_path: str | None = None,
) -> DataFrame:
    """Base table from readings received before ``cutoff`` (UTC), then merge the later ones."""
    path = table_path or scratch_path(spark, "calendar-table")
    obs = observations(spark, tables_dir)
    cut = cal.utc_instant(cutoff)
    write_calendar_base(obs.filter(F.col("received_at") < cut), path)
    later = obs.filter(F.col("received_at") >= cut)
    merge_new_readings(spark, later, path)
    return spark.read.parquet(path).select(*UPSERT_COLUMNS)


LATE_READING_UPSERT_SQL = f"""
WITH {DISTINCT_OBS_CTE}
SELECT reading_id, carpark_id, slot_occupancy, {duckdb_calendar('processing_time')}, received_at FROM obs
"""
