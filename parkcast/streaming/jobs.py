"""Structured Streaming jobs over arriving readings, scoring requests and export files.

Sources are folders that files land in; each file is read whole, in the
order the files arrive (oldest modification time first), about
``batch_bytes`` of them per micro-batch. Progress lives in a checkpoint folder, so a stopped query
restarts after the last committed micro-batch: the file source remembers
which files it has read and the sinks are exactly-once (the file sink's
commit log, or ``foreachBatch`` writes keyed by batch id that a replay
overwrites).

Repeated deliveries are dropped with streaming dedupe state keyed by the
id. Repeats can arrive at any time, so the state keeps every id; the jobs
that hold such state put it in the RocksDB state store by default
(``use_rocksdb_state``), which keeps it on local disk and in the checkpoint
instead of the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkcast.functions import calendar as cal
from parkcast.functions.quality import is_clean, rejection_reason
from parkcast.nn.estimator import MLPRegressionModel
from parkcast.plans.features import CALENDAR_FEATURES
from parkcast.sources import feed
from parkcast.sources.tables import FEED_LINES_SCHEMA, OBSERVATIONS_SCHEMA, SCORING_REQUESTS_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Bytes of files in a micro-batch unless the caller sets another bound.
BATCH_BYTES = 10 << 30

STREAM_CALENDAR_COLUMNS = ("reading_id", "carpark_id", "slot_occupancy") + cal.CALENDAR_PARTS


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider.

    Must run before a query's first start; a checkpoint keeps the provider it
    was created with.
    """
    if not spark.conf.get(STATE_STORE_CONF, None) or spark.conf.get(STATE_STORE_CONF).endswith(
        "HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def reading_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Readings landing as Parquet files, read with the declared schema."""
    return (
        spark.readStream.schema(OBSERVATIONS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def request_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Scoring requests landing as Parquet files."""
    return (
        spark.readStream.schema(SCORING_REQUESTS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def export_file_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Export CSV files landing under ``landing`` as raw lines ``(file_name, line_no, line)``.

    Each file is read whole (one record per file) and split into its lines
    here, so a file's header always arrives in the same micro-batch as its
    data lines and line numbers are exact. ``file_name`` is the path below
    ``landing``; one final newline ends the file and is not a line.
    """
    root = urlparse(landing).path.rstrip("/") + "/"
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    relative = F.expr(f"substr(path, instr(path, '{root}') + {len(root)})")
    body = F.regexp_replace("value", "\n\\z", "")
    lines = files.select(relative.alias("file_name"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def export_line_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Lines of export files landing as Parquet, all lines of an export file in one of them."""
    return spark.readStream.schema(FEED_LINES_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing).drop("line_id")


# ---------------------------------------------------------------------------
# Transformations
# ---------------------------------------------------------------------------


def distinct_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Drop every repeat of a key, however late it arrives (state keeps all keys seen)."""
    return stream.dropDuplicates([key])


def calendar_feature_stream(readings: DataFrame) -> DataFrame:
    """Each reading once, with the calendar parts of its UTC time; late readings kept."""
    return cal.with_calendar(distinct_arrivals(readings, "reading_id"), "processing_time").select(
        *STREAM_CALENDAR_COLUMNS
    )


def validated_stream(readings: DataFrame) -> DataFrame:
    """Each reading once with ``valid`` and the first failing check."""
    deduped = distinct_arrivals(readings, "reading_id")
    return deduped.withColumns({"valid": rejection_reason().isNull(), "reason": rejection_reason()})


def scored_reading_stream(readings: DataFrame, model: MLPRegressionModel) -> DataFrame:
    """Each reading once, scored by a calendar model next to its observed occupancy."""
    rows = cal.with_calendar(distinct_arrivals(readings, "reading_id"), "processing_time", drop=False)
    return model.transform(rows).select("reading_id", "slot_occupancy", "prediction")


def scored_request_stream(requests: DataFrame, model: MLPRegressionModel) -> DataFrame:
    """Each request once, scored by a two-input model."""
    return model.transform(distinct_arrivals(requests, "request_id")).select("request_id", "requested_at", "prediction")


def hourly_occupancy_windows(readings: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Hourly mean occupancy per car park from clean readings, windows closed by a watermark on reading time.

    Repeats are dropped within the watermark, so the state for both the dedupe
    and the windows stays bounded by ``lateness``; readings later than that
    are past their closed window.
    """
    timed = readings.filter(is_clean()).withColumn("reading_time", F.timestamp_seconds("processing_time"))
    watermarked = timed.withWatermark("reading_time", lateness).dropDuplicatesWithinWatermark(["reading_id"])
    return (
        watermarked.groupBy(F.window("reading_time", "1 hour").alias("window"), "carpark_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("slot_occupancy").alias("mean_occupancy"))
        .select(
            "carpark_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
            "mean_occupancy",
        )
    )


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_to_table(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the stream to a Parquet table with an exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", table_path)
    )
    return _trigger(writer, available_now, interval).start()


def split_to_tables(
    stream: DataFrame,
    route: Callable[[DataFrame], dict[str, DataFrame]],
    tables_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Write each micro-batch to several tables (``route`` maps table name to rows).

    Each batch goes to ``<table>/batch_id=<n>`` with overwrite, so a batch
    replayed after a failure replaces its own earlier output and nothing is
    written twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, rows in route(batch).items():
            rows.write.mode("overwrite").parquet(f"{tables_root}/{name}/batch_id={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def route_validated(batch: DataFrame) -> dict[str, DataFrame]:
    return {
        "clean": batch.filter("valid").drop("valid", "reason"),
        "quarantine": batch.filter("NOT valid").drop("valid"),
    }


def route_feed(batch: DataFrame) -> dict[str, DataFrame]:
    checked = feed.checked_lines(batch)
    return {
        "readings": checked.filter(F.col("reason").isNull()).select(
            "file_name", "line_no", "processing_time", "carpark_id", "slot_occupancy"
        ),
        "quarantine": checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
    }


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _stateful(spark: SparkSession, rocksdb_state: bool) -> None:
    if rocksdb_state:
        use_rocksdb_state(spark)


def start_calendar_features(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    rocksdb_state: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append each reading's calendar features once, however late or often it arrives."""
    _stateful(spark, rocksdb_state)
    return append_to_table(calendar_feature_stream(reading_stream(spark, landing, batch_bytes)), table_path, checkpoint_path, available_now)


def start_dedupe(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    rocksdb_state: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append each reading once, copied from its first delivery."""
    _stateful(spark, rocksdb_state)
    stream = distinct_arrivals(reading_stream(spark, landing, batch_bytes), "reading_id")
    return append_to_table(stream, table_path, checkpoint_path, available_now)


def start_validation(
    spark: SparkSession,
    landing: str,
    tables_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    rocksdb_state: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Route each reading once to ``clean`` or ``quarantine`` (with its reason) under ``tables_root``."""
    _stateful(spark, rocksdb_state)
    stream = validated_stream(reading_stream(spark, landing, batch_bytes)).drop("received_at")
    return split_to_tables(stream, route_validated, tables_root, checkpoint_path, available_now)


def start_reading_scoring(
    spark: SparkSession,
    landing: str,
    model_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    rocksdb_state: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Load the calendar model once by path and score each reading once as it lands."""
    model = MLPRegressionModel.load(model_path)
    if tuple(model.getInputCols()) != CALENDAR_FEATURES:
        raise ValueError(f"model at {model_path} takes {model.getInputCols()}, not the calendar inputs")
    _stateful(spark, rocksdb_state)
    stream = scored_reading_stream(reading_stream(spark, landing, batch_bytes), model)
    return append_to_table(stream, table_path, checkpoint_path, available_now)


def start_request_scoring(
    spark: SparkSession,
    landing: str,
    model_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    rocksdb_state: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Load a two-input model once by path and score each request once as it lands."""
    model = MLPRegressionModel.load(model_path)
    _stateful(spark, rocksdb_state)
    stream = scored_request_stream(request_stream(spark, landing, batch_bytes), model)
    return append_to_table(stream, table_path, checkpoint_path, available_now)


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    tables_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
    landed_as_lines: bool = False,
) -> StreamingQuery:
    """Parse export files as they land into ``readings`` and ``quarantine`` tables, each file exactly once.

    ``landed_as_lines``: the files' lines land in Parquet tables instead of the files themselves.
    """
    source = export_line_stream if landed_as_lines else export_file_stream
    return split_to_tables(source(spark, landing, batch_bytes), route_feed, tables_root, checkpoint_path, available_now)


def start_hourly_windows(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    lateness: str = "3 days",
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append hourly per-car-park windows as the watermark on reading time closes them.

    Windows that are still open when the stream ends, about the last
    ``lateness`` of it, are kept in the state and not in the table.
    """
    stream = hourly_occupancy_windows(reading_stream(spark, landing, batch_bytes), lateness)
    return append_to_table(stream, table_path, checkpoint_path, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

