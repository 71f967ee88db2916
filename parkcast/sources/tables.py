"""Declared schemas and readers for the occupancy tables.

Reading with a declared schema skips inference, fixes the types the jobs
depend on and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parkcast.session import table_path

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("processing_time", T.LongType()),
        T.StructField("carpark_id", T.IntegerType()),
        T.StructField("slot_occupancy", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("processing_time", T.LongType()),
        T.StructField("carpark_id", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

NET_LAYERS_SCHEMA = T.StructType(
    [
        T.StructField("net", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("fan_in", T.IntegerType()),
        T.StructField("fan_out", T.IntegerType()),
        T.StructField("activation", T.StringType()),
    ]
)

NET_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("weight_set", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("activation", T.StringType()),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "net_layers": NET_LAYERS_SCHEMA,
    "net_weights": NET_WEIGHTS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the occupancy tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_requests")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def net_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "net_layers")


def net_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "net_weights")
