"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it, so a failed run loses one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.llm.benchmark_overlap import mark_benchmark_overlap
from parkcast.llm.blocks import by_keys, stored
from parkcast.llm.curve_packing import pack_along_curve
from parkcast.llm.language_model import judge_by_perplexity
from parkcast.llm.repeated_windows import remove_repeated_windows
from parkcast.llm.similar_documents import group_similar
from parkcast.llm.trusted import trusted_ids
from parkcast.session import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising for their language."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judge_by_perplexity(docs, trusted_ids(labels)).filter("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of nearly equal documents keep the one with the smallest id; rows without an id stay."""
    groups = group_similar(docs, width=5, percent=80)
    return by_keys(docs, stored(groups.filter("doc_id != component_id").select("doc_id"), "near-copies"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which no word is left."""
    cut = remove_repeated_windows(docs)
    cut = cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a run of words with a benchmark item."""
    marked = mark_benchmark_overlap(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return marked.filter(F.size("items") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and lay similar ones side by side in sequences of 4,096 tokens."""
    return pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
