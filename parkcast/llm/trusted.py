"""Which documents count as trusted text, and which of those set thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.llm.blocks import by_keys

#: One trusted document in this many is kept out of training and sets the thresholds.
HELD_OUT = 10


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull()
    return labels.filter(good).select("doc_id").distinct()


def held_out() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0


def with_role(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``role``: 'train' and 'held' for trusted documents, 'other' for the rest."""
    keys = trusted.select("doc_id", F.when(held_out(), "held").otherwise("train").alias("role"))
    return by_keys(docs, keys, "doc_id", "left").withColumn("role", F.coalesce("role", F.lit("other")))
