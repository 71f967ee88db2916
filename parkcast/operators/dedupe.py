"""Collapse repeated deliveries of the same reading.

Repeats are exact copies of their first delivery, so one aggregation keyed
by the id is enough. Each id has only a handful of copies, so the shuffle
on the id is evenly spread even when one car park holds much of the table,
and the partial aggregation on the map side removes most copies before
anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key; the rows of a key must be copies of each other."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def with_delivery_count(df: DataFrame, key: str, count_col: str = "deliveries") -> DataFrame:
    """One row per key with every column copied and the number of rows it had.

    NaN in a value column never splits or merges keys: only the key groups.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in others],
        F.count(F.lit(1)).alias(count_col),
    ).select(*df.columns, count_col)
