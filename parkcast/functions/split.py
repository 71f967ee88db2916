"""Repeatable hold-out split by a seeded hash of the row key.

A row is in the test set when the first eight hex digits of
``md5('<seed>:<key>')``, read as an unsigned 32-bit integer, fall below
``test_share * 2**32``. The decision depends only on the key, so it is the
same on every run, every partitioning and every engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_digest(key: Column | str, seed: int = 42) -> Column:
    """Hex MD5 of the text '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def split_hash(key: Column | str, seed: int = 42) -> Column:
    """First eight hex digits of the split digest as an unsigned 32-bit number."""
    return F.conv(F.substring(split_digest(key, seed), 1, 8), 16, 10).cast("long")


def is_test(key: Column | str, test_share: float = 0.2, seed: int = 42) -> Column:
    return split_hash(key, seed) < F.lit(float(test_share) * TWO_POW_32)
