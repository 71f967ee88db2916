"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.llm.blocks import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``(node, root)``.

    ``links`` has columns ``a`` and ``b``. Each round points every node's larger
    neighbours, then all its smaller ones, at the smallest; paths shorten until
    each component is a star. Sums and joins by node leave no group whole.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.filter("a != b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        after = stored(smaller.filter("a != b").distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            roots = after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        links = after
