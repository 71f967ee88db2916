"""Spread documents over shards of nearly equal size, keeping equal texts together.

Groups of equal texts can't be divided. Large groups and hashed bundles of
small ones form a list whose length depends on the number of shards only. The
list is packed best-fit decreasing: the largest item first, each into the shard
with the least room that still takes it, found in a balanced tree of the
remaining capacities. The smallest capacity for which the shards suffice is
searched for, which makes their sizes nearly equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.llm.blocks import stored
from parkcast.session import table_path

#: Bundles of small groups per shard: more of them make shard sizes more equal.
BUNDLES = 256
#: Rows whose places in a shard are numbered by one task.
SLOT_ROWS = 200_000


class _Room:
    """Shards by remaining capacity, in a tree of 64-way nodes in which all leaves are equally deep."""

    def __init__(self, capacity: int):
        self.depth = max(1, -(-capacity.bit_length() // 6))
        self.nodes: dict[tuple[int, int], int] = {}
        self.shards: dict[int, list[int]] = {}

    def add(self, room: int, shard: int) -> None:
        self.shards.setdefault(room, []).append(shard)
        for level in range(self.depth):
            key = (level, room >> 6 * (level + 1))
            self.nodes[key] = self.nodes.get(key, 0) | 1 << (room >> 6 * level & 63)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out a shard with the least room of at least ``size``."""
        for level in range(self.depth):
            above = size >> 6 * level
            # On higher levels the branch that holds ``size`` has been searched already.
            found = self.nodes.get((level, above >> 6), 0) >> (above & 63) >> (level > 0)
            if found:
                room = above + (level > 0) + (found & -found).bit_length() - 1
                for down in range(level - 1, -1, -1):
                    bits = self.nodes[down, room]
                    room = (room << 6) + (bits & -bits).bit_length() - 1
                return room, self._take(room)
        return None

    def _take(self, room: int) -> int:
        shard = self.shards[room].pop()
        if not self.shards[room]:
            del self.shards[room]
            for level in range(self.depth):
                key = (level, room >> 6 * (level + 1))
                self.nodes[key] &= ~(1 << (room >> 6 * level & 63))
                if self.nodes[key]:
                    break
                del self.nodes[key]
        return shard


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of each size (given in falling order) with as few shards as best fit opens.

    Sizes above the capacity get shards of their own. None if ``most`` shards don't suffice.
    """
    room, shards, out = _Room(capacity), 0, []
    for size in sizes:
        found = room.tightest(size)
        if found is None:
            if shards == most:
                return None
            left, shard, shards = capacity, shards, shards + 1
        else:
            left, shard = found
        if left >= size:
            room.add(left - size, shard)
        out.append(shard)
    return out


def level_shards(sizes: list[int], shards: int) -> list[int]:
    """Pack sizes (in falling order) into ``shards`` of the smallest capacity that suffices."""
    low = -(-sum(sizes) // shards)
    high = low + (sizes[0] if sizes else 0)
    while (packed := best_fit_decreasing(sizes, high, shards)) is None:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle, shards)
        if tried is None:
            low = middle + 1
        else:
            high, packed = middle, tried
    return packed


def shard_by_size(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``size`` so that shards hold nearly equal numbers of bytes.

    ``docs`` has ``doc_id``, ``size`` and ``group``; rows of a group share a
    shard, also where the group alone is larger than the others' shards. A null
    group is a group. Slots count the rows of a shard without gaps. An empty
    table gives an empty table.
    """
    group = F.coalesce(F.col("group").cast("string"), F.lit(""))
    rows = stored(docs.drop("shard", "slot", "item").withColumn("group", group), "sized-rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    fine = (groups.agg(F.sum("bytes")).first()[0] or 0) // (shards * BUNDLES) + 1

    # At most as many groups are large as there are bundles, so both lists are bounded.
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES))
    large = groups.filter(F.col("bytes") >= fine).withColumn("item", -1 - F.abs(F.xxhash64("group") % (1 << 62)))
    small = groups.filter(F.col("bytes") < fine).groupBy(bundle.alias("item")).agg(F.sum("bytes").alias("bytes"))
    sizes = large.select("item", "bytes").union(small).orderBy(F.desc("bytes"), "item").toPandas()
    places = list(zip(sizes["item"].tolist(), level_shards(sizes["bytes"].tolist(), shards)))
    places = docs.sparkSession.createDataFrame(places, "item long, shard int")

    items = rows.join(F.broadcast(large.select("group", "item")), "group", "left").withColumn("item", F.coalesce("item", bundle))
    return number_slots(items.join(F.broadcast(places), "item").drop("item"), "shard")


def number_slots(placed: DataFrame, shard: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in pieces that single tasks can hold."""
    placed = stored(placed, "placed-rows")
    pieces = placed.count() // SLOT_ROWS + 1
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id", "size"), F.lit(pieces)))
    before = Window.partitionBy(shard).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(shard, "piece").count().select(shard, "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy(shard, "piece").orderBy("doc_id"))
    return placed.withColumn("inside", inside).join(counts, [shard, "piece"]).withColumn("slot", F.col("base") + F.col("inside") - 1).drop("piece", "inside", "base")


def shard_report(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, under the law that shards have nearly equal bytes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
    return shard_by_size(sized, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
