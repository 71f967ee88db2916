"""Sharding by size: best fit against a plain search, gapless slots, groups kept whole."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from parkcast.llm import shards
from parkcast.llm.shards import best_fit_decreasing, shard_by_size
from tests.llm.cases import documents, made_up_texts


def plain_best_fit(sizes, capacity):
    left, out = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(left) if room >= size]
        i = min(fits)[1] if fits else len(left)
        if not fits:
            left.append(capacity)
        left[i] = max(-1, left[i] - size)
        out.append(i)
    return len(left), sorted(left)


def test_best_fit_opens_as_many_shards_as_a_plain_search():
    rng = random.Random(3)
    for capacity in (1, 63, 64, 1000, 70_000):
        sizes = sorted((rng.randint(1, int(capacity * 1.1) + 1) for _ in range(400)), reverse=True)
        out = best_fit_decreasing(sizes, capacity)
        filled = defaultdict(int)
        for shard, size in zip(out, sizes):
            filled[shard] += size
        n, left = plain_best_fit(sizes, capacity)
        assert len(filled) == n and sorted(max(-1, capacity - x) for x in filled.values()) == left


def test_shards_are_level_and_keep_groups(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLOT_ROWS", 10)
    docs = documents(spark, [*made_up_texts(300), *["same text"] * 30]).withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 16)
    rows = shard_by_size(docs.withColumn("group", F.col("text")), 4).collect()
    assert len(rows) == docs.count()
    slots, sizes, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        groups[r.text or ""].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert set(slots) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) < 100
    assert all(len(x) == 1 for x in groups.values())


def test_empty_table(spark):
    assert shard_by_size(spark.createDataFrame([], "doc_id long, size long, group string"), 4).count() == 0
