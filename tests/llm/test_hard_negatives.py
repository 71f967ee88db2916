"""Hard negatives against plain integer scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkcast.llm import hard_negatives
from parkcast.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("width, highest", [(1, 1), (64, 200), (70, 40_000), (200, 2**24)])
def test_scores_are_exact(width, highest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-highest, highest, (n, width), dtype=np.int32) for n in (40, 70))
    a[0], b[0], b[1] = highest, highest, -highest
    expected = a.astype(object) @ b.T.astype(object)
    assert (exact_scores(a, b) == expected).all()


def plain_negatives(rows, positives=5, negatives=5):
    sound = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, y, v in sound:
        if i % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in sound)
        for p, j, z in [x for x in ranked if x[2] == y and x[1] != i][:positives]:
            hard = [(n, k) for n, k, other in ranked if other != y and -80 * p <= -100 * n <= -100 * p]
            yield from ((i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(hard[:negatives], 1))


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 20)
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3]), [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(600)]
    # Many equal vectors under two labels, short and long vectors, and rows that take no part.
    rows += [(i, i % 2, [0.5] * 6) for i in range(600, 700)]
    rows += [(700, 1, [0.9]), (701, 0, [0.5] * 9), (710, 2, []), (711, None, [0.1] * 6), (720, 1, None), (730, 1, [0.2, None]), (731, 1, [math.nan] * 6), (740, 1, [math.inf, 0.1])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("score", F.lit("x")).withColumn("part", F.lit(1))
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = sorted(plain_negatives(rows))
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_empty_and_lonely_rows(spark):
    table = spark.createDataFrame([(0, 1, [0.5]), (1, 2, [0.5])], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
