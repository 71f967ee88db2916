"""Mine hard negatives: rows of another label that score just below a positive.

Vectors become integers, so scores are exact and equal ones tie. Matrices are
multiplied in a residue number system: modulo several small primes, where
32-bit floats hold every sum exactly, so the fast matrix product of floats
serves; Chinese remaindering then gives the signed integer scores.

Anchors meet all rows in a grid of cells, each a part of the anchors against a
part of the rows. A task streams the rows of its cell in blocks and keeps only
the best few for each anchor, whatever the size of the cell or of a label. The
first pass finds each anchor's positives, the second the rows of other labels
in the window of scores below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkcast.llm.blocks import release_memory, stored
from parkcast.llm.text import mix

#: Products modulo these add up exactly in 32-bit floats over ``EXACT_TERMS`` terms: 64 * 510**2 < 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
EXACT_TERMS = 64
#: Rows in a block, and rows that are scored at once, against ``ANCHOR_ROWS`` anchors at a time.
BLOCK_ROWS = 1024
SCORED_ROWS = 4096
ANCHOR_ROWS = 256
#: Anchors in a cell.
PART_ANCHORS = 16_384
#: Longest vector, once scaled; scores of longer ones could exceed 64 bits.
LONGEST = 2.0**28


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce 32-bit floats in place to residues around zero."""
    turns = values * np.float32(1 / prime)
    np.rint(turns, out=turns)
    turns *= np.float32(prime)
    values -= turns
    return values


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    return ((vectors + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all integer rows of ``left`` and ``right``, exact below 2**60.

    As many primes take part as the longest vectors call for. Components that
    one side lacks are zero.
    """
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    longest = [math.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (left, right)]
    digits: list[np.ndarray] = []
    while not digits or math.prod(PRIMES[: len(digits)]) <= 4 * longest[0] * longest[1] + 4:
        prime = PRIMES[len(digits)]
        a, b = _residues(left, prime), _residues(right, prime).T
        total = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, width, EXACT_TERMS):
            total += _centred(a[:, at : at + EXACT_TERMS] @ b[at : at + EXACT_TERMS], prime)
        total = _centred(total, prime)
        # Digits in the mixed base of the primes; each follows from its residue and the digits before it.
        for base, digit in zip(PRIMES, digits):
            total -= digit
            total *= np.float32((pow(base, -1, prime) + prime // 2) % prime - prime // 2)
            total = _centred(total, prime)
        digits.append(total)
    scores = digits.pop().astype(np.int64)
    while digits:
        scores *= PRIMES[len(digits) - 1]
        scores += digits.pop().astype(np.int64)
    return scores


def first_places(groups: tuple[np.ndarray, ...], scores: np.ndarray, ids: np.ndarray, places: int) -> np.ndarray:
    """Positions of the first rows of each group, by falling score and then by id."""
    order = np.lexsort((ids, -scores, *reversed(groups)))
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([g[order[1:]] != g[order[:-1]] for g in groups], axis=0)
    starts = np.flatnonzero(fresh)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < places]


class _Block:
    """Vectors with their ids and labels, and for anchors the highest score of each of their windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray):
        self.parts = ids, labels, vectors, windows
        self.ids, self.labels, self.vectors, self.windows = self.parts

    def __getitem__(self, rows) -> _Block:
        return _Block(*(x[rows] for x in self.parts))

    def row(self) -> dict:
        return dict(zip(("ids", "labels", "vectors", "windows"), (x.tobytes() for x in self.parts)), width=self.vectors.shape[1])

    @staticmethod
    def joined(rows: list[dict]) -> _Block:
        width = max(row["width"] for row in rows)
        ids, labels, vectors, windows = [], [], [], []
        for row in rows:
            ids.append(np.frombuffer(row["ids"], np.int64))
            labels.append(np.frombuffer(row["labels"], np.int64))
            matrix = np.frombuffer(row["vectors"], np.int32).reshape(len(ids[-1]), row["width"])
            vectors.append(np.pad(matrix, ((0, 0), (0, width - row["width"]))))
            windows.append(np.frombuffer(row["windows"], np.int64).reshape(len(ids[-1]), -1))
        return _Block(*map(np.concatenate, (ids, labels, vectors, windows)))


def _read(batch: pa.RecordBatch, scale: int, places: int) -> _Block:
    """The rows of a batch that have an id, a label and a finite vector; missing components are zero."""
    lists = batch["vector"]
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    vectors = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    vectors[row, at] = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(invalid="ignore", over="ignore"):
        vectors = np.floor(vectors * scale)
        fit = (vectors**2).sum(axis=1) < LONGEST**2
    for name in batch.schema.names:
        fit &= batch[name].is_valid().to_numpy(zero_copy_only=False)
    keep = np.flatnonzero(fit)
    ids, labels = (batch[name].take(pa.array(keep)).to_numpy() for name in ("id", "label"))
    windows = np.full((len(keep), places), np.iinfo(np.int64).min)
    if "windows" in batch.schema.names:
        for i, highest in enumerate(batch["windows"].take(pa.array(keep)).to_pylist()):
            windows[i, : len(highest)] = highest
    return _Block(ids, labels, vectors[keep].astype(np.int32), windows)


def _blocks(rows: DataFrame, scale: int, parts: int, places: int = 0) -> DataFrame:
    """Vectors in blocks, dealt to ``parts``."""
    fields = [("part", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()), ("windows", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _read(batch, scale, places)
            found = []
            for at in range(0, len(block.ids), BLOCK_ROWS):
                some = block[at : at + BLOCK_ROWS]
                part = int(mix(some.ids[:1].astype(np.uint64))[0] % np.uint64(parts))
                found.append({"part": part, **some.row()})
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema(fields))

    return rows.mapInArrow(run, "part int, ids binary, labels binary, vectors binary, width int, windows binary")


def _same_label(anchors: _Block, rows: _Block, places: int) -> tuple[np.ndarray, ...]:
    """Anchor, window (all 0), score and id of rows that may be among an anchor's first of its label."""
    fits = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    scores = np.where(fits, exact_scores(anchors.vectors, rows.vectors), np.iinfo(np.int64).min)
    last = max(0, len(rows.ids) - places)
    a, r = np.nonzero(fits & (scores >= np.partition(scores, last, axis=1)[:, last, None]))
    return anchors.ids[a], np.zeros(len(a), np.int64), scores[a, r], rows.ids[r]


def _other_label(anchors: _Block, rows: _Block, nearest: int) -> tuple[np.ndarray, ...]:
    """Anchor, window, score and id of rows of other labels in any of the anchor's windows."""
    scores = exact_scores(anchors.vectors, rows.vectors)
    lowest = np.where(anchors.windows >= 0, -(-anchors.windows * nearest // 100), np.iinfo(np.int64).max)
    a, r = np.nonzero((scores >= lowest.min(axis=1)[:, None]) & (anchors.labels[:, None] != rows.labels))
    score = scores[a, r]
    inside, window = np.nonzero((score[:, None] <= anchors.windows[a]) & (score[:, None] >= lowest[a]))
    a, r = a[inside], r[inside]
    return anchors.ids[a], anchors.windows[a, window], score[inside], rows.ids[r]


def _search(anchors: DataFrame, blocks: DataFrame, parts: int, groups: int, places: int, nearest: int | None) -> DataFrame:
    """First rows of every anchor and window as ``(anchor_id, window, score, id)``.

    Without ``nearest`` rows of the anchor's label are sought, else those of other labels.
    """

    def best(anchors: _Block, found: tuple[np.ndarray, ...], rows: _Block) -> tuple[np.ndarray, ...]:
        found = [found]
        for at in range(0, len(anchors.ids), ANCHOR_ROWS):
            some = anchors[at : at + ANCHOR_ROWS]
            found.append(_same_label(some, rows, places) if nearest is None else _other_label(some, rows, nearest))
        anchor, window, score, ids = map(np.concatenate, zip(*found))
        chosen = first_places((anchor, window), score, ids, places)
        return anchor[chosen], window[chosen], score[chosen], ids[chosen]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, cell in groupby(rows, lambda row: (row["part"], row["grp"])):
            side = groupby(cell, lambda row: row["is_row"])
            is_row, first = next(side)
            if is_row:
                continue  # no anchors in this part
            anchors = _Block.joined(list(first))
            found = (np.zeros(0, np.int64),) * 4
            pending: list[dict] = []
            for row in (row for _, later in side for row in later):
                pending.append(row)
                if sum(len(x["ids"]) for x in pending) >= 8 * SCORED_ROWS:
                    found, pending = best(anchors, found, _Block.joined(pending)), []
            if pending:
                found = best(anchors, found, _Block.joined(pending))
            yield pa.record_batch([pa.array(x) for x in found], ["anchor_id", "window", "score", "id"])
        release_memory()

    left = anchors.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("is_row", F.lit(False))
    right = blocks.withColumnRenamed("part", "grp").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("is_row", F.lit(True))
    cells = left.unionByName(right).repartition(parts * groups, "part", "grp").sortWithinPartitions("part", "grp", "is_row")
    found = cells.mapInArrow(run, "anchor_id long, window long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).filter(F.col("place") <= places)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, nearest: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and positive, as ranked rows.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the
    anchors. Components are scaled and rounded down. A row's score is its inner
    product with the anchor; higher scores come first, equal ones by ``vec_id``. An
    anchor's positives are the first ``positives`` other rows of its label. The
    negatives of a positive are the first ``negatives`` rows of other labels that score at
    most as high as the positive and at least ``nearest`` percent of it.

    Rows take no part if id, label, vector or any component is null, if a component
    isn't finite, or if the scaled vector is longer than ``LONGEST``. Missing
    components at the end count as zero. Rows that repeat an id all count; if an
    anchor is repeated, the one with the smallest label and vector is the anchor.
    Other columns are left out. An empty table gives an empty table.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    anchors = stored(rows.filter("anchor").filter(whole).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*"), "anchors")
    n_rows, n_anchors = rows.count(), anchors.count()
    parts = n_anchors // PART_ANCHORS + 1
    # Each group adds some rows for each anchor to the result, so their number grows more slowly than the rows'.
    groups = math.isqrt(n_rows // 128) + 1
    blocks = stored(_blocks(rows.drop("anchor"), scale, groups), "vectors")

    near = _search(_blocks(anchors, scale, parts), blocks, parts, groups, positives, None)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("windows"))
    hard = _search(_blocks(anchors.join(windows, "id"), scale, parts, positives), blocks, parts, groups, negatives, nearest)
    hard = hard.select("anchor_id", F.col("window").alias("positive_score"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
