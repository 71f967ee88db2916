"""Join documents whose sets of word shingles are nearly equal, and group them.

Shingles are ordered from rare to common, and only a prefix of each document's
set is indexed. A prefix is lengthened by one shingle at a time while that
lowers the estimated cost: longer prefixes meet more often, but as many more
shared shingles are asked for before two sets are compared. Shingles that no
other document has are never indexed.

Equal sets count as one. A shingle's documents first meet only the one that
has fewest rarer shingles; nearly equal copies by the thousand join in that
way without all their pairs. What stays apart is compared pair by pair, as far
as sizes and positions in the prefixes leave it possible.

Links between documents are counted afterwards. They all lie within a group, so
the sets of each group are dealt to parts, and every part is compared with every
other one of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.llm import blocks as B
from parkcast.llm.components import components
from parkcast.llm.text import mix, slices, split_words, texts_of, word_hashes, word_windows
from parkcast.session import table_path

#: Most shared shingles that a lengthened prefix asks for.
MOST_SHARED = 6
#: Cost of comparing two sets, in units of meeting one document at one shingle.
COMPARE_COST = 20
#: Commonness travels as a byte: this many steps for each doubling.
STEPS = 8
#: Sets in a part of a group, and shingles that are compared at once, when links are counted.
PART_SETS, COMPARED_SHINGLES = 256, 8192

_SETS = "doc_id long, n_shingles long, node binary, asked int, tokens array<long>, places array<int>, shingles binary"


class _Sets:
    """The distinct shingles of each document in a block."""

    def __init__(self, rows: pa.RecordBatch, width: int, buckets: int):
        hashes, owners, base = [], [], 0
        for part in slices(rows):
            texts = texts_of(part["text"])
            words = split_words(texts)
            own = word_hashes(texts, words, lower=True)
            at, shingles = word_windows(own, words, width)
            hashes.append(shingles)
            owners.append(words.owner[at] + base)
            sizes = np.diff(words.first)
            for short in range(1, width):  # fewer words than a shingle has: all of them are one
                at, shingles = word_windows(own, words, short)
                whole = sizes[words.owner[at]] == short
                hashes.append(shingles[whole])
                owners.append(words.owner[at][whole] + base)
            base += len(part)
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        self.distinct, inverse = np.unique(hashes, return_inverse=True)
        self.pairs = np.unique(owners << 32 | inverse)  # document and rank of the hash
        self.routed = B.Routed(self.distinct, buckets)


def _commonness(payloads: list[bytes]) -> list[bytes]:
    """How many payloads have each hash, on a logarithmic scale in a byte."""
    hashes = [B.wide_hashes(x) for x in payloads]
    _, inverse, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    scaled = np.minimum(255, np.ceil(STEPS * np.log2(counts))).astype(np.uint8)[inverse]
    return [x.tobytes() for x in np.split(scaled, np.cumsum([len(x) for x in hashes])[:-1])]


def _prefixes(rows: pa.RecordBatch, sets: _Sets, common: np.ndarray, percent: int) -> pa.RecordBatch:
    """Each document's set, its key, and the shingles of its prefix that other documents have too."""
    n, low = len(rows), (1 << 32) - 1
    owner, rank = sets.pairs >> 32, sets.pairs & low
    alone = (common == 0) & (np.bincount(rank, minlength=len(common)) == 1)
    first = np.searchsorted(owner, np.arange(n + 1))
    size = np.diff(first)
    none = np.zeros(1, np.uint64)
    sums = [np.concatenate((none, np.cumsum(mix(sets.distinct[rank] ^ np.uint64(k)))))[first] for k in (1, 2)]
    node = np.stack([sums[0][1:] - sums[0][:-1], sums[1][1:] - sums[1][:-1]], axis=1).astype(">u8").tobytes()

    ordered = np.sort(owner << 40 | common[rank].astype(np.int64) << 32 | rank)
    rank = ordered & low
    place = np.arange(len(rank)) - first[owner]
    needed = -(-percent * size // 100)  # shingles that a similar set shares at least
    weight = np.where(alone[rank], 0, 2.0 ** (common[rank] / STEPS))
    met = np.concatenate(([0], np.cumsum(weight)))
    costs = []
    for shared in range(1, MOST_SHARED + 1):
        total = met[np.minimum(first[:-1] + size - needed + shared, first[1:])] - met[first[:-1]]
        costs.append(np.where(shared <= np.maximum(needed, 1), total * (1 + COMPARE_COST / shared**2), np.inf))
    asked = np.argmin(costs, axis=0) + 1
    chosen = np.flatnonzero((place < (size - needed + asked)[owner]) & ~alone[rank])
    offsets = np.searchsorted(owner[chosen], np.arange(n + 1)).astype(np.int32)
    tokens = pa.ListArray.from_arrays(offsets, pa.array(sets.distinct[rank[chosen]].view(np.int64)))
    places = pa.ListArray.from_arrays(offsets, pa.array(place[chosen].astype(np.int32)))
    every = sets.distinct[sets.pairs & low]
    shingles = [every[a:b].tobytes() if m else None for a, b, m in zip(first[:-1], first[1:], np.diff(offsets))]
    nodes = [node[16 * i : 16 * i + 16] if size[i] else None for i in range(n)]
    columns = [rows["doc_id"], pa.array(size, pa.int64()), pa.array(nodes, pa.binary()), pa.array(asked, pa.int32()), tokens, places, pa.array(shingles, pa.binary())]
    return pa.record_batch(columns, ["doc_id", "n_shingles", "node", "asked", "tokens", "places", "shingles"])


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    blocks = B.pack(docs.select("doc_id", "text"))
    buckets = B.bucket_count(docs.sparkSession, blocks)

    def questions(rows: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        sets = _Sets(rows, width, buckets)
        for number, span in sets.routed.spans.items():
            yield number, B.short_hashes(sets.distinct[span])

    def finish(rows: pa.RecordBatch, replies: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(rows, width, buckets)
        common = sets.routed.gather(replies, lambda reply, n: np.frombuffer(reply, np.uint8), np.uint8)
        yield _prefixes(rows, sets, common, percent)

    sets = B.stored(B.conclude(blocks, B.answer(B.ask(blocks, buckets, questions), buckets, _commonness), finish, _SETS), "shingle-sets")
    B.discard(blocks)
    return sets


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``(a, b)``, those that share as many indexed shingles as asked for and whose sets are similar enough."""
    prefix = lambda side: nodes.select(F.col("node").alias(side), F.struct("asked", "tokens").alias(f"prefix_{side}"))
    shared = F.size(F.array_intersect("prefix_a.tokens", "prefix_b.tokens"))
    pairs = pairs.join(prefix("a"), "a").join(prefix("b"), "b").filter(shared >= F.least("prefix_a.asked", "prefix_b.asked"))
    pairs = B.stored(pairs.select("a", "b"), "candidates")
    compared = B.stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidate-nodes")
    sets = B.by_keys(sets.select("node", "shingles").filter("shingles is not null"), compared, "node").dropDuplicates(["node"])
    sets = B.stored(sets, "candidate-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b")
    similar = B.stored(both.mapInArrow(run, "a binary, b binary"), "similar-pairs")
    B.discard(pairs, compared, sets)
    return similar


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different sets that connect all whose similarity reaches ``percent``."""
    nodes = sets.filter(F.size("tokens") > 0).select("node", "n_shingles", "asked", "tokens", "places").dropDuplicates(["node"])
    nodes = B.stored(nodes, "prefixes")
    index = nodes.select("node", F.col("n_shingles").alias("n"), F.explode(F.arrays_zip("tokens", "places")).alias("x"))
    index = B.stored(index.select("node", "n", F.col("x.tokens").alias("token"), F.col("x.places").alias("place")), "index")

    # The documents of a shingle meet the one with fewest rarer shingles.
    hubs = index.groupBy("token").agg(F.min(F.struct("place", "node", "n")).alias("hub"), F.count("*").alias("met")).filter("met > 1")
    # At the first shingle that two sets share, what follows in both bounds how much they share.
    possible = lambda n, m, i, j: 100 * F.least(n - i, m - j) >= percent * (n + m - F.least(n - i, m - j))
    stars = index.join(hubs, "token").filter(F.col("node") != F.col("hub.node"))
    stars = stars.filter(possible(F.col("n"), F.col("hub.n"), F.col("place"), F.col("hub.place")))
    near = _similar(stars.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), nodes, sets, percent)
    roots = B.stored(components(near), "first-groups")

    # Shingles whose documents are still apart. Equal sizes and places are looked at once for all their documents.
    grouped = index.join(hubs.select("token"), "token", "left_semi").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = B.stored(grouped, "grouped-index")
    B.discard(index)
    apart = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("token")
    index = B.stored(grouped.join(apart, "token", "left_semi"), "index-apart")
    B.discard(grouped)
    kinds = index.groupBy("token", "n", "place").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    x, y = kinds.alias("x"), kinds.alias("y")
    order = F.struct("x.n", "x.place") <= F.struct("y.n", "y.place")
    differ = ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low")))
    meet = x.join(y, (F.col("x.token") == F.col("y.token")) & order & differ & possible(F.col("x.n"), F.col("y.n"), F.col("x.place"), F.col("y.place")))
    meet = meet.select("x.token", F.col("x.n").alias("n"), F.col("x.place").alias("place"), F.col("y.n").alias("m"), F.col("y.place").alias("other"))
    ends = index.select("token", F.col("n").alias("m"), F.col("place").alias("other"), F.col("node").alias("b"), F.col("root").alias("root_b"))
    pairs = meet.join(index, ["token", "n", "place"]).join(ends, ["token", "m", "other"]).filter("root != root_b")
    pairs = pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = near.union(_similar(pairs, nodes, sets, percent))
    B.discard(nodes, index)
    return links


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    distinct, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    owner, rank = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order], inverse[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, len(distinct), COMPARED_SHINGLES):
        a, b = np.searchsorted(rank, (first, first + COMPARED_SHINGLES))
        has = np.zeros((len(sets), min(COMPARED_SHINGLES, len(distinct) - first)), np.float32)
        has[owner[a:b], rank[a:b] - first] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def count_links(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Number of other documents that each set's documents are linked with, as ``(node, n_links)``.

    The work grows with the square of a group's different sets; equal sets count as one.
    """
    copies = B.stored(sets.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies")), "copies")
    parts = B.stored(roots.groupBy("root").agg(F.ceil(F.count("*") / PART_SETS).alias("parts")), "parts")
    grouped = sets.select("node", "shingles").join(roots, "node").dropDuplicates(["node"]).join(copies, "node")
    grouped = B.by_keys(grouped, parts, "root", "inner").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = grouped.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select("root", "node", "copies", "shingles", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def run(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        size, part = np.array([len(x) for x in found]), table["part"].to_numpy()
        shared = _shared(found)
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        if table["low"][0] == table["high"][0]:
            np.fill_diagonal(linked, False)
        else:
            linked &= part[:, None] != part
        return pa.table({"node": table["node"], "links": linked @ table["copies"].to_numpy()})

    links = met.groupBy("root", "low", "high").applyInArrow(run, "node binary, links long").groupBy("node").agg(F.sum("links").alias("links"))
    return copies.join(links, "node", "left").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, with_links: bool = False) -> DataFrame:
    """Size of each document's shingle set and the smallest id that links lead to.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked if their sets
    of ``width``-word shingles (A-Z lower-cased) share ``percent`` of their
    union. A text with fewer words is one shingle; a null text or one without
    words is linked with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` for each row; rows without an id keep none and are not
    counted as the smallest. ``with_links`` adds ``n_links``, the number of
    other rows that a row is linked with directly.
    """
    sets = shingle_sets(docs, width, percent)
    roots = components(similar_links(sets, percent))
    columns = ["doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")]
    if with_links:
        roots = count_links(sets, roots, percent).join(roots, "node", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    members = sets.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = B.stored(members, "members")
    B.discard(sets)
    smallest = members.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "root", "left").select(columns)


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and each document's number of links."""
    return group_similar(spark.read.parquet(table_path(tables_dir, "documents")), width=3, percent=90, with_links=True)
