"""Find passages of benchmark items in documents by winnowed fingerprints.

Of the 5-word hashes in every run of 10 words only the smallest is kept. Equal
runs keep equal hashes, so each shared run of 10 words or more meets in at
least one fingerprint. Runs that meet are compared as a whole and merge into
the longest shared spans. Items with fewer than 10 words are looked up whole.

Benchmarks are small beside a corpus: they travel to the documents in parts of
bounded size, one pass for each part, and no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm.text import ALPHANUMERIC, covered, rolling, slices, split_words, texts_of, word_hashes, word_windows
from parkcast.session import table_path

#: Words in a run that counts as shared, and in the pieces whose hashes are fingerprints.
RUN, PIECE = 10, 5
#: Bytes of benchmark text that are sent to the documents at once.
PART_BYTES = 16 << 20


def _smallest(pieces: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest piece hash in each run that begins at ``at``."""
    kept = pieces[at]
    for k in range(1, RUN - PIECE + 1):
        kept = np.minimum(kept, pieces[at + k])
    return kept


def _index(names: list[str], texts: pa.Array) -> dict:
    """Runs of the items in one part of the benchmark, by the length of the run.

    It is broadcast, so it holds plain arrays only: workers may lack this package.
    """
    texts = texts_of(texts)
    words = split_words(texts, ALPHANUMERIC)
    hashes, sizes, owner = word_hashes(texts, words, lower=True), np.diff(words.first), words.owner
    index = {"names": names, "runs": {}}
    for width in np.unique(np.minimum(sizes[sizes > 0], RUN)).tolist():
        at, runs = word_windows(hashes, words, width)
        chosen = sizes[owner[at]] >= RUN if width == RUN else sizes[owner[at]] == width
        at, runs = at[chosen], runs[chosen]
        order = np.argsort(runs, kind="stable")
        index["runs"][width] = (runs[order], owner[at][order])
        if width == RUN:
            index["fingerprints"] = np.unique(_smallest(rolling(hashes, PIECE), at))
            index["sieve"] = np.zeros(1 << 22, bool)
            index["sieve"][index["fingerprints"] & np.uint64(len(index["sieve"]) - 1)] = True
    return index


def _meet(index: dict, hashes: np.ndarray, words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the documents' runs that some item may have."""
    at, runs = word_windows(hashes, words, width)
    if width == RUN and len(at):
        kept, sieve = _smallest(rolling(hashes, PIECE), at), index["sieve"]
        near = np.flatnonzero(sieve[kept & np.uint64(len(sieve) - 1)])
        near = near[np.isin(kept[near], index["fingerprints"])]
        at, runs = at[near], runs[near]
    return at, runs


def _mark(docs: DataFrame, items) -> DataFrame:
    """Add the hits of one part of the benchmark to ``hit_starts``, ``hit_ends`` and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part["text"])
                words = split_words(texts, ALPHANUMERIC)
                hashes, owner = word_hashes(texts, words, lower=True), words.owner
                before = [part[c].to_pylist() for c in ("hit_starts", "hit_ends", "items")]
                starts = [np.array([x + words.first[i] for i, xs in enumerate(before[0]) for x in xs], np.int64)]
                ends = [np.array([x + words.first[i] for i, xs in enumerate(before[1]) for x in xs], np.int64)]
                found = [set(x) for x in before[2]]
                for width, (runs, items_of) in known["runs"].items():
                    at, own = _meet(known, hashes, words, width)
                    low, high = np.searchsorted(runs, own, "left"), np.searchsorted(runs, own, "right")
                    hit = np.flatnonzero(high > low)
                    starts.append(at[hit])
                    ends.append(at[hit] + width)
                    for doc, a, b in set(zip(owner[at[hit]].tolist(), low[hit].tolist(), high[hit].tolist())):
                        found[doc].update(known["names"][i] for i in items_of[a:b].tolist())
                marked = np.zeros(len(hashes) + 2, np.int8)
                marked[1:-1] = covered(np.concatenate(starts), np.concatenate(ends), len(hashes))
                # A text's first word begins a span of its own, even after one that ends the text before.
                change = np.diff(marked)
                first, last = change[:-1] == 1, change[1:] == -1
                border = words.first[1:-1]
                border = border[(border > 0) & (border < len(hashes))]
                both = border[(marked[border] == 1) & (marked[border + 1] == 1)]
                first[both], last[both - 1] = True, True
                first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
                where, offsets = owner[first], np.searchsorted(first, words.first).astype(np.int32)
                spans = [pa.ListArray.from_arrays(offsets, pa.array(x - words.first[where], pa.int64())) for x in (first, last)]
                new = {"n_words": pa.array(np.diff(words.first), pa.int64()), "hit_starts": spans[0], "hit_ends": spans[1], "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))}
                yield pa.record_batch([new.get(name, x) for name, x in zip(part.schema.names, part.columns)], part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def mark_benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that lie in a run of 10 words which a benchmark item has.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are
    runs of digits, ASCII letters (case ignored) and characters beyond ASCII.
    Adds ``n_words``, the spans ``hit_starts`` to ``hit_ends`` (word positions)
    and ``items``, the ids of the items met. Null texts have no words; items
    without words or without an id match nothing; with an empty benchmark
    nothing is hit.
    """
    context = docs.sparkSession.sparkContext
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    parts = -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    none = {"n_words": F.lit(0).cast("long"), "hit_starts": F.array().cast("array<long>"), "hit_ends": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}
    docs = docs.withColumns(none)
    for part in range(max(1, parts)):
        rows = tests.filter(F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts))) == part).toPandas()
        docs = _mark(docs, context.broadcast(_index(rows["item_id"].tolist(), pa.array(rows["text"], pa.string()))))
    return docs


def overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that benchmark items share, and a digest of those items' ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    marked = mark_benchmark_overlap(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    return marked.select("doc_id", "n_words", (total("hit_ends") - total("hit_starts")).alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
