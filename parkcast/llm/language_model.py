"""Text quality by the perplexity of an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes, so it
needs no vocabulary and has no unknown words. One pass over all documents
gathers every distinct n-gram with its count in the trusted training texts.
Joins on n-grams, contexts and suffixes then give each n-gram of the corpus its
probability, whether or not the trusted texts have it. That table is cut into
shards of bounded size; a document's log-probability is the sum of what each
shard adds. Held-out trusted documents set a perplexity limit per language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm.blocks import by_keys, release_memory, stored
from parkcast.llm.text import slices, texts_of
from parkcast.llm.trusted import trusted_ids, with_role
from parkcast.session import table_path

#: Bytes in an n-gram.
ORDER = 5
#: N-grams in a shard of the model; a shard takes about 100 MB in a task.
SHARD_ROWS = 2_000_000
#: Shards that one pass over the documents adds up (about 150 MB squeezed), and bytes of text that wait for them in a task.
SHARDS_PER_PASS, HELD_BYTES = 16, 32 << 20
#: Distinct n-grams that a task gathers before it hands them on.
GATHERED = 2_000_000
#: Share of held-out trusted documents of a language that pass its limit.
QUANTILE = 0.998
#: A limit is widened by this many usual spreads over the root of the number of texts that it rests on.
MARGIN = 4
#: Bytes at a language's usual rate that are added to each document, so that a few words can't decide.
PRIOR_BYTES = 300
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes at every byte as one integer; line ends stand before each text."""
    data, offsets = texts_of(column)
    grams = data.astype(np.uint64)
    for back in range(1, ORDER):
        earlier = np.full(len(data), 10, np.uint64)
        earlier[back:] = data[:-back]
        for k in range(back):
            at = offsets[:-1] + k
            earlier[at[at < len(data)]] = 10
        grams |= earlier << np.uint64(8 * back)
    return grams, offsets


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    grams, inverse = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return [(grams, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64))]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    pack = lambda: pa.record_batch([pa.array(parts[0][0].astype(np.int64)), pa.array(parts[0][1])], ["gram", "n"])
    for batch in batches:
        for role in ("train", "rest"):
            chosen = pa.compute.equal(batch["role"], "train")
            rows = batch.filter(chosen if role == "train" else pa.compute.invert(chosen))
            for part in slices(rows):
                grams, counts = np.unique(_grams(part["text"])[0], return_counts=True)
                parts.append((grams, counts if role == "train" else np.zeros(len(grams), np.int64)))
                if sum(len(g) for g, _ in parts) > GATHERED:
                    parts = _merge(parts)
                    if len(parts[0][0]) > GATHERED // 2:
                        yield pack()
                        parts = []
    if parts:
        parts = _merge(parts)
        yield pack()


def _last(k: int):
    """The last ``k`` bytes of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """Natural log-probability of the last byte of each n-gram given those before it.

    ``counts`` has every n-gram to score once, with its count in the trusted
    texts (0 if unseen). With no trusted text at all every byte is equally likely.
    """
    seen = counts.filter("n > 0")
    levels = [seen.select(F.lit(ORDER).alias("k"), "gram", "n")]
    for k in range(1, ORDER):  # lower orders count the distinct bytes that come before
        levels.append(seen.select(_last(k + 1).alias("gram")).distinct().groupBy(_last(k).alias("gram")).agg(F.count("*").alias("n")).select(F.lit(k).alias("k"), "gram", "n"))
    levels = stored(reduce(DataFrame.union, levels), "gram-levels")
    of_count = [F.count_if(F.col("n") == c).alias(f"n{c}") for c in (1, 2, 3, 4)]
    discounts = {k: _discounts(*found) for k, *found in levels.groupBy("k").agg(*of_count).collect()}

    lower = None
    for k in range(1, ORDER + 1):
        d1, d2, d3 = discounts.get(k, (0.0, 0.0, 0.0))
        level = levels.filter(F.col("k") == k).select("gram", "n")
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.shiftright("gram", 8)
        contexts = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("left_over"))
        own = level.select("gram", (F.col("n") - discount).alias("own"))
        asked = counts.select(_last(k).alias("gram")).distinct().withColumn("context", context)
        found = asked.join(own, "gram", "left").join(contexts, "context", "left")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            found = found.withColumn("suffix", _last(k - 1)).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            below = F.col("below")
        p = F.when(F.col("total").isNull(), below).otherwise((F.coalesce("own", F.lit(0.0)) + F.col("left_over") * below) / F.col("total"))
        lower = stored(found.select("gram", p.alias("p")), "probabilities")
    return lower.select("gram", F.log("p").cast("float").alias("log_p"))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more; fixed ones where a count is missing."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    d = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(x, 0.1), c - 0.05) for c, x in zip((1, 2, 3), d))


def _hash_table(grams: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Open addressing over a power of two of slots, a quarter full at most; free slots hold ~0."""
    bits = max(4, int(4 * len(grams)).bit_length())
    keys, found = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits, np.float32)
    slot = (grams * _MULTIPLIER >> np.uint64(64 - bits)).astype(np.int64)
    while len(grams):
        free = keys[slot] == ~np.uint64(0)
        keys[slot[free]] = grams[free]  # of several, the last one written stays
        placed = keys[slot] == grams
        found[slot[placed]] = values[placed]
        grams, values, slot = grams[~placed], values[~placed], (slot[~placed] + 1) & ((1 << bits) - 1)
    return keys, found


def _look_up(table: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> np.ndarray:
    """Values of the n-grams; 0 for those that the table lacks."""
    keys, values = table
    bits = len(keys).bit_length() - 1
    slot = (grams * _MULTIPLIER >> np.uint64(64 - bits)).astype(np.int64)
    out, held = values[slot], keys[slot]
    out[held != grams] = 0
    rest = np.flatnonzero((held != grams) & (held != ~np.uint64(0)))
    while len(rest):
        slot[rest] = (slot[rest] + 1) & (len(keys) - 1)
        held = keys[slot[rest]]
        same = held == grams[rest]
        out[rest[same]] = values[slot[rest[same]]]
        rest = rest[~same & (held != ~np.uint64(0))]
    return out


def _squeeze(grams: np.ndarray, log_p: np.ndarray) -> bytes:
    """A shard in about a byte and a half for each number, as every task writes its own copy to disk.

    Log-probabilities keep three digits, which is far finer than their use.
    """
    order = np.argsort(grams)
    steps = np.diff(grams[order], prepend=0).astype("<u8")
    # Bytes of equal weight stand together, which leaves long runs of zeros.
    columns = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return zlib.compress(columns.tobytes() + log_p[order].astype("<f2").tobytes())


def _unsqueeze(shard: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zlib.decompress(shard)
    n = len(raw) // 10
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8, 8 * n).reshape(8, n).T).view("<u8").ravel()
    return np.cumsum(steps), np.frombuffer(raw, "<f2", n, 8 * n).astype(np.float32)


def _held(parts: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Lists of consecutive slices with about ``HELD_BYTES`` of text."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += pa.compute.sum(pa.compute.binary_length(part["text"])).as_py() or 0
        if size >= HELD_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _add_shards(docs: DataFrame, shards: list) -> DataFrame:
    """Add to ``log_p`` what the n-grams in the broadcast shards contribute, with one shard's table at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held(part for batch in batches for part in slices(batch)):
            totals = [part["log_p"].to_numpy() for part in held]
            for shard in shards:
                table = _hash_table(*_unsqueeze(shard.value))
                for k, part in enumerate(held):
                    grams, offsets = _grams(part["text"])
                    sums = np.concatenate(([0.0], np.cumsum(_look_up(table, grams), dtype=np.float64)))[offsets]
                    totals[k] = totals[k] + np.diff(sums)
                del table
            for part, total in zip(held, totals):
                yield pa.record_batch([pa.array(total) if name == "log_p" else x for name, x in zip(part.schema.names, part.columns)], part.schema.names)
        release_memory()

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``log_p``, the log-probability of the whole text, shard by shard of the model.

    Each pass over the documents runs in a Python process of its own, which
    keeps its squeezed shards; so a pass takes several of them, but not all.
    """
    context = docs.sparkSession.sparkContext
    count = -(-model.count() // SHARD_ROWS)
    docs = docs.withColumn("log_p", F.lit(0.0))
    for first in range(0, count, SHARDS_PER_PASS):
        shards = []
        for shard in range(first, min(first + SHARDS_PER_PASS, count)):
            rows = model.filter(F.pmod(F.xxhash64("gram"), F.lit(count)) == shard).toArrow()
            shards.append(context.broadcast(_squeeze(rows["gram"].to_numpy(), rows["log_p"].to_numpy())))
        docs = _add_shards(docs, shards)
    return docs


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge each document by how well a model of trusted text predicts it.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``trusted`` the ids of
    trusted documents. Adds ``perplexity`` (per byte; null without text),
    ``limit`` and ``kept``. A language's limit is a high quantile among its
    held-out trusted documents, or among all of them where it has none; with no
    trusted text everything is kept. Null and empty texts are kept, since
    nothing speaks against them. A null language is a language of its own.
    """
    docs = docs.drop("log_p", "perplexity", "limit", "kept")
    inputs = with_role(docs.select("doc_id", "text", "lang"), trusted)
    counts = stored(inputs.select("text", "role").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    model = stored(gram_probabilities(counts), "gram-probabilities")

    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("none"))
    held = score(inputs.filter("role = 'held'").select("text", language.alias("language")), model)
    size = F.octet_length("text")
    held = stored(held.select("language", "log_p", size.alias("size")).filter("size > 0"), "held-out-scores")
    usual = held.agg(F.sum("log_p") / F.sum("size")).first()[0]
    rates = held.groupBy("language").agg((F.sum("log_p") / F.sum("size")).alias("rate"))
    loss = lambda rate: -(F.col("log_p") + PRIOR_BYTES * rate) / (F.col("size") + PRIOR_BYTES)
    held = held.join(rates, "language").withColumn("loss", loss(F.col("rate")))
    highest = F.percentile("loss", F.lit(QUANTILE))
    spread, limit_of_all = held.agg(F.percentile(F.col("loss") + F.col("rate"), F.lit(QUANTILE)), highest).first()
    margin = F.lit(spread).cast("double") * MARGIN / F.sqrt(F.count("*"))
    limits = stored(held.groupBy("language").agg(F.first("rate").alias("rate"), (highest + margin).alias("highest")), "limits")

    judged = by_keys(score(docs, model).withColumn("language", language), limits, "language", "left").withColumn("size", size)
    own = loss(F.coalesce("rate", F.lit(usual).cast("double")))
    limit = F.coalesce("highest", F.lit(limit_of_all).cast("double"))
    return judged.select(
        *[judged[c] for c in docs.columns],
        F.when(F.col("size") > 0, F.exp(-F.col("log_p") / F.col("size"))).alias("perplexity"),
        F.exp(limit).alias("limit"),
        F.coalesce((F.col("size") == 0) | (own <= limit), F.lit(True)).alias("kept"),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, limit and verdict of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judge_by_perplexity(docs, trusted_ids(labels)).drop("text")
