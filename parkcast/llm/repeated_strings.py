"""Remove every byte that lies in a long string which occurs more than once.

A suffix array of the whole corpus would hold an entry for each byte. Here only
anchors have suffixes: positions whose 32-byte hash is the smallest in some
window. The windows are so long that each string of 400 bytes holds an anchor,
at the same place wherever the string occurs. Anchors with a hash of their own
drop out, and those whose whole surroundings recur are settled by a hash.

The other anchors with one hash are sorted by the text that follows, as in a
suffix array. A stack scan over the common prefixes of neighbours visits the
tree of prefix intervals from the deepest up. Joining two intervals merges their
occurrences in the order of the text that precedes, and every occurrence that
gets a nearer neighbour there has found a longer repeat to its left. So all
maximal repeats are found for all occurrences, not just for neighbours in the
array. Anchors with very many different surroundings are common passages; their
strings are compared by hashes spread over all tasks instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm import blocks as B
from parkcast.llm.text import covered, mix, rolling, slices, span_hash, texts_of
from parkcast.session import table_path

#: Bytes hashed at an anchor.
SEED = 32
#: Different surroundings of one hash in a block, and in all, from which its strings are compared by hashes.
COMMON_IN_BLOCK, COMMON = 16, 5_000

SETTLED, COMPARED, SPREAD = 1, 2, 4


def _anchors(texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that hold the smallest hash of some ``length`` bytes, and their hashes."""
    data, offsets = texts
    window = length - SEED + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolling(data.astype(np.uint64) + np.uint64(1), SEED)
    # The position fills the low half, so that the last of equal hashes is the smallest.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1, dtype=np.uint64)
    across = (offsets[1:-1, None] - np.arange(1, SEED)).ravel()
    ranked[across[(across >= 0) & (across < len(ranked))]] = ~np.uint64(0)
    padded = np.full(-(-len(ranked) // window) * window, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    table = padded.reshape(-1, window)
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(table, axis=1).ravel()
    smallest = np.minimum(after[: len(ranked) - window + 1], before[window - 1 : len(ranked)])
    smallest = smallest[np.concatenate(([True], smallest[1:] != smallest[:-1]))]
    at = np.unique(0xFFFFFFFF - (smallest[smallest != ~np.uint64(0)] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    text = np.searchsorted(offsets, at, "right") - 1
    at = at[np.diff(offsets)[text] >= length]
    return at, hashes[at]


class _Anchors:
    """The anchors of a block with their surroundings, equal ones together."""

    def __init__(self, rows: pa.RecordBatch, length: int, buckets: int):
        self.length, self.parts, row = length, [], 0
        found = []
        for part in slices(rows):
            texts = texts_of(part["text"])
            at, hashes = _anchors(texts, length)
            text = np.searchsorted(texts.offsets, at, "right") - 1
            left = np.minimum(length, at - texts.offsets[text])
            right = np.minimum(length, texts.offsets[text + 1] - at)
            around = mix(span_hash(texts.byte_sums(), at - left, at + right) + left.astype(np.uint64))
            found.append((hashes, around, at, left, right, text + row, np.full(len(at), len(self.parts))))
            self.parts.append((part, texts))
            row += len(part)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 5
        self.hashes, self.around, self.at, self.left, self.right, self.row, self.part = columns
        self.kinds, self.first, self.inverse, counts = np.unique(self.around, return_index=True, return_inverse=True, return_counts=True)
        self.seed = self.hashes[self.first]
        self.many = counts > 1
        _, group, sizes = np.unique(self.seed, return_inverse=True, return_counts=True)
        self.common = sizes[group] > COMMON_IN_BLOCK
        # Of a hash that is common in the block one surrounding is sent for all.
        sent = np.flatnonzero(~self.common)
        _, one = np.unique(self.seed[self.common], return_index=True)
        self.sent = np.concatenate((sent, np.flatnonzero(self.common)[one]))
        self.routed = B.Routed(self.seed[self.sent], buckets)

    def questions(self) -> Iterator[tuple[int, bytes]]:
        for number, span in self.routed.spans.items():
            kinds = self.sent[span]
            flags = (self.many[kinds] + 2 * self.common[kinds]).astype(np.uint8)
            yield number, np.int64(len(span)).tobytes() + flags.tobytes() + self.kinds[kinds].tobytes() + B.short_hashes(self.seed[kinds])

    def flags(self, replies: dict[int, bytes]) -> np.ndarray:
        """What the buckets say about each kind of surroundings."""
        got = self.routed.gather(replies, lambda reply, n: np.frombuffer(reply, np.uint8), np.uint8)
        flags = np.zeros(len(self.kinds), np.uint8)
        flags[self.sent] = got
        flags[self.common] = SPREAD
        flags[self.many] |= SETTLED
        return flags

    def spread_strings(self, flags: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each part, start and hash of the strings that hold an anchor of a common hash."""
        chosen = flags[self.inverse] & SPREAD > 0
        for number, (_, texts) in enumerate(self.parts):
            mine = np.flatnonzero(chosen & (self.part == number))
            low = np.maximum(self.at[mine] - self.left[mine], self.at[mine] - self.length + SEED)
            high = self.at[mine] + np.minimum(0, self.right[mine] - self.length)
            fits = high >= low
            starts = np.flatnonzero(covered(low[fits], high[fits] + 1, len(texts.data)))
            yield number, starts, span_hash(texts.byte_sums(), starts, starts + self.length) if len(starts) else np.zeros(0, np.uint64)


def _judge(payloads: list[bytes]) -> list[bytes]:
    """Settle each kind of surroundings, or say how its strings are to be compared."""
    sizes = [int(np.frombuffer(x, np.int64, 1)[0]) for x in payloads]
    sent = np.concatenate([np.frombuffer(x, np.uint8, n, 8) for x, n in zip(payloads, sizes)])
    kinds = np.concatenate([np.frombuffer(x, np.uint64, n, 8 + n) for x, n in zip(payloads, sizes)])
    seeds = np.concatenate([B.wide_hashes(x, 8 + 9 * n) for x, n in zip(payloads, sizes)])
    _, first, kind, counts = np.unique(kinds, return_index=True, return_inverse=True, return_counts=True)
    again = (counts > 1) | (np.bincount(kind, sent & 1) > 0)
    _, group = np.unique(seeds[first], return_inverse=True)
    different, alone = np.bincount(group), np.bincount(group, ~again)
    _, of = np.unique(seeds, return_inverse=True)
    common = (np.bincount(of, sent & 2) > 0) | (different > COMMON)
    compare = (different > 1) & (alone > 0) & ~common
    flags = np.where(again[kind], SETTLED, 0) | np.where(common[of], SPREAD, 0)
    flags[first[compare[group]]] |= COMPARED
    return [x.tobytes() for x in np.split(flags.astype(np.uint8), np.cumsum(sizes)[:-1])]


def _record(length: int) -> np.dtype:
    return np.dtype([("seed", "<u8"), ("block", "<i8"), ("part", "<i4"), ("at", "<i8"), ("left", "<i4"), ("right", "<i4"), ("alone", "?"), ("before", "u1", length), ("after", "u1", length)])


def _surroundings(anchors: _Anchors, flags: np.ndarray, block: int, buckets: int) -> list[tuple[int, bytes]]:
    """Text before (backwards) and after the anchors that are to be compared, by the bucket of their hash."""
    kinds = np.flatnonzero(flags & COMPARED)
    chosen, length = anchors.first[kinds], anchors.length
    records = np.zeros(len(chosen), _record(length))
    records["seed"], records["block"], records["alone"] = anchors.hashes[chosen], block, flags[kinds] & SETTLED == 0
    for name in ("part", "at", "left", "right"):
        records[name] = getattr(anchors, name)[chosen]
    steps = np.arange(length)
    for number, (_, texts) in enumerate(anchors.parts):
        mine = np.flatnonzero(records["part"] == number)
        for some in np.array_split(mine, len(mine) // 500 + 1):
            at = records["at"][some, None]
            # No text holds the byte 255, so a match ends where either text does.
            for name, where, size in (("before", at - 1 - steps, records["left"]), ("after", at + steps, records["right"])):
                inside = steps < size[some, None]
                records[name][some] = np.where(inside, texts.data[np.where(inside, where, 0)], 255)
    return [(number, records[span].tobytes()) for number, span in B.Routed(records["seed"], buckets).spans.items()]


def repeats_in_group(before: list[bytes], after: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats around occurrences of one seed, as ``(occurrence, bytes to its left, to its right)``.

    ``before`` is read backwards from the occurrence; all texts are equally
    long. Yields each repeat of at least ``least`` bytes that isn't part of one
    yielded for the same occurrence before.
    """
    size = len(after[0])
    same = lambda x, y: size - ((x ^ y).bit_length() + 7) // 8
    right = [int.from_bytes(x, "big") for x in after]
    left = [int.from_bytes(x, "big") for x in before]
    order = sorted(range(len(right)), key=right.__getitem__)
    longest = [-1] * len(order)

    def join(a: list, b: list, depth: int) -> Iterator[tuple[int, int, int]]:
        """Merge two intervals' occurrences, the fewer into the more."""
        if len(a) < len(b):
            a, b = b, a
        for item in b:
            place = bisect_left(a, item)
            for other in a[max(0, place - 1) : place + 1]:
                shared = same(item[0], other[0])
                for _, i in (item, other):
                    if shared > longest[i]:
                        longest[i] = shared
                        if shared + depth >= least:
                            yield i, shared, depth
            a.insert(place, item)
        stack[-1][1] = a

    stack: list[list] = [[-1, [(left[order[0]], order[0])]]]
    for x, y in zip(order, order[1:]):
        depth = same(right[x], right[y])
        while stack[-1][0] > depth:
            closed, items = stack.pop()
            yield from join(stack[-1][1], items, closed)
        stack.append([depth, [(left[y], y)]])
    while len(stack) > 1:
        closed, items = stack.pop()
        yield from join(stack[-1][1], items, closed)


def _compare(payloads: list[bytes], length: int, number: int) -> Iterator[tuple[int, int, bytes]]:
    """Spans of repeated strings around the anchors of a bucket, one reply for each block."""
    records = np.concatenate([np.frombuffer(x, _record(length)) for x in payloads])
    records = records[np.argsort(records["seed"], kind="stable")]
    spans: dict[int, list[tuple[int, int, int]]] = {}
    for group in np.split(records, np.flatnonzero(np.diff(records["seed"])) + 1):
        if len(group) < 2:
            continue
        facts = group[["block", "part", "at", "left", "right", "alone"]].tolist()
        for i, left, right in repeats_in_group([x.tobytes() for x in group["before"]], [x.tobytes() for x in group["after"]], length):
            block, part, at, most_left, most_right, alone = facts[i]
            left, right = min(left, most_left), min(right, most_right)
            if alone and left + right >= length:
                spans.setdefault(block, []).append((part, at - left, at + right))
    for block, found in spans.items():
        yield block, -1 - number, np.array(found, np.int64).tobytes()


def _again(payloads: list[bytes]) -> list[bytes]:
    """A bit for each hash: whether it was sent more than once, or marked as such."""
    sizes = [int(np.frombuffer(x, np.int64, 1)[0]) for x in payloads]
    hashes = np.concatenate([B.wide_hashes(x, 8 + n) for x, n in zip(payloads, sizes)])
    many = np.concatenate([np.frombuffer(x, np.uint8, n, 8) for x, n in zip(payloads, sizes)])
    _, inverse = np.unique(hashes, return_inverse=True)
    again = np.bincount(inverse, 1.0 + many)[inverse] > 1
    return [np.packbits(x).tobytes() for x in np.split(again, np.cumsum(sizes)[:-1])]


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; further columns stay. Adds ``kept``
    (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the
    number of gaps cut. Strings lie within one text, may overlap and are judged
    on the input. A null text is empty; repeated rows are repeated strings; an
    empty table gives an empty table.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    blocks = B.pack(docs)
    buckets = B.bucket_count(docs.sparkSession, blocks)
    questions = B.ask(blocks, buckets, lambda rows: _Anchors(rows, length, buckets).questions())
    verdicts = B.stored(B.answer(questions, buckets, _judge), "anchor-verdicts")

    def surroundings(rows: pa.RecordBatch, replies: dict[int, bytes], block: int) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(rows, length, buckets)
        flags = anchors.flags(replies)
        sent = _surroundings(anchors, flags, block, buckets)
        hashes = [x for _, _, x in anchors.spread_strings(flags)]
        distinct, counts = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
        sent += [(-1 - number, np.int64(len(span)).tobytes() + (counts[span] > 1).tobytes() + B.short_hashes(distinct[span])) for number, span in B.Routed(distinct, buckets).spans.items()]
        yield from B.post(sent, block, buckets)

    def settle(number: int, blocks: list[int], payloads: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        if number >= 0:
            return _compare(payloads, length, number)
        return zip(blocks, [buckets - 1 - number] * len(blocks), _again(payloads))

    compared = B.conclude(blocks, verdicts, surroundings, B.POSTED, with_block=True)
    settled = B.exchange(compared, buckets, settle)

    def finish(rows: pa.RecordBatch, replies: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(rows, length, buckets)
        flags = anchors.flags(replies)
        spans = [np.frombuffer(x, np.int64).reshape(-1, 3) for number, x in replies.items() if number < 0]
        whole = np.flatnonzero((flags[anchors.inverse] & SETTLED > 0) & (anchors.left + anchors.right >= length))
        spans.append(np.stack([anchors.part[whole], (anchors.at - anchors.left)[whole], (anchors.at + anchors.right)[whole]], axis=1))
        spread = list(anchors.spread_strings(flags))
        distinct, inverse = np.unique(np.concatenate([x for _, _, x in spread]) if spread else np.zeros(0, np.uint64), return_inverse=True)
        answers = {number - buckets: x for number, x in replies.items() if number >= buckets}
        again = B.Routed(distinct, buckets).gather(answers, lambda reply, n: np.unpackbits(np.frombuffer(reply, np.uint8), count=n), bool)[inverse]
        seen = 0
        for number, starts, _ in spread:
            hit = starts[again[seen : seen + len(starts)]]
            seen += len(starts)
            spans.append(np.stack([np.full(len(hit), number), hit, hit + length], axis=1))
        spans = np.concatenate(spans)
        for number, (part, (data, offsets)) in enumerate(anchors.parts):
            mine = spans[spans[:, 0] == number]
            gone = covered(mine[:, 1], mine[:, 2], len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            begins[inner] = gone[inner]
            count = lambda x: np.concatenate(([0], np.cumsum(x)))[offsets]
            kept = count(~gone).astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]).cast(pa.binary())
            numbers = [pa.array(np.diff(x), pa.int64()) for x in (offsets, count(gone), count(begins))]
            yield pa.record_batch([*part.columns, texts, *numbers], [*part.schema.names, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType(list(docs.schema)).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return B.conclude(blocks, verdicts.union(settled), finish, schema)


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document, a digest of those kept, and the text they make.

    A cut may fall inside a character; what is left of it becomes a replacement character in ``text``.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
