"""Remove word windows that an earlier document already has.

Every run of 13 words gets a rolling hash. Blocks of documents send their
distinct hashes to hash buckets, where the smallest document id of each hash is
found; windows that repeat a smaller id's are marked, and overlapping marks
merge into the longest spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm import blocks as B
from parkcast.llm.text import covered, slices, split_words, texts_of, word_hashes, word_windows
from parkcast.session import table_path

#: Stands for a missing document id, which counts as the largest.
NO_ID = np.iinfo(np.int64).max


class _Windows:
    """The windows of a block, and the order in which its distinct hashes are sent."""

    def __init__(self, rows: pa.RecordBatch, width: int, buckets: int):
        self.ids = rows["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        hashes, owners, self.parts, base = [], [], [], 0
        for part in slices(rows):
            texts = texts_of(part["text"])
            words = split_words(texts)
            at, windows = word_windows(word_hashes(texts, words), words, width)
            hashes.append(windows)
            owners.append(words.owner[at] + base)
            self.parts.append((part, texts, words, at))
            base += len(part)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        # Rows are sorted by id, so a hash is first met in the smallest document of the block.
        self.distinct, first, self.inverse = np.unique(every, return_index=True, return_inverse=True)
        self.first_owner = self.owner[first]
        self.routed = B.Routed(self.distinct, buckets, self.first_owner)

    def sent(self) -> Iterator[tuple[int, bytes]]:
        for number, span in self.routed.spans.items():
            owners, counts = np.unique(self.first_owner[span], return_counts=True)
            head = np.int64(len(owners)).tobytes() + self.ids[owners].tobytes() + counts.astype(np.int32).tobytes()
            yield number, head + B.short_hashes(self.distinct[span])

    def repeats(self, replies: dict[int, bytes]) -> np.ndarray:
        """For each window, whether a document with a smaller id has it."""
        read = lambda reply, n: np.unpackbits(np.frombuffer(reply, np.uint8), count=n)
        earlier = self.routed.gather(replies, read, bool)
        return earlier[self.inverse] | (self.ids[self.owner] > self.ids[self.first_owner][self.inverse])


def _earlier(payloads: list[bytes]) -> list[bytes]:
    """A bit for each hash of each payload: whether another payload has it with a smaller id."""
    hashes, ids = [], []
    for payload in payloads:
        n = int(np.frombuffer(payload, np.int64, 1)[0])
        owners = np.frombuffer(payload, np.int64, n, 8)
        counts = np.frombuffer(payload, np.int32, n, 8 + 8 * n)
        hashes.append(B.wide_hashes(payload, 8 + 12 * n))
        ids.append(np.repeat(owners, counts))
    every, owner = np.concatenate(hashes), np.concatenate(ids)
    order = np.argsort(every)
    first = np.flatnonzero(np.concatenate(([True], np.diff(every[order]) != 0)))
    smallest = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    bits = np.zeros(len(every), bool)
    bits[order] = smallest < owner[order]
    return [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum([len(x) for x in hashes])[:-1])]


def _cut(texts, words, gone: np.ndarray, column: pa.Array) -> pa.Array:
    """Take words out together with the white space after them; other texts stay as they are."""
    if not gone.any():
        return column
    # A removed word's bytes reach to the next word of its text, or to the text's end.
    until = np.append(words.starts[1:], texts.offsets[-1])
    last = words.first[1:][np.diff(words.first) > 0] - 1
    until[last] = texts.offsets[1:][np.diff(words.first) > 0]
    keep = ~covered(words.starts[gone], until[gone], len(texts.data))
    offsets = np.concatenate(([0], np.cumsum(keep)))[texts.offsets]
    cut = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[keep])])
    return pa.compute.if_else(column.is_null(), pa.scalar(None, column.type), cut.cast(column.type))


def remove_repeated_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text``; further columns stay. Adds
    ``n_words`` and ``n_removed``. Windows are judged on the input texts. A
    null text stays null and has no words; rows without an id count as the
    last ones; rows with equal ids do not remove each other's words; an empty
    table gives an empty table.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = B.pack(docs)
    buckets = B.bucket_count(docs.sparkSession, blocks)
    asked = B.ask(blocks, buckets, lambda rows: _Windows(rows, width, buckets).sent())

    def finish(rows: pa.RecordBatch, replies: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(rows, width, buckets)
        repeats, seen = windows.repeats(replies), 0
        for part, texts, words, at in windows.parts:
            hit = at[repeats[seen : seen + len(at)]]
            seen += len(at)
            gone = covered(hit, hit + width, len(words.starts))
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
            columns = [_cut(texts, words, gone, x) if name == "text" else x for name, x in zip(part.schema.names, part.columns)]
            counts = [pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64())]
            yield pa.record_batch([*columns, *counts], [*part.schema.names, "n_words", "n_removed"])

    schema = T.StructType(list(docs.schema)).add("n_words", T.LongType()).add("n_removed", T.LongType())
    return B.conclude(blocks, B.answer(asked, buckets, _earlier), finish, schema)


def repeated_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of those kept, joined by single spaces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
