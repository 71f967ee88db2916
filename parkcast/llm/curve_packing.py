"""Pack tokenised documents into fixed-length sequences along a space-filling curve.

Each document becomes a short vector: the signs of its words' hashes, summed
and scaled. The vector's cell on a Hilbert curve is the sort key, so documents
with similar words come near each other in the order and share sequences. The
documents are laid end to end in that order and cut every ``length`` tokens,
which leaves only the last sequence with padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.llm.blocks import release_memory, stored
from parkcast.llm.text import SPACED, slices, split_words, texts_of, word_hashes
from parkcast.session import table_path

#: Dimensions of a document's vector, and bits for each on the curve.
DIMENSIONS, BITS = 5, 8
#: Words whose ids a task remembers.
REMEMBERED = 1_500_000
#: New words that are tokenised in one call.
JOINED = 4000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative cell coordinates below ``2**bits``.

    Skilling's transform of the coordinates, after which their bits interleave.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        q, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    change = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        change ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= change
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> level & 1
    return keys


def _cells(hashes: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Curve cells of each text: for each dimension the sum of its words' signs over its usual spread."""
    spread = np.sqrt(np.maximum(np.diff(first), 1))
    sums = [np.diff(np.concatenate(([0], np.cumsum(((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1)))[first]) / spread for d in range(DIMENSIONS)]
    return (((np.tanh(np.stack(sums, axis=1) / 4) + 1) / 2) * ((1 << BITS) - 1)).astype(np.int64)


class _WordIds:
    """Token ids of words, each tokenised once while it is remembered.

    White space always separates tokens of this kind of vocabulary, so a text's
    ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # A token of its own that words are joined with, since calls for single words are slow.
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark = max(added, default=None)
        self.mark_text = added[self.mark].content if added else None
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        if self.mark is None or any(self.mark_text in text for text in texts):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark_text.join(texts)], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1

    def __call__(self, data: np.ndarray, words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each word has."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(np.append(self.keys, 0)[place] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            ids, sizes = map(np.concatenate, zip(*(self.encode(texts[at : at + JOINED]) for at in range(0, len(texts), JOINED))))
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate((self.ids, ids))
            for name, values in (("keys", distinct[new]), ("begins", begins), ("sizes", sizes)):
                setattr(self, name, np.insert(getattr(self, name), place[new], values))
            place = np.searchsorted(self.keys, distinct)
        sizes = self.sizes[place][inverse]
        at = np.repeat(self.begins[place][inverse] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.ids[at], sizes


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of each text followed by ``end_id``, as 16-bit or 32-bit little-endian integers, with its curve key."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer)
    kind = np.uint16 if vocabulary.get_vocab_size() <= 1 << 16 else np.uint32
    definition = vocabulary.to_str()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, row = _WordIds(definition), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part["text"])
                words = split_words(texts, SPACED)
                hashes = word_hashes(texts, words)
                ids, sizes = ids_of(texts.data, words, hashes)
                ends = np.concatenate(([0], np.cumsum(sizes)))[words.first]
                ids = np.insert(ids.astype(kind), ends[1:], end_id)
                ends = (ends + np.arange(len(ends))) * kind().itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
                keys = hilbert_keys(_cells(hashes, words.owner, words.first), BITS)
                columns = [pa.array(np.arange(row, row + len(part))), part["doc_id"], pa.array(keys), pa.array(np.diff(ends) // kind().itemsize), packed]
                yield pa.record_batch(columns, ["row", "doc_id", "key", "doc_tokens", "ids"])
                row += len(part)
        del ids_of
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, key long, doc_tokens long, ids binary"), kind


def running_offsets(rows: DataFrame) -> DataFrame:
    """Tokens before each row in the order of the curve, summed within range partitions and then over them."""
    ranged = rows.select("key", "row", "doc_tokens").repartitionByRange("key", "row").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "curve-order")
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    bases = sums.select("part", F.coalesce(F.sum("tokens").over(before("part")), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0))
    return ranged.withColumn("inner", inner).join(bases, "part").select("row", (F.col("inner") + F.col("base")).alias("begin"))


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut all documents' tokens into sequences of ``length``, neighbours on the curve together.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    vocabulary that splits at white space. Returns a row for each piece:
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A null or empty text has the end token alone; repeated rows are
    packed as often as they come; an empty table gives no pieces.
    """
    rows, kind = tokenize(docs, tokenizer, end_id)
    rows = stored(rows, "token-ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            begin, tokens = batch["begin"].to_numpy(), batch["doc_tokens"].to_numpy()
            pieces = (begin + tokens - 1) // length - begin // length + 1
            of = np.repeat(np.arange(len(tokens)), pieces)
            sequence = begin[of] // length + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = np.maximum(begin[of], sequence * length)
            high = np.minimum((begin + tokens)[of], (sequence + 1) * length)
            start = low - begin[of]
            for first in range(0, len(of), 2000):
                some = slice(first, first + 2000)
                ids, last = [], -1
                for i, a, b in zip(of[some].tolist(), start[some].tolist(), (high - begin[of])[some].tolist()):
                    if i != last:
                        whole, last = np.frombuffer(batch["ids"][i].as_buffer(), kind), i
                    ids.append(whole[a:b].astype("<u4").tobytes())
                numbers = [start, high - low, None, tokens[of], sequence, low - sequence * length]
                columns = [pa.array(ids, pa.binary()) if x is None else pa.array(x[some], pa.int64()) for x in numbers]
                yield pa.record_batch([batch["doc_id"].take(pa.array(of[some])), *columns], names)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.join(running_offsets(rows), "row").mapInArrow(run, schema)


def packing_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a digest of its ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_along_curve(docs, tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
