"""Packed row blocks, and questions that blocks ask of all other blocks.

Operators that compare every document with every other one would shuffle the
texts several times. Instead the rows are written once as compressed blocks of
a few megabytes. Each block then sends short questions (hashes) to hash
buckets, a bucket answers in a bit or a few bytes per question, and the answers
return to the block, which works out its rows with the texts at hand. The
blocks are a written table, so a lost executor costs no recomputed questions.

Each block has a letter for each bucket. So that letters don't grow with the
square of the data, more than ``FAN_OUT`` buckets are reached in two steps: a block
sends one parcel for each route of many buckets, and a crowd of blocks has its
parcels of a route sorted into one for each bucket. The answers go the same way
back.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkcast.llm.text import mix, slices
from parkcast.session import scratch_path

#: Bytes of text in a block; a longer text makes a block of its own.
BLOCK_BYTES = 4 << 20
#: Buckets that a block writes to directly.
FAN_OUT = 512
#: Bytes of a hash that are sent to its bucket.
HASH_BYTES = 7
#: A side of a join with at most this many keys may be broadcast (about 100 MB as a hash table).
BROADCAST_KEYS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Cuts the lineage: later jobs read the files, also after losing executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` or ``pack`` wrote and that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def by_keys(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Join with a table of keys that is broadcast only if it is small.

    ``keys`` should be stored or cheap, as it is counted first. Beyond
    ``BROADCAST_KEYS`` rows both sides are shuffled.
    """
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, on, how)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Spark keeps Python workers for later stages, and the C library would keep
    what large arrays took there, a few hundred megabytes in each worker.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc lack it
    if trim:
        trim(0)


def _unpack(rows: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(rows) as stream:
        table = stream.read_all()
    return table.combine_chunks().to_batches()[0]


def pack(docs: DataFrame, order: str = "doc_id") -> DataFrame:
    """Write all rows as blocks ``(block, rows)``, each sorted by ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        partition, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                part = part.sort_by(order)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                rows = pa.array([sink.getvalue().to_pybytes()], pa.binary())
                yield pa.record_batch([pa.array([(partition << 32) + count], pa.int64()), rows], ["block", "rows"])
                count += 1
        release_memory()

    spark = docs.sparkSession
    path = scratch_path(spark, "blocks")
    docs.mapInArrow(run, "block long, rows binary").write.option("compression", "none").parquet(path)
    return spark.read.schema("block long, rows binary").parquet(path)


class Routed:
    """Distinct hashes dealt to buckets; ``spans`` lists those of each bucket, in the order of ``within``."""

    def __init__(self, hashes: np.ndarray, buckets: int, within: np.ndarray | None = None):
        # Other bits than those that travel pick the bucket, so that both together tell hashes apart.
        bucket = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable") if within is None else np.lexsort((within, bucket))
        numbers, starts = np.unique(bucket[order], return_index=True)
        self.hashes, self.spans = hashes, dict(zip(numbers.tolist(), np.split(order, starts[1:])))

    def gather(self, replies: dict[int, bytes], read: Callable[[bytes, int], np.ndarray], kind) -> np.ndarray:
        """One value for each hash, read from the buckets' replies."""
        values = np.zeros(len(self.hashes), kind)
        for number, span in self.spans.items():
            values[span] = read(replies[number], len(span))
        return values


def short_hashes(hashes: np.ndarray) -> bytes:
    """The bytes of each hash that travel to its bucket."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def wide_hashes(payload: bytes, offset: int = 0) -> np.ndarray:
    short = np.frombuffer(payload, np.uint8, offset=offset).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :HASH_BYTES] = short
    return wide.view(np.uint64).ravel()


_PARCELS = "route int, crowd int, block long, letters array<struct<bucket: int, content: binary>>"
_SORTED = "bucket int, route int, crowd int, letters array<struct<block: long, content: binary>>"
_ANSWERED = "route int, crowd int, letters array<struct<block: long, bucket: int, content: binary>>"
_REPLIES = "block long, letters array<struct<bucket: int, content: binary>>"


def _routes(buckets: int) -> int:
    """Routes that lead to the buckets: one for each, or as many as each then has buckets."""
    return buckets if buckets <= FAN_OUT else math.isqrt(buckets - 1) + 1


def _parcels(letters: pa.Table, by: str, **same: int) -> pa.Table:
    """One row for each value of ``by``, with the other columns as its letters; ``same`` are further columns."""
    letters = letters.sort_by(by)
    keys = letters[by].to_numpy()
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    names = [name for name in letters.column_names if name != by]
    content = pa.StructArray.from_arrays([letters[name].combine_chunks() for name in names], names)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    further = {name: pa.array(np.full(len(starts), value), pa.int32()) for name, value in same.items()}
    return pa.table({by: letters[by].take(pa.array(starts)), **further, "letters": pa.ListArray.from_arrays(offsets, content)})


def _letters(parcels: pa.Table) -> pa.Table:
    """All letters of some parcels, with the parcels' other columns."""
    lists = parcels["letters"].combine_chunks()
    of, letters = pc.list_parent_indices(lists), lists.flatten()
    columns = {name: parcels[name].take(of) for name in parcels.column_names if name != "letters"}
    return pa.table(columns | {field.name: pc.struct_field(letters, field.name) for field in letters.type})


def post(sent: list[tuple[int, bytes]], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """A block's letters ``(bucket, content)`` in parcels; a bucket may also be a number from ``-buckets`` to -1."""
    if not sent:
        return
    numbers, contents = zip(*sent)
    routes = _routes(buckets)
    route = np.array(numbers) // -(-buckets // routes)
    crowd = int(mix(np.array([block], np.uint64))[0] % np.uint64(routes))
    letters = pa.table({"route": pa.array(route, pa.int32()), "bucket": pa.array(numbers, pa.int32()), "content": pa.array(contents, pa.binary())})
    parcels = _parcels(letters, "route", crowd=crowd)
    parcels = parcels.add_column(2, "block", pa.array([block] * len(parcels), pa.int64()))
    yield from parcels.combine_chunks().to_batches()


def exchange(posted: DataFrame, buckets: int, settle: Callable[[int, list[int], list[bytes]], Iterator[tuple[int, int, bytes]]]) -> DataFrame:
    """Bring all letters of a bucket together and its replies back to the blocks.

    ``settle`` takes a bucket, the blocks that wrote to it and what they wrote, and
    yields replies as ``(block, number, content)``.
    """

    def settled(letters: pa.Table, bucket: int) -> pa.Table:
        replies = list(settle(bucket, letters["block"].to_pylist(), letters["content"].to_pylist()))
        release_memory()
        blocks, numbers, contents = zip(*replies) if replies else ((), (), ())
        return pa.table({"block": pa.array(blocks, pa.int64()), "bucket": pa.array(numbers, pa.int32()), "content": pa.array(contents, pa.binary())})

    def directly(table: pa.Table) -> pa.Table:
        return _parcels(settled(_letters(table), table["route"][0].as_py()), "block")

    def sort(table: pa.Table) -> pa.Table:
        route, crowd = table["route"][0].as_py(), table["crowd"][0].as_py()
        return _parcels(_letters(table).select(["bucket", "block", "content"]), "bucket", route=route, crowd=crowd)

    def answer_crowds(table: pa.Table) -> pa.Table:
        letters, route = _letters(table), table["route"][0].as_py()
        crowd_of = dict(zip(letters["block"].to_pylist(), letters["crowd"].to_pylist()))
        replies = settled(letters, table["bucket"][0].as_py())
        replies = replies.append_column("crowd", pa.array([crowd_of[x] for x in replies["block"].to_pylist()], pa.int32()))
        found = _parcels(replies, "crowd", route=route)
        return found.select(["route", "crowd", "letters"])

    def to_blocks(table: pa.Table) -> pa.Table:
        return _parcels(_letters(table).select(["block", "bucket", "content"]), "block")

    if _routes(buckets) == buckets:
        return posted.groupBy("route").applyInArrow(directly, _REPLIES)
    by_bucket = posted.groupBy("route", "crowd").applyInArrow(sort, _SORTED)
    answered = by_bucket.groupBy("bucket").applyInArrow(answer_crowds, _ANSWERED)
    return answered.groupBy("route", "crowd").applyInArrow(to_blocks, _REPLIES)


def ask(blocks: DataFrame, buckets: int, questions: Callable[[pa.RecordBatch], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Let every block send one payload to each bucket that it has questions for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                yield from post(list(questions(_unpack(rows.as_py()))), block, buckets)
        release_memory()

    return blocks.mapInArrow(run, _PARCELS)


def answer(asked: DataFrame, buckets: int, answers: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Answer all payloads of a bucket together, one reply for each."""
    return exchange(asked, buckets, lambda bucket, blocks, payloads: zip(blocks, [bucket] * len(blocks), answers(payloads)))


def conclude(
    blocks: DataFrame,
    replies: DataFrame,
    work: Callable[..., Iterator[pa.RecordBatch]],
    schema,
    with_block: bool = False,
) -> DataFrame:
    """Bring the replies back to their blocks and let ``work(rows, replies)`` finish the rows.

    ``with_block`` gives ``work`` the block's number as well.
    """
    back = replies.groupBy("block").agg(F.flatten(F.collect_list("letters")).alias("replies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, got in zip(batch["block"].to_pylist(), batch["rows"], batch["replies"]):
                replies = {x["bucket"]: x["content"] for x in got.as_py() or ()}
                yield from work(_unpack(rows.as_py()), replies, *[block] * with_block)
        release_memory()

    return blocks.join(back, "block", "left").select("block", "rows", "replies").mapInArrow(run, schema)


#: What ``post`` yields, for functions that send letters of their own.
POSTED = _PARCELS


def bucket_count(spark: SparkSession, blocks: DataFrame, per_block: int = 1) -> int:
    """Buckets for questions: in proportion to the blocks, so that a bucket's size stays the same."""
    return max(1, blocks.select("block").count() * per_block)
