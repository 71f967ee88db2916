"""Find documents with equal texts by splitting them on successive bytes.

All documents start as one class. Each round splits every class by the next
bytes of the texts, from the front, as a radix sort that begins with the most
significant digit does. A class of one document is finished, and so is a class
whose texts have ended, which are then equal byte for byte: no digest decides.
Digits grow from round to round, so that texts of megabytes need few rounds,
and only unfinished classes are shuffled again.

Copies that lie next to each other in the input are bundled before the first
shuffle. A text that a third of all documents share is thus shuffled once for
each batch of input rows, not for each document. Different texts may share
their start as often, such as a licence. Such hot classes are counted with
partial sums and broadcast, so that their rows need not meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkcast.llm.blocks import discard, release_memory, stored
from parkcast.llm.text import slices
from parkcast.session import table_path

#: Bytes that the first round looks at; later rounds look at ``WIDER`` times as many as the one before.
FIRST_DIGIT = 32
WIDER = 16
#: Bytes of text within which copies are bundled.
BUNDLE_BYTES = 16 << 20
#: Classes that may be hot in a round, and bytes of their digits.
HOT_CLASSES = 1000
HOT_BYTES = 64 << 20


def _bundled(docs: DataFrame) -> DataFrame:
    """One row per text and batch, with the ids and row numbers of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=BUNDLE_BYTES):
                codes = part["text"].dictionary_encode()
                order = np.argsort(codes.indices.to_numpy(), kind="stable")
                starts = np.searchsorted(codes.indices.to_numpy()[order], np.arange(len(codes.dictionary) + 1))
                members = pa.StructArray.from_arrays([part["doc_id"].take(order), part["row"].take(order)], ["doc_id", "row"])
                yield pa.record_batch([codes.dictionary, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), members)], ["text", "members"])
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"text string, members array<struct<doc_id: {kind}, row: long>>")


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the document with the largest ``doc_id`` stays; if rows
    repeat that id, one of them. A null text counts as empty, and a null id as
    the smallest. Other columns of ``docs`` are left out. An empty table gives
    an empty table.
    """
    texts = _bundled(docs).select(F.col("text").cast("binary").alias("text"), "members", F.lit(0).cast("long").alias("class"))
    bundled = stored(texts, "bundled-texts")
    finished, open_rows, start, width = [], bundled, 1, FIRST_DIGIT
    while True:
        n = open_rows.count()
        own_last, own_copies = F.array_max("members"), F.size("members").cast("long")
        rows = open_rows.select("*", F.substring("text", start, width).alias("digit"), own_last.alias("last"), own_copies.alias("copies"))
        # Fewer than ``hot_classes`` classes can hold more rows than this, so they may be broadcast.
        hot_classes = max(1, min(HOT_CLASSES, HOT_BYTES // width))
        totals = (F.count("*").alias("rows"), F.max("last").alias("hot_last"), F.sum("copies").alias("hot_copies"))
        hot = rows.groupBy("class", "digit").agg(*totals).filter(F.col("rows") > n // hot_classes + 1).drop("rows")
        rows = rows.join(F.broadcast(hot), ["class", "digit"], "left")

        # Rows of one class that agree in this digit are a new class, named after its last row. Rows of
        # hot classes know it already and are spread.
        alike = Window.partitionBy("class", "digit", F.when(F.col("hot_last").isNotNull(), F.col("last.row")))
        last = F.coalesce("hot_last", F.max("last").over(alike))
        alone = F.col("hot_last").isNull() & (F.count("*").over(alike) == 1)
        split = rows.select(
            "text",
            "members",
            last.alias("last"),
            F.coalesce("hot_copies", F.sum("copies").over(alike)).alias("copies"),
            (alone | (F.octet_length("digit") < width)).alias("finished"),
        )
        split = stored(split, "equal-starts")
        finished.append(split.filter("finished"))
        open_rows = split.filter("NOT finished").select("text", "members", F.col("last.row").alias("class"))
        if open_rows.isEmpty():
            break
        start, width = start + width, width * WIDER
    discard(bundled)

    rows = reduce(DataFrame.union, finished).select("text", "last", "copies", F.explode("members").alias("member"))
    return rows.select(
        "member.doc_id",
        F.col("text").cast("string").alias("text"),
        F.col("last.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("member.row") == F.col("last.row")).alias("kept"),
    )


def equal_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the equal one that stays, the number of equal ones and the text's SHA-256."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return group_equal_texts(docs).select("doc_id", "keep_id", "group_size", "kept", F.sha2("text", 256).alias("text_sha256"))


#: What ``equal_text_report`` returns, over a view ``documents``.
EQUAL_TEXT_REPORT_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
