"""Workers need no copy of the library: every operator runs from a folder where it can't be imported."""

import os
import subprocess
import sys

import parkcast

SCRIPT = """
import os, sys, tempfile
sys.path.insert(0, {root!r})  # for this process only
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate())
try:
    spark.range(1).mapInArrow(lambda batches: (__import__("parkcast") and batch for batch in batches), "id long").collect()
except Exception:
    pass
else:
    raise SystemExit("workers can import the library here")

from parkcast.llm import (benchmark_overlap, conversation_repair, curve_packing, exact_copies, hard_negatives, language_model, main_text,
                          quality_rules, repeated_strings, repeated_windows, similar_documents)
text = " ".join(map(str, range(60)))
docs = spark.createDataFrame([(i, text + " %d." % (i % 3), "en", "s", 9) for i in range(12)], "doc_id long, text string, lang string, source string, n_chars long")
trusted = docs.select("doc_id").filter("doc_id < 9")
pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.com/").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"))
turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), "text")
vectors = docs.select(F.col("doc_id").alias("vec_id"), (F.col("doc_id") % 2).alias("label"), F.array(F.lit(0.5), F.col("doc_id") / 9).alias("embedding"))
results = [
    benchmark_overlap.mark_benchmark_overlap(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    conversation_repair.repair_conversations(turns),
    curve_packing.pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    exact_copies.group_equal_texts(docs),
    hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 2 == 0),
    language_model.judge_by_perplexity(docs, trusted),
    main_text.extract_main_text(pages),
    quality_rules.judge_by_rules(docs, trusted),
    repeated_strings.remove_repeated_strings(docs),
    repeated_windows.remove_repeated_windows(docs),
    similar_documents.group_similar(docs, width=5, percent=80, with_links=True),
]
print([len(x.collect()) > 0 for x in results].count(True), "of", len(results))
"""


def test_operators_run_where_workers_lack_the_library(tmp_path):
    root = os.path.dirname(os.path.dirname(parkcast.__file__))
    places = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=tmp_path, env=places, capture_output=True, text=True)
    assert done.stdout.strip() == "11 of 11", done.stderr[-3000:]
