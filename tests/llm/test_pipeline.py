"""The pipeline over a small table: every stage's decisions take effect."""

import os

import corpus_pipeline
from tests.llm.cases import documents


def test_stages(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, source).write.parquet(path := str(tmp_path / stage.__name__))
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
        assert docs.columns == before or stage is corpus_pipeline.pack_sequences
    assert 1000 > sizes[0] > sizes[1] > sizes[3] > 500
    assert docs.select("doc_id").distinct().count() == sizes[3]


def test_odd_documents(spark, tmp_path):
    docs = documents(spark, [None, "", "one", "one", "x" * 5000, "a b c " * 3000], [None, 1, 2, 2, 3, 4])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {None, 1, 2, 3, 4}
