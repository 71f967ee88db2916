"""Exact copies against a plain grouping of the texts."""

import os
import random

import duckdb
import pytest

from parkcast.llm import exact_copies
from parkcast.llm.exact_copies import EQUAL_TEXT_REPORT_SQL, equal_text_report, group_equal_texts
from tests.llm.cases import documents, made_up_texts


@pytest.mark.parametrize("digit, bundle, hot", [(1, 200, 1), (8, 200, 1000), (32, 16 << 20, 5)])
def test_groups_match_equal_texts(spark, monkeypatch, digit, bundle, hot):
    monkeypatch.setattr(exact_copies, "HOT_CLASSES", hot)
    monkeypatch.setattr(exact_copies, "FIRST_DIGIT", digit)
    monkeypatch.setattr(exact_copies, "BUNDLE_BYTES", bundle)
    long = "long text " * 3000
    # Texts that differ in the last byte only, end at the edge of a digit, or begin another text.
    texts = [*made_up_texts(120), long, long, long + "a", long + "b", *("x" * n for n in (31, 32, 33, 32, 544, 544, 545)), *["hot"] * 200, *(f"common start {n % 40}" for n in range(100))]
    random.Random(1).shuffle(texts)
    docs = documents(spark, texts)
    expected = {}
    for row in docs.collect():
        expected.setdefault(row.text or "", []).append(row.doc_id)
    found = group_equal_texts(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = expected[row.text]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), row.doc_id == max(ids))


def test_odd_rows(spark):
    docs = documents(spark, ["a", "a", "a", None, "", "b"], [7, 7, 3, None, None, 1]).withColumn("class", exact_copies.F.lit(1)).withColumn("row", exact_copies.F.lit(1))
    rows = group_equal_texts(docs).collect()
    assert sorted((r.text, r.keep_id or 0, r.group_size) for r in rows) == [("", 0, 2), ("", 0, 2), ("a", 7, 3), ("a", 7, 3), ("a", 7, 3), ("b", 1, 1)]
    # One row of each group stays, also where rows repeat the id.
    assert sorted((r.text, r.doc_id) for r in rows if r.kept) == [("", None), ("a", 7), ("b", 1)]
    assert group_equal_texts(docs.limit(0)).count() == 0


def test_report_matches_statement(spark, sf001):
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf001, 'documents.parquet')}'")
        expected = con.execute(EQUAL_TEXT_REPORT_SQL).fetchall()
    found = equal_text_report(spark, sf001)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
