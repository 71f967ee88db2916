"""Both quality judges on made-up trusted text and junk, and their counts against plain Python."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkcast.llm import language_model
from parkcast.llm.language_model import gram_probabilities, judge_by_perplexity
from parkcast.llm.quality_rules import judge_by_rules
from parkcast.llm.trusted import trusted_ids
from tests.llm.cases import documents, made_up_texts, split


def corpus(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    good = [" ".join(rng.choice(stems) for _ in range(rng.randint(30, 200))) for _ in range(300)]
    junk = [" ".join(rng.choice("#*$%|<>QXZ") * 3 + rng.choice("kqxz") * 2 for _ in range(100)) for _ in range(40)]
    docs = documents(spark, [*good, *junk, None, ""], list(range(342)))
    return docs, spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(305, 0, 0), (306, 1, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")


def test_both_judges_keep_good_text_and_reject_junk(spark, monkeypatch):
    docs, labels = corpus(spark)
    whole = {r.doc_id: (r.perplexity, r.kept) for r in judge_by_perplexity(docs, trusted_ids(labels)).collect()}
    monkeypatch.setattr(language_model, "SHARD_ROWS", 100)
    sharded = {r.doc_id: (r.perplexity, r.kept) for r in judge_by_perplexity(docs, trusted_ids(labels)).collect()}
    rules = {r.doc_id: r.kept for r in judge_by_rules(docs, trusted_ids(labels)).collect()}
    assert len(whole) == len(rules) == 342
    for i, (perplexity, kept) in whole.items():
        assert kept == sharded[i][1] and np.isclose(perplexity or 0, sharded[i][0] or 0)
    for kept in ({i: k for i, (_, k) in whole.items()}, rules):
        assert sum(kept[i] for i in range(200, 300)) >= 95 and not any(kept[i] for i in range(300, 340))
    assert whole[340] == (None, True) and whole[341] == (None, True) and not rules[340]


@pytest.mark.parametrize("size, least", [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_rules_reject_prose_with_a_few_toxic_words(spark, size, least):
    """Labelled toxic documents of a large vocabulary, whose labels the judge doesn't see."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_by_rules(docs.select("doc_id", "text"), trusted_ids(labels)).filter("not base_failed").join(labels, "doc_id")
    rejected = {r.toxic: r.share for r in judged.filter("quality = 1").groupBy("toxic").agg(F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[1] > least and rejected[0] < 0.01


def test_without_trusted_text_or_rows(spark):
    docs, labels = corpus(spark)
    none = trusted_ids(labels.limit(0))
    assert all(r.kept for r in judge_by_perplexity(docs, none).collect())
    assert judge_by_perplexity(docs.limit(0), none).count() == judge_by_rules(docs.limit(0), none).count() == 0
    assert {r.kept == (not r.base_failed) for r in judge_by_rules(docs, none).collect()} == {True}


def test_probabilities_after_each_context_sum_to_one(spark):
    text = b"\n" * 4 + b"the cat sat on the mat, the rat sat on the cat and the hat" * 3 + b"thin cats"
    counts = Counter(int.from_bytes(text[k : k + 5], "big") for k in range(len(text) - 4))
    rows = [(g >> 8 << 8 | b, counts.get(g >> 8 << 8 | b, 0)) for g in (*list(counts)[::9], int.from_bytes(b"zzzz ", "big")) for b in range(256)]
    table = {g: n for g, n in rows} | dict(counts)
    got = gram_probabilities(spark.createDataFrame(list(table.items()), "gram long, n long")).toPandas()
    p = {g: float(np.exp(x)) for g, x in zip(got.gram, got.log_p)}
    for g, _ in rows[::256]:
        assert abs(sum(p[g >> 8 << 8 | b] for b in range(256)) - 1) < 1e-4
    assert p[int.from_bytes(b"the c", "big")] > p[int.from_bytes(b"the x", "big")] > 0


def test_counts_match_plain_python(spark):
    texts = [*made_up_texts(), "a\n\nb\na\n \n \nb#|\n", "x y " * 30, "é é#é é"]
    docs = documents(spark, texts).selectExpr("*", "0 as score")
    got = judge_by_rules(docs, docs.select("doc_id").limit(0)).collect()
    for r in got:
        text, words = r.text or "", split(r.text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if split(x)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
