"""Benchmark passages in documents against a brute-force version."""

import re

import pytest

from parkcast.llm import benchmark_overlap
from parkcast.llm.benchmark_overlap import mark_benchmark_overlap
from tests.llm.cases import documents, made_up_texts


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    runs = {}
    for name, text in items:
        words = split(text)
        width = min(10, len(words))
        for k in range(len(words) - width + 1 if width and name else 0):
            runs.setdefault(tuple(words[k : k + width]), set()).add(name)
    out = {}
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for width in range(1, 11):
            for k in range(len(words) - width + 1):
                if names := runs.get(tuple(words[k : k + width])):
                    found |= names
                    hit.update(range(k, k + width))
        out[i] = (len(words), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("part_bytes", [16 << 20, 500])
def test_matches_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(benchmark_overlap, "PART_BYTES", part_bytes)
    texts = [t for t in made_up_texts() if t]
    prose = " ".join(texts[0].split() + texts[3].split())
    items = [("i1", texts[2][:400].upper()), ("i2", texts[2][100:500]), ("i10", "one"), ("i3", " ".join(prose.split()[3:9])), ("i4", ""), ("i5", None), ("i6", texts[-3]), (None, texts[1]), ("i1", texts[2][:400].upper())]
    docs = documents(spark, [*made_up_texts(), "ONE", "one", f"- {texts[2]} - {texts[2]}"])
    got = mark_benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    spans = lambda r: [w for a, b in zip(r.hit_starts, r.hit_ends) for w in range(a, b)]
    assert {r.doc_id: (r.n_words, spans(r), r["items"]) for r in got} == expected([(r.doc_id, r.text) for r in docs.collect()], items)


def test_empty_tables(spark):
    docs = documents(spark, ["a b c", None])
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r["items"] for r in mark_benchmark_overlap(docs, none).collect()] == [[], []]
    assert mark_benchmark_overlap(docs.limit(0), none).count() == 0
