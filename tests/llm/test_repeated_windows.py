"""Removal of repeated word windows against a brute-force version."""

import pytest

from parkcast.llm import blocks
from parkcast.llm.repeated_windows import remove_repeated_windows
from tests.llm.cases import documents, made_up_texts, split


def expected(rows, width=13):
    smallest = {}
    for i, text in rows:
        words = split(text)
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            smallest[window] = min(i, smallest.get(window, i))
    out = {}
    for i, text in rows:
        words = split(text)
        gone = {j for k in range(len(words) - width + 1) if smallest[tuple(words[k : k + width])] < i for j in range(k, k + width)}
        out[i] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    docs = documents(spark, made_up_texts())
    got = {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in remove_repeated_windows(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_unaffected_texts_and_columns_stay(spark):
    text = " ".join(map(str, range(40)))
    docs = documents(spark, [f"  a\n\n{text} \n", f"b \t{text}", "c  d\r\n", None], [1, 2, 3, None]).selectExpr("*", "1 as n_words")
    got = {r.doc_id: r for r in remove_repeated_windows(docs).collect()}
    assert got[1].text == f"  a\n\n{text} \n" and got[3].text == "c  d\r\n" and got[None].text is None
    assert got[2].text == "b \t" and (got[2].n_words, got[2].n_removed, got[2].source) == (41, 40, "s1")


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = documents(spark, [text, text], [4, 4])
    assert [r.n_removed for r in remove_repeated_windows(docs).collect()] == [0, 0]
    assert remove_repeated_windows(docs.limit(0)).count() == 0
