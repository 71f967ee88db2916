"""Removal of repeated strings against a brute-force version."""

import hashlib
import random
from collections import Counter

import pytest

from parkcast.llm import blocks, repeated_strings
from parkcast.llm.repeated_strings import remove_repeated_strings, repeats_in_group
from tests.llm.cases import documents, made_up_texts


def expected(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("length, block_bytes, in_block, common", [(100, 8 << 20, 16, 5000), (100, 4000, 2, 5000), (130, 9000, 16, 3), (400, 20_000, 0, 0)])
def test_matches_brute_force(spark, monkeypatch, length, block_bytes, in_block, common):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_strings, "COMMON_IN_BLOCK", in_block)
    monkeypatch.setattr(repeated_strings, "COMMON", common)
    docs = documents(spark, [*made_up_texts(90), "\0" * 500, "\0" * 300, "ab\0" * 200])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, length).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], length)


def test_repeats_reach_beyond_neighbours():
    rng = random.Random(4)
    for _ in range(300):
        n, size = rng.randint(2, 9), 8
        before, after = ([bytes(rng.choice(b"ab") for _ in range(size)) for _ in range(n)] for _ in range(2))
        same = lambda x, y: next((k for k in range(size) if x[k] != y[k]), size)
        pairs = {i: {(same(before[i], before[j]), same(after[i], after[j])) for j in range(n) if i != j} for i in range(n)}
        reach = lambda spans: {(-a, b) for left, right in spans for a in range(left + 1) for b in range(right + 1) if a + b == 9}
        got = {i: set() for i in range(n)}
        for i, left, right in repeats_in_group(before, after, 9):
            got[i].add((left, right))
        assert {i: reach(x) for i, x in got.items()} == {i: reach(x) for i, x in pairs.items()}


def test_report_has_the_text_that_is_left(spark, tmp_path):
    # Made-up texts: the repeated string begins inside the two bytes of a character.
    shared = "\u00a9" + "abcdefg " * 60
    docs = documents(spark, ["first " + shared, "other \u00e9" + shared[1:], "alone", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {i: kept for i, (_, _, _, kept) in expected([(r.doc_id, r.text) for r in docs.collect()], 400).items()}
    rows = repeated_strings.repeated_string_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in rows} == {i: kept.decode(errors="replace") for i, kept in want.items()}
    assert {r.doc_id: r.kept_sha256 for r in rows} == {i: hashlib.sha256(kept).hexdigest() for i, kept in want.items()}
    assert any("\ufffd" in r.text for r in rows)


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, ["a"]).limit(0)).count() == 0
