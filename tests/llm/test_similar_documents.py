"""Similarity groups against a brute-force comparison of all pairs."""

import random
from collections import Counter

import pytest

from parkcast.llm import blocks, similar_documents
from parkcast.llm.components import components
from parkcast.llm.similar_documents import group_similar
from tests.llm.cases import documents, made_up_texts, split


def smallest_reached(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in split(text)]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    ids = sorted(sets)
    similar = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if similar(a, b)]
    roots, degrees = smallest_reached(ids, links), Counter(i for link in links for i in link)
    return {i: (len(sets[i]), roots[i], degrees[i]) for i in ids}


def edited_copies(seed: int) -> list[str]:
    """A made-up text changed word by word, in steps and in stars, so that similarities lie around the limit."""
    rng, out = random.Random(seed), []
    base = [str(rng.randrange(10_000)) for _ in range(120)]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = str(rng.randrange(10_000))
        if rng.random() < 0.3:
            del words[: rng.randint(1, 9)]
        if rng.random() < 0.3:
            base = words
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("width, percent, block_bytes", [(3, 90, 3000), (5, 80, 8 << 20)])
def test_matches_brute_force(spark, monkeypatch, width, percent, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(similar_documents, "PART_SETS", 7)
    monkeypatch.setattr(similar_documents, "COMPARED_SHINGLES", 50)
    docs = documents(spark, [*made_up_texts(80), *edited_copies(1), *edited_copies(2), "A b", "a B", "a b c", "c"])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in group_similar(docs, width, percent, with_links=True).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], width, percent)


def test_odd_tables(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "a b c d e f", None], [None, 5, 5, 7])
    assert sorted((r.doc_id or 0, r.component_id) for r in group_similar(docs).collect()) == [(0, 5), (5, 5), (5, 5), (7, 7)]
    assert sorted(r.n_links for r in group_similar(docs, with_links=True).collect()) == [0, 2, 2, 2]
    assert group_similar(docs.limit(0), with_links=True).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reached(nodes, links)
