"""Packing: an exact round trip of ids, full sequences, and neighbours on the curve."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parkcast.llm.curve_packing import hilbert_keys, pack_along_curve
from tests.llm.cases import documents, made_up_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_each_cell_once_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_give_back_every_document(spark):
    texts = [*made_up_texts(), "It's 2024, <|endoftext|> ÀÉ é \x1c!? ΑΣ", "naïve word\x85x"]
    docs = documents(spark, texts)
    pieces, tokenizer = pack_along_curve(docs, VOCABULARY, 256).collect(), Tokenizer.from_file(VOCABULARY)
    got, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) and p.length == len(p.ids) // 4
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert dict(got) == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    for number, spans in sequences.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 256 or number == max(sequences)
    assert pack_along_curve(docs.limit(0), VOCABULARY).count() == 0
