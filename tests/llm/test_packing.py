"""Packed sequences: every id once, no gaps, and related documents together."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import packing
from tests.llm.test_pairs_and_passages import made_up_corpus


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(make_docs, rows, tokenizer_file, **options):
    return packing.pack_documents(make_docs(rows), tokenizer_file, **options).collect()


def check(rows, pieces, tokenizer_file, window):
    """All ids are there in order, and sequences are full or hold a power of two."""
    tokenizer, of_doc, of_sequence = Tokenizer.from_file(tokenizer_file), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        of_doc[p.doc_id].append((p.start, p.ids))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        at = 0
        for start, piece in sorted(of_doc[i]):
            assert (start, piece) == (at, ids[4 * at:4 * at + len(piece)])
            at += len(piece) // 4
        assert 4 * at == len(ids)
    for places in of_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= window and at & (at - 1) == 0


@pytest.mark.parametrize("options", [{}, {"window": 64}, {"window": 64, "shard_tokens": 500}])
def test_every_id_lies_in_one_piece(make_docs, tokenizer_file, options):
    rows = made_up_corpus() + [(9000, "long " * 30_000), (9001, "Ünïcode ħ 日本")]
    check(rows, packed(make_docs, rows, tokenizer_file, **options), tokenizer_file, options.get("window", 4096))


def test_rows_without_an_id_and_no_rows(make_docs, tokenizer_file):
    pieces = packed(make_docs, [(None, "a b"), (None, "a b"), (1, "c"), (1, None)], tokenizer_file)
    assert [sum(p.length for p in pieces if p.doc_id == i) for i in (None, 1)] == [6, 3]
    assert packed(make_docs, [], tokenizer_file) == []


def test_related_documents_share_sequences(make_docs, tokenizer_file):
    """Made-up documents about twenty subjects, in mixed order."""
    subjects = "whale volcano piano senate dentist glacier tractor violin pharaoh neutron orchid submarine " \
               "wrestler cathedral espresso satellite tornado blacksmith penguin saxophone".split()
    rows = [(k, f"this text of day {k} is all about the {subjects[k * 7 % 20]} and again the {subjects[k * 7 % 20]} here") for k in range(600)]
    together = defaultdict(set)
    for p in packed(make_docs, rows, tokenizer_file, window=128):
        together[p.sequence_id].add(subjects[p.doc_id * 7 % 20])
    assert np.mean([len(s) for s in together.values()]) < 2
