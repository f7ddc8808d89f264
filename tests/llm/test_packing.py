"""Packed sequences against the concatenation of all token ids, on texts made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plinth.llm.packing import ByteLevelEncoder, pack_documents

SCHEMA = "doc_id bigint, text string, ids string, length string, part string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


TEXTS = [None, "", " ", "one", "It's an été <|endoftext|> über 42!\n\n  \tend  ", "word " * 3000, "é" * 50, "a\r\n b　 c", "x" * 2000]


def test_pieces_make_up_every_document_and_sequence(spark, reference):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x", "y", "z"), (1, "", "x", "y", "z")]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), VOCABULARY, length=64).collect()
    ids = {id(r): np.frombuffer(r.ids, "<u4").tolist() for r in got}
    assert all(len(ids[id(r)]) == r.length for r in got)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids[id(r)]))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in [(i, t) for i, t in enumerate(TEXTS * 3) if i != 1] + [(None, "no id")]:
        found = sorted(pieces[doc])
        whole = reference(text)
        assert [x for p in found for x in p[2]] == whole
        assert {p[1] for p in found} == {len(whole)}
    assert [p[2] for p in pieces[1]] == [[0], [0]]
    for n, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or n == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).collect() == []


def test_long_texts_have_the_ids_of_the_library(reference, monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = ByteLevelEncoder(f.read())
    blanks = "a" + " " * 1_200_000 + "b"
    assert encoder.encode(blanks).tolist() == reference(blanks)[:-1]
    monkeypatch.setattr("plinth.llm.packing.PART_CHARS", 5)
    for text in [t or "" for t in TEXTS] + ["We're   here\n \n it's  <|endoftext|>  ok " * 20]:
        assert encoder.encode(text).tolist() == reference(text)[:-1]
