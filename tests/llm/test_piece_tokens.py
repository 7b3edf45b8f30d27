"""Token ids and decoded texts equal those of the vocabulary's own library."""

from __future__ import annotations

import os
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.piece_tokens import VOCABULARY, PieceTokens, read_vocabulary, token_ids, with_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


@pytest.fixture(scope="module")
def tokens():
    return PieceTokens(read_vocabulary(FILE))


def expected(library, text):
    return array("I", library.encode(text, add_bos=True, add_eos=True)).tobytes()


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\tabeént.▁<s>0"), st.characters(codec="utf-8")), max_size=60))
def test_any_text(library, tokens, text):
    ids = tokens.encode([text])[0]
    assert ids == expected(library, text)
    assert tokens.decode(ids) == library.decode(array("I", ids).tolist())


@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31_999)), max_size=8))
def test_decoding_any_ids(library, tokens, ids):
    assert tokens.decode(array("I", ids).tobytes()) == library.decode(ids)


def test_neighbouring_pieces_of_the_vocabulary(library, tokens):
    """Texts made of pieces hit merges across their borders."""
    pieces = sorted(tokens.pieces)
    texts = ["".join(pieces[(i * k) % len(pieces)] for k in (7919, 104729, 1299709)) for i in range(3000)]
    assert tokens.encode(texts) == [expected(library, text) for text in texts]


def test_long_texts_with_and_without_spaces(library, tokens):
    for text in ("ab" * 50_000, "été " * 50_000, "\n" * 1000 + "x" * 61, "一" * 5000):
        assert tokens.encode([text])[0] == expected(library, text)


def test_odd_rows(spark, library):
    rows = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, "a  b\u0000\U0001f600")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS n_tokens")
    got = with_texts(token_ids(docs, FILE), FILE).collect()
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in got), key=str) == sorted(((i, expected(library, t or ""), t or "") for i, t in rows), key=str)
    assert token_ids(docs.limit(0), FILE).count() == 0
