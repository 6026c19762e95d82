"""Tests for the prefix-table tokenizer, using the SentencePiece library as the reference."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.pieces import decode_ids, encode_texts
from tallyweir.llm.queries import PIECE_MODEL_FILE, load_piece_model
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@thorough_settings
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\r\nathen.=*-é漢\U0001f9a9", max_size=80), min_size=1
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_encode_matches_sentencepiece_on_full_vocabulary_and_tied_merges(
    model, library
):
    texts = [
        "".join(model.ids),
        *(f"a{char * length}b" for char in " =a" for length in range(70)),
    ]
    assert model.encode(pa.array(texts), framed=False).to_pylist() == library.encode(
        texts
    )


@thorough_settings
@given(
    lists=st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([1, 2, 28705, 229, 153, 132])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, lists):
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in lists
    ]


def test_edge_case_rows_round_trip(odd_docs, no_docs, library):
    model = load_piece_model()
    rows = decode_ids(
        encode_texts(odd_docs.selectExpr("*", "1 AS token_ids", "2 AS decoded"), model),
        model,
    ).collect()
    assert [row[:-2] for row in rows] == [
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    ]
    for row in rows:
        assert row.token_ids == library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert decode_ids(encode_texts(no_docs, model), model).isEmpty()


def test_null_and_out_of_vocabulary_ids_decode_to_null(frame):
    df = frame(
        "token_ids array<int>",
        [(None,), ([264, None],), ([32_000],), ([-1],), ([],), ([264],)],
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(df, load_piece_model()).collect()] == [
        None,
        None,
        None,
        None,
        "",
        "a",
    ]
