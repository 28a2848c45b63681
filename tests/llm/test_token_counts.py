"""Tests that token counts match SentencePiece regardless of chunk boundaries."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm import piece_transducer, queries
from gatecast.llm.piece_transducer import PieceTransducer
from gatecast.llm.token_counts import (
    StateMaps,
    count_tokens,
    read_piece_ranks,
    count_tokens_by_scan,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.PIECE_VOCABULARY}"


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def transducer(model_path):
    return PieceTransducer(read_piece_ranks(model_path))


def expected_rows(tokenizer, docs, max_tokens):
    for doc_id, text in docs:
        n_tokens = len(tokenizer.encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > max_tokens


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("the ingra▁\n<s>=é", max_size=120), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    transducer, library, texts, chunk_chars
):
    assert count_tokens_by_scan(transducer, texts, chunk_chars).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_non_synchronizing_runs(transducer, library):
    texts = [
        pattern * n
        for pattern in ("a", " ", "=", "ha", "tion", "- ")
        for n in (15, 16, 17, 255, 256, 257, 3001)
    ]
    assert count_tokens_by_scan(transducer, texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_state_maps_compose_associatively(transducer):
    tape, _ = transducer.tape(["internationalization " + "a" * 40 + " of the thing"])
    maps = StateMaps(transducer, tape)
    starts = np.arange(0, len(tape) - 3, 3)
    chunks = maps.of_chunks(starts, starts + 3)
    a, b, c = chunks[:-2], chunks[1:-1], chunks[2:]
    assert (
        maps.compose(maps.compose(a, b), c) == maps.compose(a, maps.compose(b, c))
    ).all()


def test_counts_are_correct_after_transducer_cache_eviction(
    transducer, library, monkeypatch
):
    monkeypatch.setattr(piece_transducer, "MAX_ARCS", 5)
    for text in ("one thing after another", "and another thing"):
        assert count_tokens_by_scan(transducer, [text]) == [len(library.encode(text))]


def test_handles_edge_case_rows_and_empty_input(odd_docs, model_path, library):
    assert_same_rows(
        count_tokens(odd_docs, model_path, 1).collect(),
        expected_rows(library, EDGE_CASE_DOCUMENTS, 1),
    )
    assert count_tokens(odd_docs.limit(0), model_path, 1).collect() == []


def test_token_counts_job_covers_all_documents_without_shuffle(
    spark, small_data, small_texts, library
):
    result_df = queries.token_counts(spark, small_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.collect(), expected_rows(library, small_texts.items(), 4096)
    )
