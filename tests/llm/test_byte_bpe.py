"""Tests that byte-level BPE matches tiktoken and decodes to the original bytes."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm import queries
from gatecast.llm.byte_bpe import (
    ByteBpe,
    TreeCodec,
    find_unsupported_characters,
    read_ranks,
    unpack_ids,
)
from gatecast.llm.merges import merge_pairs
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, get_physical_plan

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(f"{tokenizer_dir}/{queries.BYTE_VOCABULARY}")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def coder(ranks):
    return TreeCodec(ranks, find_unsupported_characters())


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(codec="utf-8"))
    | st.text("ab 's\n\t\x1c\x85.0é漢", max_size=80)
)
def test_encoding_matches_tiktoken_and_round_trips(coder, library, text):
    ids = unpack_ids(coder.encode(text))
    assert list(ids) == library.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_encoding_matches_tiktoken_for_recent_unicode_characters(coder, library):
    recent_code_points = [
        *range(0x10940, 0x10960),
        *range(0x11DB0, 0x11DF0),
        *range(0x323B0, 0x33480, 50),
    ]
    text = "".join(
        f"é{chr(code_point)}'s 1{chr(code_point)}!! "
        for code_point in recent_code_points
    )
    assert list(unpack_ids(coder.encode(text))) == library.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["a", " ", "ha", "abc", "=-", "0", "漢", "\n ", "it's  so\n\n"]
)
def test_encoding_matches_tiktoken_for_long_repeated_sequences(coder, library, unit):
    text = "x" + unit * 5001
    assert list(unpack_ids(coder.encode(text))) == library.encode_ordinary(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    *[st.text("ab", max_size=30)] * 3,
)
def test_join_is_associative_for_any_ranks(merged_tokens, a, b, c):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])
    }
    coder = TreeCodec(ranks)
    x, y, z = (coder.reduce(part.encode()) for part in (a, b, c))
    expected = tuple(ranks[token] for token in merge_pairs((a + b + c).encode(), ranks))
    assert (
        unpack_ids(coder.join(coder.join(x, y), z))
        == unpack_ids(coder.join(x, coder.join(y, z)))
        == expected
    )


def test_join_can_change_tokens_far_from_chunk_boundary():
    coder = TreeCodec({b"a": 0, b"aa": 1})
    assert unpack_ids(coder.join(coder.reduce(b"a"), coder.reduce(b"a" * 40))) == (
        1,
    ) * 20 + (0,)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(spark, ranks, library, odd_docs, packed):
    bpe = ByteBpe(spark, ranks)
    encoded = odd_docs.select("text", bpe.encode("text", packed).alias("ids"))
    rows = encoded.withColumn("decoded", bpe.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert list(unpack_ids(ids) if packed else ids) == library.encode_ordinary(
            text or ""
        )
        assert decoded == (text or "").encode()
    assert encoded.where("text = 'absent'").select(bpe.decode("ids")).collect() == []
    assert (
        spark.sql("SELECT binary(NULL) AS ids").select(bpe.decode("ids")).first()[0]
        == b""
    )


def test_single_pass_round_trip_handles_edge_cases_and_empty_input(
    spark, ranks, coder, odd_docs
):
    bpe = ByteBpe(spark, ranks)
    expected = [
        (doc_id, coder.encode(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(bpe.round_trip(odd_docs).collect(), expected)
    assert bpe.round_trip(odd_docs.limit(0)).collect() == []


def test_round_trip_job_hashes_every_document_without_shuffle(
    spark, small_data, small_texts, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    result = queries.bpe_round_trip(spark, small_data)
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(
        result.collect(), (build_expected_row(*doc) for doc in small_texts.items())
    )
