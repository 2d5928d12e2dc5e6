"""Test that byte-level BPE encoding matches tiktoken and decoding is lossless."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import corpus, edge_case_rows, generate_text, table
from wardline.llm.byte_bpe import (
    Vocabulary,
    decode,
    encode,
    encode_word,
    read_vocabulary,
)
from wardline.llm.queries import token_digests


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


def build_tiktoken_encoder(vocabulary: Vocabulary, pattern: str | None = None):
    ranks = dict(vocabulary.ranks)
    pattern = pattern or vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encode_word_matches_tiktoken(vocabulary):
    ref_encode = build_tiktoken_encoder(vocabulary, "(?s).+")

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.text(min_size=1) | st.text("ab e", min_size=1, max_size=200))
    def assert_encoding_matches(word):
        assert encode_word(word.encode(), vocabulary.ranks) == ref_encode(word)

    assert_encoding_matches()


@pytest.mark.parametrize("block_bytes", [300, 1 << 25])
def test_edge_cases_round_trip_across_block_sizes(spark, vocabulary, block_bytes):
    rows = [
        (seed, generate_text(seed % 7, 25)) for seed in range(20)
    ] + edge_case_rows()
    rows += [
        (30, "It's   they'll\n\n  x <|endoftext|> 12345 \x1c\x85 ½  "),
        (31, "a" * 20_000),
    ]
    ref_encode = build_tiktoken_encoder(vocabulary)
    result = decode(encode(corpus(spark, rows), vocabulary, block_bytes), vocabulary)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, ref_encode(text), pack_token_ids(ref_encode(text)), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(result.collect(), expected)


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    rows = [
        (1, [15496, 995]),
        (2, []),
        (3, None),
        (4, [15496, None]),
        (5, [99_999, 995]),
    ]
    result = decode(
        table(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>"), vocabulary
    ).collect()
    assert {row.doc_id: row.decoded for row in result} == {
        1: b"Hello world",
        2: b"",
        3: b"",
        4: None,
        5: None,
    }
    assert {row.position for row in result} == {"extra position"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, vocabulary, rows):
    result = encode(corpus(spark, rows), vocabulary, round_trip=True)
    for decoded_df in (result, decode(result, vocabulary)):
        assert_same_rows(
            decoded_df.collect(), [(doc_id, [], b"", b"") for doc_id, _ in rows]
        )


def test_vocabulary_requires_all_byte_values():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_token_digests_match_tiktoken(spark, small_tables, vocabulary):
    ref_encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in (
        connect(small_tables).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ref_encode(text)), text.encode())
        ]
        expected.append((doc_id, len(ref_encode(text)), *digests))
    assert_same_rows(token_digests(spark, small_tables).collect(), expected)
