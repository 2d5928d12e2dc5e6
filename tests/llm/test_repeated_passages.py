"""Test suffix sorting against the built-in sort, and passage removal against a substring dictionary reference."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import corpus, edge_case_rows, generate_text
from wardline.llm.queries import deduplicated_passages
from wardline.llm.repeated_passages import HASH_BASE, remove_repeated_passages
from wardline.llm.suffix_sort import PrefixHashes, sort_suffixes


def reference_remove_passages(rows, min_length):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for pos in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[pos : pos + min_length], rank)
    for doc_id, rank, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if first_seen_rank[data[pos : pos + min_length]] < rank:
                removal_mask[pos : pos + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def assert_removal_matches_reference(spark, rows, min_length, **options):
    result = remove_repeated_passages(
        corpus(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), row.kept)
        for row in result
    ]
    assert_same_rows(actual, reference_remove_passages(rows, min_length))


# With base 1, all anagrams hash to the same value, which exercises collision verification.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(max_examples=80, deadline=None, database=None)
@given(text=st.text("ab\x00é", min_size=20, max_size=300), depth=st.integers(1, 20))
def test_suffix_sort_is_stable_and_exact(base, text, depth):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    order, is_duplicate = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth, base
    )
    expected = sorted((pos % 2, data[pos : pos + depth], pos) for pos in starts)
    assert order.tolist() == [pos for *_, pos in expected]
    assert is_duplicate.tolist() == [
        False,
        *(a[:2] == b[:2] for a, b in zip(expected, expected[1:])),
    ]


def test_common_extension_stops_at_first_mismatch_or_max_depth():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabcabx.......", np.uint8), HASH_BASE)
    assert hashes.common_extension(
        np.array([0, 0, 0, 0]), np.array([1, 3, 6, 9]), 7
    ).tolist() == [0, 7, 5, 2]


@pytest.mark.parametrize("hot_pieces", [3, 10_000])
def test_handles_injected_duplicates_and_edge_cases(spark, hot_pieces):
    passage = generate_text(1, 80)
    letters = "".join(random.Random(1).choices("ABCDEFGH", k=99))
    rows = [
        (
            seed,
            f"{generate_text(seed, 9)} {passage[seed:]} {generate_text(seed + 99, seed % 3)}",
        )
        for seed in range(10, 50)
    ]
    rows += [
        (1, letters),
        (2, letters[:49]),
        (3, letters[:50]),
        (4, letters[:25]),
        (5, letters[25:60]),
    ]
    rows += [
        (6, "a" * 70_000),
        (7, "b" + "a" * 300),
        (8, generate_text(8, 20) * 3),
        (None, passage),
        (0, generate_text(904, 30_000)),
    ]
    assert_removal_matches_reference(
        spark, rows + edge_case_rows(), 50, shard_bytes=100_000, hot_pieces=hot_pieces
    )


@pytest.mark.parametrize("length", [1, 11])
def test_handles_dense_overlaps(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(40), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(50)
    ]
    assert_removal_matches_reference(
        spark, rows, length, shard_bytes=1000, hot_pieces=20
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_removal_matches_reference(spark, rows, 50)


def test_deduplicated_passages_match_reference(spark, small_tables):
    rows = connect(small_tables).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_passages(
            rows, 50
        )
    ]
    assert_same_rows(deduplicated_passages(spark, small_tables).collect(), expected)
