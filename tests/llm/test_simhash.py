"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import itertools
import random
import re

import pytest
import xxhash

from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import corpus, edge_case_rows, generate_text
from wardline.llm.queries import near_duplicate_components
from wardline.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    build_near_duplicate_edges,
    simhash,
)
from wardline.sources.sizes import create_metadata_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[pos : pos + 4]) for pos in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "text", ["", "One", "A b  C", "a b c d e", "É\x0bx\x1cy z", "the " * 120_000]
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("fingerprints", [10, 10**6, 10**12])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(fingerprints):
    masks = block_masks(4, fingerprints)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_dense_cluster_preserves_connectivity_with_fewer_edges(spark, shuffled_lookups):
    rng = random.Random(2)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(14), 4)) - 2**63 for _ in range(400)
    }
    chain = {(1 << 4 * step) - 1 for step in range(5, 12)}
    fingerprints = (
        dense_cluster | chain | {rng.getrandbits(22) << 30 for _ in range(200)}
    )
    fingerprints_df = create_metadata_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    edges = build_near_duplicate_edges(fingerprints_df, cell_size=16).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 10


def near_duplicate_rows() -> list[tuple]:
    original = generate_text(1, 900)
    duplicates = [
        (7, original),
        (3, original.replace(" ", "\n")),
        (5, original + " more"),
        (None, original),
    ]
    return [*duplicates, (8, generate_text(2, 900)), *edge_case_rows()]


def test_groups_injected_duplicates_and_edge_cases(spark, shuffled_lookups):
    result = near_duplicate_groups(corpus(spark, near_duplicate_rows())).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert_same_rows(actual, reference_components(near_duplicate_rows()))
    assert {row.doc_id for row in result if row.component_id == 3} == {3, 5, 7, None}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = corpus(spark, near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([3, 8, 901, 904, 905, 906, 906, None, -(2**62)]),
    )


def test_drop_near_duplicates_handles_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_near_duplicate_components_match_reference(spark, small_tables):
    rows = connect(small_tables).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_components(rows)
    ]
    assert_same_rows(near_duplicate_components(spark, small_tables).collect(), expected)
