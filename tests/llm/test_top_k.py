"""Test the three-phase top-k search against brute-force scoring of all pairs."""

import math
import random

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table
from wardline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from wardline.llm.top_k import quantize, top_k_inner_products


def run_top_k_search(spark, queries, candidates, k, **options):
    queries_df = table(spark, queries, "query_id BIGINT, vector ARRAY<BIGINT>")
    candidates_df = table(spark, candidates, "vec_id BIGINT, vector ARRAY<BIGINT>")
    return top_k_inner_products(queries_df, candidates_df, k, **options).collect()


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(("spread", "slices"), [(1, 2), (200, 3), (2**28, 2)])
def test_handles_signed_scores_ties_and_duplicates_across_tiles(spark, spread, slices):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(7)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 7] * 10
    rng.shuffle(vectors)
    candidates = list(enumerate(vectors, -20))
    queries = [*candidates[::4], (999, [0] * 7)]
    actual = run_top_k_search(
        spark, queries, candidates, 5, slices=slices, tile_rows=40
    )
    assert_same_rows(actual, brute_force_top_k(queries, candidates, 5))


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [-3, 4]), (2, [5]), (3, []), (4, [1, 1, 9])]
    rows = [
        *valid_rows,
        (4, [1, 1, 9]),
        (2, [4]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    assert_same_rows(
        run_top_k_search(spark, rows, rows, 5, slices=4),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_returns_no_rows_when_either_input_is_empty(spark, queries, candidates):
    assert run_top_k_search(spark, queries, candidates, 3) == []


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.001],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    result = table(spark, rows, "embedding ARRAY<FLOAT>").select(
        quantize("embedding", 256)
    )
    assert_same_rows(result.collect(), [([128, -1],), *[(None,)] * 4])


def test_nearest_embeddings_match_sql(spark, small_tables):
    assert_matches_sql(
        nearest_embeddings(spark, small_tables), NEAREST_EMBEDDINGS_SQL, small_tables
    )
