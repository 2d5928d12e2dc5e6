"""Tests comparing graph algorithms with exact reference solutions."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, connect
from wardline.operators.graphs import connected_components, pagerank
from wardline.plans.networks import REFERRAL_FLOWS_SQL, hospital_referral_rank
from wardline.session import session_settings
from wardline.sources.sizes import create_metadata_df


def solve_pagerank(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_connected_components_with_chain_and_star_spanning_chunks(spark):
    chain = [
        (node, node + 1) for node in np.random.default_rng(0).permutation(60).tolist()
    ]
    star = [(500, leaf) for leaf in range(100, 160)]
    edges_df = create_metadata_df(
        spark,
        [*chain, *star, (-1, 900), (900, -1), (77, 77), (None, 78)],
        "src BIGINT, dst BIGINT",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        actual = connected_components(edges_df, chunk_batches=1).collect()
    components = [range(61), [*range(100, 160), 500], [-1, 900]]
    assert_same_rows(
        actual,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_pagerank_handles_sink_and_source_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("c", "sink", 5),
        ("source", "a", 2),
    ]
    scores = dict(
        pagerank(
            create_metadata_df(spark, edges, "src STRING, dst STRING, weight INT")
        ).collect()
    )
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-4)


def test_referral_rank_matches_exact_pagerank(spark, made_up_tables):
    flows = (
        connect(made_up_tables).sql(f"WITH {REFERRAL_FLOWS_SQL} FROM flows").fetchall()
    )
    scores = dict(hospital_referral_rank(spark, made_up_tables).collect())
    assert scores == pytest.approx(solve_pagerank(flows), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)
