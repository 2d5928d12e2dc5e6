"""Iterative graph algorithms over ``src, dst`` edge tables, with periodic checkpointing."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import truncate_lineage, materialize
from wardline.sources.sizes import broadcast_if_small

CHUNK_BATCHES = 100
DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5


def connected_components(
    edges: DataFrame, chunk_batches: int = CHUNK_BATCHES
) -> DataFrame:
    """Return ``node, component, size`` for each non-isolated node, labeling components by their smallest node.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    candidate with the smallest hash, which shrinks the graph by a constant fraction per step, even
    for long chains and large stars. A node's candidates are its neighbors and any node reachable
    within one task's chunk of at most ``chunk_batches`` Arrow batches of edges.
    """
    remaining_edges = materialize(edges.select("src", "dst").filter("src <> dst"))
    merge_maps = []
    for step in itertools.count():
        merge_maps.append(
            materialize(_merge_targets(remaining_edges, step, chunk_batches))
        )
        remaining_edges = materialize(_contract(remaining_edges, merge_maps[-1]))
        if remaining_edges.isEmpty():
            break
    labels = merge_maps.pop()
    while merge_maps:
        resolved = merge_maps.pop().join(
            labels.toDF("target", "final"), "target", "left"
        )
        labels = resolved.select("node", F.coalesce("final", "target").alias("target"))
    labels = materialize(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(
        labels, materialize(components), ["target"], ["node"], "inner"
    ).drop("target")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node over one task's edges. Nodes are zero-indexed."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_targets(edges: DataFrame, step: int, chunk_batches: int) -> DataFrame:
    """Map each node to the minimum-hash node reachable within any single chunk of edges."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, chunk_batches):
            src, dst, src_hash, dst_hash = pa.Table.from_batches(chunk).columns
            nodes = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
            endpoints = nodes.indices.to_numpy()
            hashes = np.zeros(len(nodes.dictionary), dtype=np.int64)
            hashes[endpoints] = np.concatenate([src_hash, dst_hash])
            hash_order = np.argsort(hashes)
            root = local_connected_components(
                *np.argsort(hash_order)[endpoints].reshape(2, -1), len(hashes)
            )
            sorted_nodes = nodes.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": sorted_nodes,
                    "target": sorted_nodes.take(root),
                    "lot": hashes[hash_order][root],
                }
            )

    node_type = edges.schema["src"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({step}, src) AS src_lot",
        f"xxhash64({step}, dst) AS dst_lot",
    )
    candidates = hashed_edges.mapInArrow(
        find_candidates, f"node {node_type}, target {node_type}, lot BIGINT"
    )
    return candidates.groupBy("node").agg(F.min_by("target", "lot").alias("target"))


def _contract(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    relabeled = join_lookup(
        edges, merge_map.toDF("src", "new_src"), ["src"], ["dst"], "inner"
    )
    relabeled = join_lookup(
        relabeled, merge_map.toDF("dst", "new_dst"), ["dst"], ["src"], "inner"
    )
    non_loop_edges = relabeled.filter("new_src <> new_dst")
    return non_loop_edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    ).distinct()


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 5e-5
) -> DataFrame:
    """Compute ``node, score`` using PageRank (Brin and Page, 1998) over edges with a positive ``weight``.

    A sink node distributes its score uniformly to all nodes. Iteration stops once no score changes
    by more than ``tolerance`` times the base score, which bounds every score's relative error
    by the same factor.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    endpoints = edges.selectExpr(
        "inline(array((src AS node, double(weight) AS sent), (dst AS node, 0D AS sent)))"
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("sent").alias("sent")))
    transitions = edges.join(nodes.toDF("src", "sent"), "src").selectExpr(
        "src", "dst", "weight / sent AS share"
    )
    # Zero-weight self-loops keep every node in the result and carry its previous score forward.
    self_loops = nodes.selectExpr(
        "node AS src", "node AS dst", "0D AS share", "sent = 0 AS is_sink"
    )
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    # Scores are normalized to a mean of 1 during iteration.
    scores = nodes.selectExpr("node", "1D AS score")
    base_score = 1 - damping
    while True:
        scores = truncate_lineage(_propagate_scores(scores, links, base_score, damping))
        stats = scores.selectExpr(
            "sum(score) AS total",
            "avg(score) AS mean",
            "sum(IF(is_sink, score, 0)) / sum(score) AS sunk",
            "max(abs(score - last_score)) AS moved",
        ).first()
        if stats.total is None or stats.moved <= tolerance * base_score:
            return scores.select(
                "node", (F.col("score") / F.lit(stats.total)).alias("score")
            )
        scores = scores.select("node", (F.col("score") / stats.mean).alias("score"))
        base_score = 1 - damping + damping * stats.sunk


def _propagate_scores(
    scores: DataFrame, links: DataFrame, base_score: float, damping: float
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{base_score!r}D + {damping!r}D * sum(share * score) AS score"),
        F.expr("max(IF(is_sink IS NULL, NULL, score)) AS last_score"),
        F.expr("max(is_sink) AS is_sink"),
    ]
    for _ in range(STEPS_PER_CHECKPOINT):
        contributions = scores.selectExpr("node AS src", "score").join(
            broadcast_if_small(links), "src"
        )
        scores = contributions.groupBy(F.col("dst").alias("node")).agg(*agg_exprs)
    return scores
