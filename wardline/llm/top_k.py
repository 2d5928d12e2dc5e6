"""Exact top-k inner-product search by the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into slices. A candidate's score is the sum of its partial scores, and each
slice has a list of partial scores, sharded by candidate. Each tile pairs one block of queries with
one shard of candidates, so neither side has to fit on one machine.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.arrays import slice_by_budget, flatten_lists
from wardline.sources.scratch import materialize
from wardline.sources.sizes import broadcast_if_small

SLICES = 2
TILE_ROWS = 4096
SCORE_BATCH_SIZE = 1 << 19
# Below this squared norm, scores and their bounds fit in 64 bits.
MAX_SQUARED_NORM = 2.0**62
MIN_SCORE = -(1 << 62)

Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = SLICES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id, rank, vec_id, score``, breaking ties by smaller id.

    ``queries`` needs a ``query_id`` column, ``candidates`` a ``vec_id``, and both an integer ``vector``.
    A query is never matched with the candidate that has the same id.

    1. Take the top ``k`` entries of each partial-score list. The k-th best of their full scores is a safe cutoff.
    2. Send the cutoff to all tiles. A candidate that reaches it scores at least ``cutoff / slices`` in
       some list, so collect those entries. All other partial scores are below that threshold, which
       gives each score an upper bound. Raise the cutoff using the exact scores, and prune candidates
       whose upper bound is below it.
    3. Compute exact scores for the remaining candidates.

    Rows with a null id, a null vector or a null component are dropped, as are vectors with a norm of
    2^31 or more, whose scores could overflow. Missing dimensions count as zero. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive.")
    # Among identical vectors only the first k can rank. Keep one extra in case a self-match is excluded.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _deduplicate_valid_vectors(candidates, "vec_id")
        .withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
    )
    eligible, queries = materialize(eligible.drop("copy_no")), materialize(
        _deduplicate_valid_vectors(queries, "query_id")
    )
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, eligible)
    )
    grid = _Grid(eligible, n_blocks, n_shards, slices)

    top_k = materialize(
        _select_top_k(
            grid.ask(grid.to_all_shards(queries), lambda tile: tile.list_heads(k)), k
        )
    )

    with_cutoffs = queries.join(_cutoffs(top_k, k), "query_id", "left")
    entries = materialize(
        grid.ask(grid.to_all_shards(with_cutoffs), _Tile.entries_over_threshold)
    )
    top_k = materialize(
        _select_top_k(_union_distinct(top_k, entries.filter("is_exact")), k)
    )

    can_qualify = (
        "cutoff IS NULL OR score > cutoff OR (score = cutoff AND vec_id < cutoff_id)"
    )
    unresolved = (
        entries.filter("NOT is_exact")
        .join(_cutoffs(top_k, k), "query_id", "left")
        .filter(can_qualify)
    )
    score_requests = unresolved.groupBy("query_id", grid.shard).agg(
        F.collect_list("vec_id").alias("wanted")
    )
    resolved = grid.ask(score_requests.join(queries, "query_id"), _Tile.wanted_scores)
    return _select_top_k(_union_distinct(top_k, resolved), k)


def _deduplicate_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.filter(F.col(id_col).isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    return valid.groupBy(id_col).agg(F.max("vector").alias("vector"))


def _union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    columns = ["query_id", "vec_id", "score"]
    return left.select(columns).union(right.select(columns)).distinct()


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _cutoffs(top_k: DataFrame, k: int) -> DataFrame:
    kth_best = top_k.filter(F.col("rank") == k)
    return broadcast_if_small(
        kth_best.selectExpr("query_id", "score AS cutoff", "vec_id AS cutoff_id")
    )


class _Tile:
    """A query block and a candidate shard. Entries hold a query index, candidate index, score and is-exact flag."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, slices: int) -> None:
        candidates = candidates.sort_by("vec_id")
        self.queries, self.slices = queries, slices
        self.query_ids = queries["query_id"].to_numpy()
        self.vec_ids = candidates["vec_id"].to_numpy()
        values, offsets = flatten_lists(
            pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
        )
        sizes = np.diff(offsets)
        matrix = np.zeros((len(sizes), sizes.max()), np.int64)
        matrix[np.arange(sizes.max()) < sizes[:, None]] = values
        # Matrix multiplication is much faster in float64, which is exact for integers below 2^53.
        if int(np.abs(values).max(initial=0)) ** 2 * int(sizes.max()) < 2**53:
            matrix = matrix.astype(np.float64)
        self.asking = matrix[: len(queries)]
        self.offered = matrix[len(queries) :]

    def list_heads(self, k: int) -> Iterator[Entries]:
        """Yield the top entries of each partial-score list, with their full scores."""
        depth = min(k + 1, len(self.vec_ids))
        for rows, score_lists in self._score_lists():
            top_idx = np.hstack(
                [
                    np.argpartition(partial, -depth, axis=1)[:, -depth:]
                    for partial in score_lists
                ]
            )
            query_idx, candidate_idx = np.divmod(
                np.unique(rows[:, None] * len(self.vec_ids) + top_idx),
                len(self.vec_ids),
            )
            yield from self._exact_scores(query_idx, candidate_idx)

    def entries_over_threshold(self) -> Iterator[Entries]:
        """Yield the candidates that reach the threshold in any list, with upper bounds on their scores."""
        cutoffs, cutoff_ids = (
            self.queries[name].fill_null(MIN_SCORE).to_numpy()
            for name in ("cutoff", "cutoff_id")
        )
        for rows, score_lists in self._score_lists():
            # A candidate that would lose the tie-break must score one higher, which avoids collecting large tie groups.
            required_score = cutoffs[rows, None] + (
                self.vec_ids > cutoff_ids[rows, None]
            )
            threshold = -(-required_score // self.slices)
            hits = np.nonzero(
                np.logical_or.reduce([partial >= threshold for partial in score_lists])
            )
            partials, threshold = (
                np.stack([partial[hits] for partial in score_lists]),
                threshold[hits],
            )
            upper_bound = np.maximum(partials, threshold - 1).sum(axis=0)
            is_exact = (partials >= threshold).all(axis=0)
            can_qualify = upper_bound >= required_score[hits]
            yield rows[hits[0][can_qualify]], hits[1][can_qualify], upper_bound[
                can_qualify
            ], is_exact[can_qualify]

    def wanted_scores(self) -> Iterator[Entries]:
        """Yield exact scores for the candidates in each query's ``wanted`` column."""
        requested_ids, offsets = flatten_lists(self.queries["wanted"])
        query_idx = np.repeat(np.arange(len(self.queries)), np.diff(offsets))
        yield from self._exact_scores(
            query_idx, np.searchsorted(self.vec_ids, requested_ids)
        )

    def _score_lists(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        matrix_slices = [
            np.array_split(matrix, self.slices, axis=1)
            for matrix in (self.asking, self.offered)
        ]
        for batch in slice_by_budget(
            np.full(len(self.asking), len(self.offered)), SCORE_BATCH_SIZE
        ):
            score_lists = [
                (queries[batch] @ candidates.T).astype(np.int64)
                for queries, candidates in zip(*matrix_slices)
            ]
            yield np.arange(batch.start, batch.stop), score_lists

    def _exact_scores(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[Entries]:
        for batch in slice_by_budget(
            np.full(len(query_idx), self.asking.shape[1]), SCORE_BATCH_SIZE
        ):
            scores = np.einsum(
                "ij,ij->i",
                self.asking[query_idx[batch]],
                self.offered[candidate_idx[batch]],
            )
            yield query_idx[batch], candidate_idx[batch], scores.astype(
                np.int64
            ), np.ones(len(scores), bool)


@dataclass(frozen=True)
class _Grid:
    """The candidates, partitioned into a grid of tiles."""

    candidates: DataFrame
    blocks: int
    shards: int
    slices: int

    @property
    def shard(self) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(self.shards)).alias("shard")

    def to_all_shards(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn(
            "shard", F.expr(f"explode(sequence(0L, {self.shards - 1}))")
        )

    def ask(
        self, queries: DataFrame, phase: Callable[[_Tile], Iterator[Entries]]
    ) -> DataFrame:
        """Run ``phase`` on every tile, routing the queries by their ``shard`` column."""
        slices = self.slices

        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            batches = [
                [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.int64, bool)]
            ]
            if len(query_table) and len(candidate_table):
                tile = _Tile(query_table, candidate_table, slices)
                for query_idx, candidate_idx, score, is_exact in phase(tile):
                    columns = [
                        tile.query_ids[query_idx],
                        tile.vec_ids[candidate_idx],
                        score,
                        is_exact,
                    ]
                    batches.append(
                        [column[columns[0] != columns[1]] for column in columns]
                    )
            return pa.table(
                list(map(np.concatenate, zip(*batches))),
                ["query_id", "vec_id", "score", "is_exact"],
            )

        tiled_queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(self.blocks))
        )
        tiled_candidates = self.candidates.select(
            "*",
            self.shard,
            F.expr(f"explode(sequence(0L, {self.blocks - 1})) AS block"),
        )
        tiles = tiled_queries.groupBy("block", "shard").cogroup(
            tiled_candidates.groupBy("block", "shard")
        )
        return tiles.applyInArrow(
            score_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT, is_exact BOOLEAN"
        )
