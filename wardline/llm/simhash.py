"""Near-duplicate detection using SimHash (Charikar, 2002) with pigeonhole blocking (Manku et al., 2007)."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import slice_by_budget, flatten_lists, concat_ranges
from wardline.llm.documents import document_key, unwrap_rows, utf8_bytes, wrap_rows
from wardline.operators.graphs import connected_components, local_connected_components
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import materialize
from wardline.sources.sizes import broadcast_if_small

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Larger buckets are split into cells (sub-buckets) of about this many fingerprints, which are compared pairwise.
CELL_SIZE = 512
# Longer keys make buckets smaller but need more tables, each of which is a shuffled copy of the fingerprints.
# Up to this mean size, comparing a bucket costs less than shuffling it.
MEAN_BUCKET_SIZE = 64
MAX_TABLES = 256
PAIR_BATCH_SIZE = 1 << 20
SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``simhash`` to a binary column."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text)


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    With the bits split into ``max_distance + m`` blocks, a near-duplicate pair matches on ``m`` whole
    blocks. ``m`` grows until the mean bucket size is small, which keeps false-positive candidates
    linear in the corpus size. It affects only the cost, never the matches.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}.")
    n_shared = 1
    while (
        MEAN_BUCKET_SIZE * 2 ** (BITS * n_shared // (max_distance + n_shared))
        < n_fingerprints
    ):
        if math.comb(max_distance + n_shared + 1, n_shared + 1) > MAX_TABLES:
            break
        n_shared += 1
    n_blocks = max_distance + n_shared
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(combo) for combo in itertools.combinations(blocks, n_shared)],
            np.uint64,
        )
        .view("i8")
        .tolist()
    )


def build_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as the full near-duplicate graph.

    Distinct fingerprints are self-joined on their blocking keys, then verified by Hamming distance.
    Skewed buckets are split into cells so that cell pairs are distributed across the cluster, and each
    task emits a spanning forest instead of every matching pair.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in block_masks(max_distance, distinct.count())
        )
    )
    masked = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    keyed = masked.select(
        "fingerprint", "table", F.expr("fingerprint & mask AS blocks")
    )
    bucket_keys = ["table", "blocks"]
    bucket_sizes = keyed.groupBy(*bucket_keys).count().filter("count > 1")
    cell_counts = materialize(
        bucket_sizes.select(
            *bucket_keys, F.ceil(F.col("count") / cell_size).alias("cells")
        )
    )
    cells = materialize(
        join_lookup(keyed, cell_counts, bucket_keys, ["fingerprint"], "inner")
        .groupBy(*bucket_keys, F.pmod(F.xxhash64("fingerprint"), "cells").alias("cell"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    replicated_cells = cells.selectExpr(
        *bucket_keys, "explode(sequence(0, cell)) AS cell", "members AS visitors"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _iter_candidate_pairs(
                batch["members"], batch["visitors"]
            ):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                ) & (left != right)
                yield _spanning_forest(left[is_match], right[is_match])

    cell_pairs = cells.join(replicated_cells, [*bucket_keys, "cell"]).select(
        "members", "visitors"
    )
    return cell_pairs.mapInArrow(verify_candidates, "src BIGINT, dst BIGINT").distinct()


def _iter_candidate_pairs(
    left_cells: pa.Array, right_cells: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (left, left_offsets), (right, right_offsets) = flatten_lists(
        left_cells
    ), flatten_lists(right_cells)
    starts, counts = (
        np.repeat(column, np.diff(left_offsets))
        for column in (right_offsets[:-1], np.diff(right_offsets))
    )
    for batch in slice_by_budget(counts, PAIR_BATCH_SIZE):
        yield np.repeat(left[batch], counts[batch]), right[
            concat_ranges(starts[batch], counts[batch])
        ]


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[local_connected_components(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"src": roots[roots != nodes], "dst": nodes[roots != nodes]})


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return ``doc_id, doc_key, fingerprint, component_id, is_first`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and ``is_first`` marks that document.
    Exact duplicates share a fingerprint, which is searched only once.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, null ids sort last, and other columns are ignored. Long texts are not truncated.
    Empty input returns no rows.
    """
    fingerprints = fingerprint(utf8_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", document_key(), fingerprints))
    components = connected_components(
        build_near_duplicate_edges(fingerprints, max_distance)
    )
    components = materialize(components.selectExpr("node AS fingerprint", "component"))
    labelled = join_lookup(fingerprints, components, ["fingerprint"], ["doc_key"])
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnumbered"), "doc_id", "doc_key")
    canonical_docs = materialize(
        labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    return join_lookup(
        labelled, canonical_docs, ["component"], ["doc_key"], "inner"
    ).selectExpr(
        "doc_id",
        "doc_key",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_key = first.doc_key AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    # Most groups are singletons, so join against the duplicate keys rather than the larger set of keys to keep.
    duplicate_keys = materialize(
        groups.groupBy("doc_key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    rows = wrap_rows(documents, document_key())
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "doc_key", "anti")
    canonical_copies = rows.join(
        broadcast_if_small(materialize(duplicate_keys.filter("is_first"))),
        "doc_key",
        "semi",
    )
    deduplicated = canonical_copies.groupBy("doc_key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unwrap_rows(unique_rows.unionByName(deduplicated), documents)
