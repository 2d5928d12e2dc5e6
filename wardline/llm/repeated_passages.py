"""Exact substring deduplication across documents using a distributed suffix array.

The full suffix array is never materialized. Suffixes that share their first ``length`` bytes have
the same *signature*, the minimum hash of any half-length substring of those bytes (a minimizer;
Roberts et al., 2004), so the array is partitioned by signature. Consecutive suffixes usually share
a signature and are shuffled together as one *piece*, a contiguous slice of text. Signatures that
occur only once in the corpus are filtered out before the pieces are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import (
    ROW_BYTES,
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_bytes,
    split_lists,
)
from wardline.llm.documents import utf8_bytes
from wardline.llm.suffix_sort import MAX_DEPTH, PrefixHashes, sort_suffixes
from wardline.sources.scratch import bucket_count, materialize, materialize_bucketed

MIN_LENGTH = 50
SHARD_BYTES = 4 * 1024 * 1024
# To limit skew, a signature with more pieces than this has each suffix partitioned by a hash of all its bytes.
HOT_PIECES = 16_384
MAX_PIECE_SUFFIXES = 64
PIECE_BATCH_SIZE = 4096
BATCH_BYTES = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
# Fewer bits reduce shuffle size; colliding signatures only end up in the same partition of the suffix array.
SIGNATURE_BITS = 48
# A corpus position (``place``) packs the shard id above this many bits of byte offset within the shard.
OFFSET_BITS = 34

# A row with null text represents a known duplicate span rather than a piece.
PIECE_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "rank": pa.int64(),
        "place": pa.int64(),
        "size": pa.int64(),
        "text": pa.binary(),
    }
)
RESULT_SCHEMA = """
    doc_id BIGINT, n_bytes BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY
"""


def remove_repeated_passages(
    documents: DataFrame,
    length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    hot_pieces: int = HOT_PIECES,
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, n_bytes, removed_spans, kept`` for every row.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross documents.
    ``removed_spans`` holds the maximal removed ranges, zero-based and end-exclusive. ``kept`` holds the
    remaining bytes, so it may contain partial multi-byte characters.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, null
    ids sort last, and other columns are ignored. Long texts are not truncated. Empty input returns no rows.
    """
    if not 1 <= length <= MAX_DEPTH:
        raise ValueError(f"length must be from 1 to {MAX_DEPTH}.")
    texts = documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.length("text").cast("long") + ROW_BYTES)).first()[0] or 1
    )
    # Salt with the partition id, which is stable across retries, to spread heavily duplicated rows over shards.
    shard = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()),
        F.lit(math.ceil(total_bytes / shard_bytes)),
    )
    # Shuffle the texts once; all three passes read the bucketed data without another shuffle.
    texts = _materialize_by_shard(texts.withColumn("shard", shard)).groupBy("shard")

    def count_signatures(rows: pa.Table) -> pa.Table:
        return _Shard(rows, length).signature_counts()

    def extract_pieces(rows: pa.Table, signatures: pa.Table) -> pa.Table:
        return _Shard(rows, length).travelling_pieces(signatures)

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _repeated_spans(batches, length)

    def remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
        return _Shard(rows, length).without(spans)

    counts = texts.applyInArrow(
        count_signatures, "signature BIGINT, shard BIGINT, pieces BIGINT"
    )
    totals = counts.withColumn(
        "pieces", F.sum("pieces").over(Window.partitionBy("signature"))
    ).where("pieces > 1")
    shared = _materialize_by_shard(
        totals.select(
            "shard", "signature", (F.col("pieces") > hot_pieces).alias("is_hot")
        )
    )

    pieces = texts.cogroup(shared.groupBy("shard")).applyInArrow(
        extract_pieces, from_arrow_schema(PIECE_SCHEMA)
    )
    fallback_signature = F.when(F.isnull("text"), F.col("place")).otherwise(
        F.xxhash64("text")
    )
    pieces = pieces.withColumn("signature", F.coalesce("signature", fallback_signature))
    sorted_pieces = pieces.repartition("signature").sortWithinPartitions(
        "signature", "rank"
    )
    spans = materialize(
        sorted_pieces.mapInArrow(find_duplicate_spans, "place BIGINT, size BIGINT")
    )

    spans = spans.withColumn("shard", F.shiftright("place", OFFSET_BITS))
    return texts.cogroup(spans.groupBy("shard")).applyInArrow(
        remove_spans, RESULT_SCHEMA
    )


def _materialize_by_shard(df: DataFrame) -> DataFrame:
    return materialize_bucketed(
        df.repartition(bucket_count(df.sparkSession), "shard"), "shard"
    )


@dataclass(frozen=True)
class _Suffixes:
    """Suffix positions, each flagged if its leading bytes also occur in a document of lower rank."""

    places: np.ndarray
    is_repeat: np.ndarray

    def repeated_spans(self, length: int) -> pa.Table:
        """Merge overlapping duplicates into spans. Adjacent ones stay separate, as their documents may differ."""
        starts, ends = merge_spans(
            self.places[self.is_repeat], self.places[self.is_repeat] + length - 1
        )
        return pa.table({"place": starts, "size": ends - starts + 1})


def _flag_repeated_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[_Suffixes]:
    """Flag duplicate suffixes by building a suffix array per batch. Pieces must be sorted by signature and rank.

    When a signature continues into the next batch, only pieces containing the first occurrence of a
    substring are carried over, so memory does not grow with the number of duplicates.
    """
    carryover = []
    for batch in filter(len, batches):
        pieces = pa.Table.from_batches([*carryover, batch])
        data, offsets = flatten_bytes(pieces["text"])
        suffix_counts = np.diff(offsets) - length + 1
        piece_idx = np.repeat(np.arange(len(pieces)), suffix_counts)
        suffix_offsets = concat_ranges(0, suffix_counts)
        groups = np.unique(pieces["signature"].to_numpy(), return_inverse=True)[1][
            piece_idx
        ]
        order, equals_previous = sort_suffixes(
            data, offsets[piece_idx] + suffix_offsets, groups, length, HASH_BASE
        )
        # The sort is stable, so each run of equal substrings begins with its lowest rank.
        first_seen = order[~equals_previous]
        ranks = pieces["rank"].to_numpy()[piece_idx]
        is_repeat = np.empty(len(order), bool)
        is_repeat[order] = (
            ranks[order] > ranks[first_seen][np.cumsum(~equals_previous) - 1]
        )
        in_batch = piece_idx >= len(pieces) - len(batch)
        yield _Suffixes(
            (pieces["place"].to_numpy()[piece_idx] + suffix_offsets)[in_batch],
            is_repeat[in_batch],
        )
        carryover = pieces.take(
            np.unique(piece_idx[first_seen[groups[first_seen] == groups[-1]]])
        ).to_batches()


def _repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    known_spans = []

    def iter_piece_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known_spans.append(
                batch.select(["place", "size"]).filter(batch["text"].is_null())
            )
            yield from pa.table(batch.filter(batch["text"].is_valid())).to_batches(
                PIECE_BATCH_SIZE
            )

    for suffixes in _flag_repeated_suffixes(iter_piece_batches(), length):
        yield from suffixes.repeated_spans(length).to_batches()
        while known_spans:
            yield known_spans.pop()
    yield from known_spans


class _Shard:
    """The documents of one shard, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.length = length
        self.doc_ids = rows["doc_id"]
        self.number = rows["shard"][0].as_py()
        self.origin = self.number << OFFSET_BITS
        self.ranks = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = flatten_bytes(rows["text"])

    def signature_counts(self) -> pa.Table:
        """Count the pieces per signature in this shard."""
        signatures, counts = np.unique(self._pieces()[0], return_counts=True)
        return pa.table(
            {
                "signature": signatures,
                "shard": np.full(len(counts), self.number),
                "pieces": counts,
            }
        )

    def travelling_pieces(self, shared_signatures: pa.Table) -> pa.Table:
        """Return the pieces to shuffle for ``shared_signatures``.

        Hot signatures are deduplicated within the shard first. Local duplicates are emitted as spans,
        and each remaining suffix as a separate piece with a null signature.
        """
        signatures, starts, counts = self._pieces()
        shared_keys = shared_signatures["signature"].to_numpy()
        is_hot = shared_signatures["is_hot"].to_numpy()
        cold, hot = (
            np.flatnonzero(np.isin(signatures, shared_keys[mask]))
            for mask in (~is_hot, is_hot)
        )
        hot = hot[np.argsort(signatures[hot], kind="stable")]
        tables = [PIECE_SCHEMA.empty_table()]
        tables += map(
            pa.table, self._cut(pa.array(signatures[cold]), starts[cold], counts[cold])
        )
        for suffixes in _flag_repeated_suffixes(
            self._cut(pa.array(signatures[hot]), starts[hot], counts[hot]), self.length
        ):
            pending = suffixes.places[~suffixes.is_repeat] - self.origin
            tables += map(
                pa.table,
                self._cut(
                    pa.nulls(len(pending), pa.int64()), pending, np.ones_like(pending)
                ),
            )
            tables.append(suffixes.repeated_spans(self.length))
        return pa.concat_tables(tables, promote_options="default")

    def without(self, spans: pa.Table) -> pa.Table:
        """Remove ``spans`` from this shard's documents and return the result rows."""
        starts = spans["place"].to_numpy() - self.origin
        # Shift each document by its index so that spans in adjacent documents are not merged.
        doc_starts = self.offsets + np.arange(len(self.offsets))
        starts = starts + self._document_at(starts)
        starts, ends = merge_spans(starts, starts + spans["size"].to_numpy())
        doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
        boundaries = np.concatenate(
            [[0], (np.stack([starts, ends]) - doc_idx).T.ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_counts = np.bincount(doc_idx, minlength=len(self.ranks))
        n_bytes = np.diff(self.offsets)
        n_removed = np.diff(
            lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)]
        )
        doc_spans = pa.StructArray.from_arrays(
            [starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": n_bytes,
                "removed_spans": split_lists(doc_spans, span_counts),
                "kept": split_bytes(self.data[keep_mask], n_bytes - n_removed),
            }
        )

    def _document_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, "right") - 1

    def _cut(
        self, signatures: pa.Array, starts: np.ndarray, suffix_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch_start in range(0, len(starts), PIECE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + PIECE_BATCH_SIZE)
            piece_starts = starts[batch]
            sizes = suffix_counts[batch] + self.length - 1
            texts = split_bytes(self.data[concat_ranges(piece_starts, sizes)], sizes)
            ranks = self.ranks[self._document_at(piece_starts)]
            null_sizes = pa.nulls(len(piece_starts), pa.int64())
            yield pa.record_batch(
                [
                    signatures[batch],
                    ranks,
                    self.origin + piece_starts,
                    null_sizes,
                    texts,
                ],
                PIECE_SCHEMA,
            )

    def _pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signature, start offset and suffix count of each run of suffixes that share a signature."""
        runs = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(self.data) - self.length + 1, BATCH_BYTES):
            signatures = _signatures(
                self.data[batch_start : batch_start + BATCH_BYTES + self.length - 1],
                self.length,
            )
            batch_end = batch_start + len(signatures)
            doc_starts = self.offsets[
                slice(*np.searchsorted(self.offsets, [batch_start, batch_end]))
            ]
            starts = np.sort(
                np.concatenate([batch_start + find_run_starts(signatures), doc_starts])
            )
            # Skip suffixes with fewer than ``length`` bytes left in their document.
            max_ends = self.offsets[self._document_at(starts) + 1] - self.length + 1
            ends = np.minimum(np.append(starts[1:], batch_end), max_ends)
            truncated = (signatures[starts - batch_start] >> 8).astype(np.int64) & (
                (1 << SIGNATURE_BITS) - 1
            )
            runs.append(np.stack([truncated, starts, ends])[:, ends > starts])
        signatures, starts, ends = np.concatenate(runs, axis=1)
        n_pieces = -((starts - ends) // MAX_PIECE_SUFFIXES)
        starts = np.repeat(starts, n_pieces) + MAX_PIECE_SUFFIXES * concat_ranges(
            0, n_pieces
        )
        return (
            np.repeat(signatures, n_pieces),
            starts,
            np.minimum(np.repeat(ends, n_pieces) - starts, MAX_PIECE_SUFFIXES),
        )


def _signatures(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of each ``length``-byte window: the minimum hash of its half-length substrings."""
    covered = (length + 1) // 2
    min_hashes = PrefixHashes(data, HASH_BASE).of_all(covered)
    width = 1
    while covered < length:
        step = min(width, length - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
        width = width + step
    return min_hashes
