"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and has its own
postings. Posting lists therefore stay bounded as the corpus grows, even for the most frequent terms.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import (
    vectorized_bisect,
    slice_by_budget,
    rebatch_by_bytes,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    split_bytes,
    split_lists,
    combine_chunks,
)
from wardline.llm.documents import document_key, utf8_bytes
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import COMPRESSION, materialize, create_scratch_folder
from wardline.sources.sizes import broadcast_if_small

# After lowercasing A-Z, a word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 8 * 1024 * 1024
# Posting lists of frequent terms are shuffled once per block, so blocks are as large as a task can hold.
PHRASES_PER_BLOCK = 500_000
CANDIDATE_BATCH_SIZE = 1 << 19
# A position packs the segment-local document number into the high bits and the word offset into this many low bits.
WORD_BITS = 32

# Each row holds either a term's postings or a document's metadata, so both are written in a single pass.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "frequency": pa.int64(),
        "positions": pa.list_(pa.int64()),
        "doc_no": pa.int64(),
        "doc_id": pa.int64(),
        "doc_key": pa.string(),
        "n_words": pa.int64(),
    }
)


def tokenize_words(text: str | Column) -> Column:
    """Tokenize text with the same rules as the index. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """The posting lists and document metadata of an index.

    ``postings`` columns: segment, term, frequency, positions.
    ``documents`` columns: segment, doc_no, doc_id, doc_key, n_words.
    """

    postings: DataFrame
    documents: DataFrame


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word without a shuffle, writing to a new directory at ``path`` or to scratch storage by default.

    Each row is a separate document, even if its ID is null or duplicated. Extra columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = rebatch_by_bytes(batches, "text", segment_bytes)
        for segment_id, rows in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            yield from _invert_segment(segment_id, rows)

    spark = documents.sparkSession
    path = path or f"{create_scratch_folder(spark, 'index')}/index"
    texts = documents.select(
        F.col("doc_id").cast("long"), document_key(), utf8_bytes().alias("text")
    )
    writer = texts.mapInArrow(index_partition, from_arrow_schema(INDEX_SCHEMA)).write
    writer.option("parquet.enable.dictionary", "false").parquet(
        path, compression=COMPRESSION
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Read an index written by ``build_index``."""
    rows = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path)
    return PositionalIndex(
        rows.where("term IS NOT NULL").select(
            "segment", "term", "frequency", "positions"
        ),
        rows.where("doc_no IS NOT NULL").select(
            "segment", "doc_no", "doc_id", "doc_key", "n_words"
        ),
    )


def _split_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    lowercase_bytes = bytes(range(256)).lower()
    translation_table = bytes(
        byte if re.match(WORD_PATTERN, chr(byte)) else 0 for byte in lowercase_bytes
    )
    data, offsets = flatten_bytes(texts)
    # Map non-word bytes to zero, and insert a zero byte as a delimiter between texts.
    data = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets, 0
    )
    is_word_byte = data != 0
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return split_bytes(data[is_word_byte], ends - starts), word_counts


def _invert_segment(segment_id: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    words, word_counts = _split_words(rows["text"])
    terms = words.dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids, minlength=len(terms.dictionary))
    sort_order = np.sort(term_ids << WORD_BITS | np.arange(len(term_ids))) & (
        (1 << WORD_BITS) - 1
    )
    doc_nos = np.arange(len(rows))
    positions = split_lists(
        concat_ranges(doc_nos << WORD_BITS, word_counts)[sort_order], frequencies
    )
    for table in (
        pa.table(
            {"term": terms.dictionary, "frequency": frequencies, "positions": positions}
        ),
        pa.table(
            {
                "doc_no": doc_nos,
                "doc_id": rows["doc_id"],
                "doc_key": rows["doc_key"],
                "n_words": word_counts,
            }
        ),
    ):
        table = table.append_column(
            "segment", pa.array(np.full(len(table), segment_id))
        )
        yield from pa.concat_tables(
            [INDEX_SCHEMA.empty_table(), table], promote_options="default"
        ).to_batches()


def find_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Find all occurrences of ``phrases``, each of which has a unique ``phrase_id`` and an array of ``words``.

    Returns ``phrase_id, start, end`` (zero-based word offsets, end exclusive) and the columns of
    ``index.documents``. The words must occur in order, with at most ``slop`` intervening words in
    total. Only the shortest match is returned for each start position. Empty phrases never match.

    Each phrase is searched only in segments that contain its rarest term. Within a segment, posting
    lists are shifted by their term offsets and intersected in ascending order of frequency. Phrases
    are processed in blocks, so there is no limit on their number.
    """
    phrases = materialize(phrases.select("phrase_id", "words"))
    num_blocks = max(1, math.ceil(phrases.count() / phrases_per_block))
    terms = phrases.select(
        "phrase_id",
        F.pmod(F.xxhash64("phrase_id"), F.lit(num_blocks)).alias("block"),
        F.posexplode(F.col("words").cast("array<binary>")).alias("offset", "term"),
    )
    term_blocks = materialize(
        terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
    )
    postings = index.postings.join(broadcast_if_small(term_blocks), "term")
    segment_terms = materialize(postings.select("term", "segment", "frequency"))
    term_frequencies = materialize(
        segment_terms.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    # A term missing from the corpus has a null frequency and sorts first, so its phrases join to no segment.
    ranked_phrases = (
        join_lookup(terms, term_frequencies, ["term"], ["phrase_id"])
        .groupBy("block", "phrase_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "offset", "term"))).alias(
                "by_rarity"
            )
        )
        .selectExpr(
            "block",
            "phrase_id",
            "by_rarity.term AS terms",
            "by_rarity.offset AS offsets",
        )
    )
    phrase_segments = (
        ranked_phrases.withColumn("term", F.get("terms", 0))
        .join(segment_terms.select("term", "segment"), "term")
        .drop("term")
    )
    postings = postings.select(
        "segment", F.explode("blocks").alias("block"), "term", "positions"
    )

    def search_group(group_phrases: pa.Table, group_postings: pa.Table) -> pa.Table:
        return _search_segment(group_phrases, group_postings, slop)

    match_schema = StructType.fromDDL(
        "segment BIGINT, doc_no BIGINT, start BIGINT, end BIGINT"
    )
    cogrouped = phrase_segments.groupBy("segment", "block").cogroup(
        postings.groupBy("segment", "block")
    )
    matches = cogrouped.applyInArrow(
        search_group, match_schema.add(phrases.schema["phrase_id"])
    )
    return matches.join(index.documents, ["segment", "doc_no"])


def _search_segment(phrases: pa.Table, postings: pa.Table, slop: int) -> pa.Table:
    positions, bounds = flatten_lists(postings["positions"])
    offsets, first_terms = flatten_lists(phrases["offsets"])
    # Terms missing from this segment map to an empty posting list appended at the end.
    list_indices = pc.index_in(
        combine_chunks(phrases["terms"]).flatten(), combine_chunks(postings["term"])
    )
    list_indices = list_indices.fill_null(len(postings)).to_numpy()
    bounds = np.append(bounds, bounds[-1])
    intersection = _PostingsIntersection(
        positions,
        bounds[list_indices],
        bounds[list_indices + 1],
        offsets,
        first_terms,
        slop,
    )
    rarest_terms = first_terms[:-1]
    candidate_counts = (
        intersection.list_ends[rarest_terms] - intersection.list_starts[rarest_terms]
    ) * (slop + 1)
    match_batches = [
        intersection.matches(np.arange(batch.start, batch.stop))
        for batch in slice_by_budget(candidate_counts, CANDIDATE_BATCH_SIZE)
    ]
    phrase_idx, first_pos, last_pos = np.concatenate(
        [np.empty((3, 0), np.int64), *match_batches], axis=1
    )
    start = first_pos & ((1 << WORD_BITS) - 1)
    columns = {
        "doc_no": first_pos >> WORD_BITS,
        "start": start,
        "end": start + last_pos - first_pos + 1,
    }
    return pa.table(
        {name: phrases[name].take(phrase_idx) for name in ("segment", "phrase_id")}
        | columns
    )


@dataclass(frozen=True)
class _PostingsIntersection:
    """Phrase matcher for one segment. Terms are stored in flat arrays, rarest first within each phrase."""

    positions: np.ndarray
    list_starts: np.ndarray
    list_ends: np.ndarray
    offsets: np.ndarray
    first_terms: np.ndarray
    slop: int

    def matches(self, phrases: np.ndarray) -> np.ndarray:
        """Return a 3 x N array with each match's phrase index, first word position and last word position."""
        phrase_idx, first_pos = self._candidates(phrases)
        lengths = np.diff(self.first_terms)
        if not self.slop:
            return np.stack(
                [phrase_idx, first_pos, first_pos + lengths[phrase_idx] - 1]
            )
        # Candidates only guarantee proximity, so check that the terms also occur in phrase order.
        term_order = np.lexsort(
            [self.offsets, np.repeat(np.arange(len(lengths)), lengths)]
        )
        last_pos = self._next_position(
            term_order[self.first_terms[phrase_idx]], first_pos
        )
        is_valid_start = last_pos == first_pos
        for step in range(1, lengths[phrase_idx].max(initial=0)):
            active = lengths[phrase_idx] > step
            last_pos[active] = self._next_position(
                term_order[self.first_terms[phrase_idx[active]] + step],
                last_pos[active] + 1,
            )
        return np.stack([phrase_idx, first_pos, last_pos])[
            :, is_valid_start & (last_pos - first_pos < lengths[phrase_idx] + self.slop)
        ]

    def _candidates(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and start positions where every term is at its offset or up to ``slop`` words later."""
        rarest_terms = self.first_terms[phrases]
        counts = self.list_ends[rarest_terms] - self.list_starts[rarest_terms]
        phrase_idx = np.repeat(phrases, counts)
        first_pos = self.positions[
            concat_ranges(self.list_starts[rarest_terms], counts)
        ] - np.repeat(self.offsets[rarest_terms], counts)
        if self.slop:
            shifted = np.concatenate(
                [
                    np.stack([phrase_idx, first_pos - shift])
                    for shift in range(self.slop + 1)
                ],
                axis=1,
            )
            phrase_idx, first_pos = np.unique(shifted, axis=1)
        rank = 1
        while len(
            active := np.flatnonzero(
                self.first_terms[phrase_idx] + rank < self.first_terms[phrase_idx + 1]
            )
        ):
            term_idx = self.first_terms[phrase_idx[active]] + rank
            expected_pos = first_pos[active] + self.offsets[term_idx]
            unmatched = active[
                self._next_position(term_idx, expected_pos) > expected_pos + self.slop
            ]
            phrase_idx, first_pos, rank = (
                np.delete(phrase_idx, unmatched),
                np.delete(first_pos, unmatched),
                rank + 1,
            )
        return phrase_idx, first_pos

    def _next_position(self, term_idx: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_pos``, or a sentinel past all documents if there is none."""
        ends = self.list_ends[term_idx]
        indices = vectorized_bisect(
            self.list_starts[term_idx],
            ends,
            lambda active, mid: self.positions[mid] < min_pos[active],
        )
        return np.where(
            indices < ends, self.positions.take(indices, mode="clip"), 1 << 62
        )
