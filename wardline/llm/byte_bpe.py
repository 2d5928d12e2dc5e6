"""Byte-level BPE (Radford et al., 2019) that encodes every distinct word of a corpus only once."""

import base64
import heapq
import itertools
import os
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    slice_by_budget,
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    split_bytes,
    split_lists,
    combine_chunks,
)
from wardline.llm.documents import utf8_bytes
from wardline.sources.scratch import bucket_count, materialize, materialize_bucketed

# The pre-tokenization pattern that rank files assume for splitting text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Documents in a block share one word dictionary. A new block starts at this text size or distinct word count.
BLOCK_BYTES = 32 * 1024 * 1024
BLOCK_WORDS = 500_000
# A block is stored as one row per batch, each covering about this many bytes of text.
BATCH_BYTES = 1024 * 1024
TOKENS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    def token_table(self) -> pa.RecordBatch:
        """Return a ``token_id, token_bytes`` lookup table of all tokens."""
        return pa.record_batch(
            {
                "token_id": pa.array(self.ranks.values(), pa.int32()),
                "token_bytes": list(self.ranks),
            }
        )


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file with one base64 token and its rank per line.

    Defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = itertools.batched(rank_file.read_bytes().split(), 2)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids in O(n log n).

    Repeatedly merges the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Symbols form a linked list indexed by start offset. An end of -1 marks a symbol merged into its predecessor.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, -1, start
        if start and (rank := ranks.get(word[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document and return ``doc_id, token_ids, packed_ids``.

    ``packed_ids`` holds the token ids as little-endian 32-bit integers.

    Texts are split into words and dictionary-encoded per block of documents: each occurrence is
    replaced by the word's dictionary index, or slot. The dictionaries are exploded and deduplicated
    so that every distinct word in the corpus is encoded once. Token ids are then joined back to the
    slots and assembled in word order. Each word is therefore shuffled once per block regardless of
    its frequency, and individual occurrences are never shuffled.

    With ``round_trip``, the result is that of :func:`decode` on these rows, without a second Python UDF pass.

    Null or empty text produces no tokens. Rows are independent: null and duplicate ids pass through,
    and other columns are ignored. Special tokens are treated as plain text, and invalid UTF-8 is
    replaced with U+FFFD. Long texts and words are not truncated, and empty input returns no rows.
    """
    batches_df = _split_into_words(documents, vocabulary.pattern, block_bytes)
    # Block assignment depends on input row order, so materialize it before any downstream use.
    batches_df = materialize_bucketed(batches_df, "block")
    exploded_df = batches_df.select(
        "block", "first_slot", F.posexplode("new_words").alias("number", "word")
    )
    slots_df = exploded_df.select(
        "block", (F.col("first_slot") + F.col("number")).alias("slot"), "word"
    )
    distinct_words_df = (
        slots_df.select("word")
        .repartition(bucket_count(documents.sparkSession), "word")
        .distinct()
    )
    encoded_words_df = materialize_bucketed(
        _encode_words(distinct_words_df, vocabulary), "word"
    )
    encoded_slots_df = materialize(slots_df.join(encoded_words_df, "word").drop("word"))
    batches_by_block = batches_df.select(
        "block", "doc_ids", "word_counts", "slots"
    ).groupBy("block")
    token_table = vocabulary.token_table()

    def assemble_block(block_batches: pa.Table, block_slots: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(block_batches, block_slots)
        if not round_trip:
            return encoded
        decoded_chunks = [
            _join_token_bytes(id_lists, token_table)
            for id_lists in encoded["token_ids"].chunks
        ]
        return encoded.append_column("decoded", pa.chunked_array(decoded_chunks))

    schema = "doc_id BIGINT, token_ids ARRAY<INT>, packed_ids BINARY" + (
        ", decoded BINARY" if round_trip else ""
    )
    return batches_by_block.cogroup(encoded_slots_df.groupBy("block")).applyInArrow(
        assemble_block, schema
    )


def _split_into_words(
    documents: DataFrame, pattern: str, block_bytes: int
) -> DataFrame:
    """Return one row per batch of documents, with the slot of each word occurrence and the words new to the block."""

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words = partial(regex.compile(pattern).findall, concurrent=False)
        block_id, word_index, block_size = (
            TaskContext.get().partitionId() << 32,
            _make_word_index(),
            0,
        )
        for batch in rebatch_by_bytes(batches, "text", min(BATCH_BYTES, block_bytes)):
            if block_size >= block_bytes or len(word_index) >= BLOCK_WORDS:
                block_id, word_index, block_size = block_id + 1, _make_word_index(), 0
            first_slot, texts = len(word_index), (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            slots = [
                np.fromiter(map(word_index.__getitem__, find_words(text)), "<u4")
                for text in texts
            ]
            new_words = list(
                itertools.islice(reversed(word_index), len(word_index) - first_slot)
            )[::-1]
            block_size += batch.nbytes
            yield pa.record_batch(
                {
                    "block": pa.array([block_id], pa.int64()),
                    "doc_ids": split_lists(
                        combine_chunks(batch["doc_id"]), [len(batch)]
                    ),
                    "word_counts": pa.array(
                        [list(map(len, slots))], pa.list_(pa.int32())
                    ),
                    "slots": [_pack_slots(np.concatenate(slots))],
                    "first_slot": pa.array([first_slot], pa.int32()),
                    "new_words": pa.array([new_words], pa.list_(pa.string())),
                }
            )

    schema = """
        block BIGINT, doc_ids ARRAY<BIGINT>, word_counts ARRAY<INT>, slots BINARY,
        first_slot INT, new_words ARRAY<STRING>
    """
    return documents.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text")
    ).mapInArrow(pretokenize, schema)


def _make_word_index() -> dict[str, int]:
    """Return a mapping that assigns each word the next slot on first lookup."""
    return defaultdict(itertools.count().__next__)


def _pack_slots(slots: np.ndarray) -> bytes:
    """Pack slots with byte stream split encoding, so that the mostly zero high bytes compress well."""
    return slots.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.flatten().view("<u4")


def _encode_words(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    ranks = vocabulary.ranks

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = [
                encode_word(word, ranks)
                for word in batch["word"].cast(pa.binary()).to_pylist()
            ]
            packed = [
                struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in id_lists
            ]
            yield batch.append_column("packed_ids", pa.array(packed, pa.binary()))

    return words_df.mapInArrow(encode_batches, "word STRING, packed_ids BINARY")


def _assemble_token_ids(batches: pa.Table, slots: pa.Table) -> pa.Table:
    ids_by_slot = combine_chunks(slots.sort_by("slot")["packed_ids"])
    parts = []
    for doc_ids, word_counts, packed_slots in zip(
        batches["doc_ids"], batches["word_counts"], batches["slots"]
    ):
        data, word_offsets = flatten_bytes(
            ids_by_slot.take(_unpack_slots(packed_slots.as_py()))
        )
        sizes = np.diff(word_offsets[lengths_to_offsets(word_counts.values.to_numpy())])
        token_ids = split_lists(data.view("<i4"), sizes // 4)
        parts.append(
            {
                "doc_id": doc_ids.values,
                "token_ids": token_ids,
                "packed_ids": split_bytes(data, sizes),
            }
        )
    return pa.concat_tables(map(pa.table, parts))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    The token table's size depends only on the vocabulary, not the corpus, so it is sent to every task.
    Each task hash-joins the flattened ids to it and concatenates the bytes in order, avoiding a shuffle.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    token_table = vocabulary.token_table()

    @F.arrow_udf("binary")
    def decode_token_ids(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, token_table)

    return encoded_df.withColumn("decoded", decode_token_ids("token_ids"))


def _join_token_bytes(id_lists: pa.Array, token_table: pa.RecordBatch) -> pa.Array:
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    parts = [pa.array([], pa.binary())]
    for row_slice in slice_by_budget(counts, TOKENS_PER_CHUNK):
        indices = pc.index_in(id_lists[row_slice].flatten(), token_table["token_id"])
        parts.append(
            pc.binary_join(
                split_lists(
                    token_table["token_bytes"].take(indices), counts[row_slice]
                ),
                b"",
            )
        )
    return pa.concat_arrays(parts)
