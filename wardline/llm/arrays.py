"""Array helpers for the work inside one task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts as besides its text, so that a table of empty texts is bounded too.
ROW_BYTES = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables that end with the row at which ``column`` reaches ``max_bytes``."""
    held, room = [], max_bytes
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            start, room = stop, room - (ends[stop] - ends[start])
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], max_bytes
    if held:
        yield pa.Table.from_batches(held)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose costs add up to at most ``budget``; a dearer item stands alone."""
    ends, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(ends, ends[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and their offsets. Null is empty."""
    array = combine_chunks(values.cast(pa.large_binary())).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut bytes into consecutive binary values."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and their offsets."""
    lists = combine_chunks(lists)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def split_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > ends[:-1]
    return starts[is_break[:-1]], ends[is_break[1:]]


def vectorized_bisect(
    low: np.ndarray,
    high: np.ndarray,
    lies_beyond: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Many binary searches in step: for each, the first index of ``[low, high]`` that its goal is not beyond.

    ``lies_beyond`` takes the numbers of the unfinished searches and the index that each probes.
    """
    low, high = low.copy(), high.copy()
    searching = np.flatnonzero(low < high)
    while len(searching):
        middle = (low[searching] + high[searching]) >> 1
        is_beyond = lies_beyond(searching, middle)
        low[searching[is_beyond]] = middle[is_beyond] + 1
        high[searching[~is_beyond]] = middle[~is_beyond]
        searching = searching[low[searching] < high[searching]]
    return low
