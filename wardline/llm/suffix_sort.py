"""Suffix sorting within a single task, using mergesort with polynomial prefix hashes for comparisons."""

import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.arrays import vectorized_bisect, concat_ranges, find_run_starts

# Modulo 2^64, longer strings can be made to collide under every base.
MAX_DEPTH = 512


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, modulo 2^64, for hashing any substring in O(1)."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data) + 1)[1:] * data, out=self.sums[1:])
        self.scales = _powers(pow(base, -1, 1 << 64), len(data))

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of every ``length``-byte window."""
        differences = self.sums[length:] - self.sums[:-length]
        return differences * self.scales[: len(differences)]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find each suffix pair's longest common prefix (LCP) length, up to ``depth``, by binary search on hashes."""
        left_scale = self.scales[left]
        right_scale = self.scales[right]
        start_diff = self.sums[left] * left_scale - self.sums[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        while depth:
            step = (depth + 1) // 2
            sums = self.sums[step:]
            lcp += step * (
                sums[left + lcp] * left_scale - sums[right + lcp] * right_scale
                == start_diff
            )
            depth -= step
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix is lexicographically <= the right one in the first ``depth`` bytes."""
        lcp = self.common_extension(left, right, depth - 1)
        return self.data[left + lcp] <= self.data[right + lcp]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort suffixes by group id (a small integer), then by their first ``depth`` bytes.

    Returns the sort order and a mask of the sorted suffixes that equal their predecessor. Every suffix
    must have at least ``depth`` bytes, and ``base`` must be odd. Adjacent suffixes are verified byte by
    byte, and the sort is retried with a new base if a hash collision corrupted it, so the result is exact.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool)
    # Bucket the suffixes by their leading bytes first, so the mergesort only handles short runs.
    bucket_keys = (
        groups << 16
        | data[starts].astype(np.int64) << 8
        | data[starts + min(1, depth - 1)]
    )
    bucket_order = np.argsort(bucket_keys, kind="stable")
    bucket_keys = bucket_keys[bucket_order]
    while True:
        order = _mergesort(
            PrefixHashes(data, base),
            starts,
            bucket_order,
            find_run_starts(bucket_keys),
            depth,
        )
        signs = np.where(
            bucket_keys[1:] == bucket_keys[:-1],
            _compare_adjacent_suffixes(data, starts[order], depth),
            -1,
        )
        if np.where(signs == 0, order[:-1] < order[1:], signs < 0).all():
            return order, np.concatenate([[False], signs == 0])
        base = random.getrandbits(64) | 1


def _mergesort(
    hashes: PrefixHashes,
    starts: np.ndarray,
    order: np.ndarray,
    bucket_starts: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Run a bottom-up mergesort vectorized across all buckets. ``bucket_starts`` indexes into ``order``."""
    order, sizes, width = order.copy(), np.diff(bucket_starts, append=len(order)), 1
    while (is_unsorted := sizes > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        middle = np.repeat(bucket_starts, n_merges) + width * (
            2 * concat_ranges(0, n_merges) + 1
        )
        end = np.minimum(middle + width, np.repeat(bucket_starts + sizes, n_merges))
        overlap = ~hashes.in_order(
            starts[order[middle - 1]], starts[order[middle]], depth
        )
        _merge_runs(
            hashes,
            starts,
            order,
            middle[overlap] - width,
            middle[overlap],
            end[overlap],
            depth,
        )
        width *= 2
    return order


def _merge_runs(
    hashes: PrefixHashes,
    starts: np.ndarray,
    order: np.ndarray,
    begin: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    depth: int,
) -> None:
    """Merge runs in place: binary-search each right suffix's insertion point, then fill the gaps from the left run."""
    left = concat_ranges(begin, middle - begin)
    right = concat_ranges(middle, end - middle)
    probes = starts[order[right]]
    low = np.repeat(begin, end - middle)
    high = np.repeat(middle, end - middle)
    insert_at = vectorized_bisect(
        low,
        high,
        lambda idx, mid: hashes.in_order(starts[order[mid]], probes[idx], depth),
    )
    # Insertion points must stay monotonic even after a hash collision, or suffixes would be lost before verification.
    targets = np.maximum.accumulate(insert_at) + right - high
    is_gap = np.zeros(len(order), bool)
    is_gap[left] = is_gap[right] = True
    is_gap[targets] = False
    order[targets], order[is_gap] = order[right], order[left]


def _compare_adjacent_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the byte difference at the first mismatch between each suffix and the next, or 0 if they match."""
    prefixes = sliding_window_view(data, depth)[starts]
    mismatch_idx = (prefixes[:-1] != prefixes[1:]).argmax(axis=1)
    return (
        data[starts[:-1] + mismatch_idx].astype(np.int16)
        - data[starts[1:] + mismatch_idx]
    )
