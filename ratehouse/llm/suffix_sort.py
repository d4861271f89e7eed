"""Suffix sorting by merge sort, with logarithmic-time comparisons.

Prefix sums of a polynomial hash test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes and the next byte determines their order. The final order is verified against the raw
bytes; if a hash collision corrupted it, the sort is retried with a different hash base.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratehouse.llm import arrays

# Output suffixes per lane. Each merge is split into lanes, and the lanes of all merges advance in one vectorized step.
LANE = 16


class CommonExtensions:
    """Compares suffixes of `data` by their first `prefix_length` bytes. Every suffix must be at least that long."""

    def __init__(self, data: np.ndarray, prefix_length: int, base: int):
        self._data, self._depth = data, prefix_length
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._prefixes[1:])

    def length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        prefix_sums = self._prefixes
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = prefix_sums[left] * left_scale - prefix_sums[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            probe = np.minimum(lcp + (1 << bit), self._depth)
            is_match = (
                prefix_sums[left + probe] * left_scale
                - prefix_sums[right + probe] * right_scale
                == start_diff
            )
            lcp += (probe - lcp) * is_match
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` suffix is less than or equal to the corresponding `right` suffix."""
        compare_offset = np.minimum(self.length(left, right), self._depth - 1)
        return self._data[left + compare_offset] <= self._data[right + compare_offset]


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
    prefix_length: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group `starts[offsets[i]:offsets[i + 1]]` of distinct suffixes by their first `prefix_length` bytes.

    Returns the sorted start positions and their dense ranks, which increment at each new group or distinct prefix.
    """
    prefixes = sliding_window_view(data, prefix_length)
    is_group_start = np.zeros(len(starts) + 1, bool)
    is_group_start[offsets] = True
    for base in bases or _iter_hash_bases():
        sorted_starts = merge_sort(
            starts, offsets, CommonExtensions(data, prefix_length, base)
        )
        # Equal-length byte strings compare bytewise, including null bytes.
        sort_keys = (
            np.ascontiguousarray(prefixes[sorted_starts])
            .view(f"S{prefix_length}")
            .ravel()
        )
        is_permutation = np.bincount(sorted_starts).max() == 1
        if is_permutation and np.all(
            is_group_start[1:-1] | (sort_keys[:-1] <= sort_keys[1:])
        ):
            return sorted_starts, arrays.lengths_to_offsets(
                is_group_start[1:-1] | (sort_keys[:-1] != sort_keys[1:])
            )
    raise ArithmeticError("The suffixes collide under every given base.")


def merge_sort(
    starts: np.ndarray, offsets: np.ndarray, comparator: CommonExtensions
) -> np.ndarray:
    """Sort all groups at once with a bottom-up merge sort."""
    sorted_starts = starts.copy()
    group_starts = offsets[:-1]
    group_sizes = np.diff(offsets)
    width = 1
    while (needs_merge := group_sizes > width).any():
        group_starts = group_starts[needs_merge]
        group_sizes = group_sizes[needs_merge]
        merge_counts = (group_sizes + width - 1) // (2 * width)
        low = np.repeat(group_starts, merge_counts) + 2 * width * arrays.concat_ranges(
            0, merge_counts
        )
        high = np.minimum(
            low + 2 * width, np.repeat(group_starts + group_sizes, merge_counts)
        )
        sorted_starts = _merge(sorted_starts, low, low + width, high, comparator)
        width = 2 * width
    return sorted_starts


def _merge(
    runs: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    comparator: CommonExtensions,
) -> np.ndarray:
    """Merge each pair of sorted runs `runs[low:middle]` and `runs[middle:high]`."""
    lane_counts = (high - low + LANE - 1) // LANE
    low, middle, high = (np.repeat(bound, lane_counts) for bound in (low, middle, high))
    out_pos = low + LANE * arrays.concat_ranges(0, lane_counts)
    left = _left_cursor(runs, low, middle, high, out_pos, comparator)
    merged = runs.copy()
    for _ in range(LANE):
        right = middle + out_pos - left
        take_left = left < middle
        to_compare = np.flatnonzero(take_left & (right < high))
        take_left[to_compare] = comparator.in_order(
            runs[left[to_compare]], runs[right[to_compare]]
        )
        merged[out_pos] = runs[np.where(take_left, left, right)]
        active = np.flatnonzero(out_pos + 1 < high)
        if not len(active):
            break
        left, out_pos, middle, high = (
            (left + take_left)[active],
            out_pos[active] + 1,
            middle[active],
            high[active],
        )
    return merged


def _left_cursor(
    runs: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    out_pos: np.ndarray,
    comparator: CommonExtensions,
) -> np.ndarray:
    """Find each merge's left-run index at output position `out_pos` by binary search along the merge path."""
    lower = np.maximum(low, out_pos - (high - middle))
    upper = np.minimum(out_pos, middle)
    while len(active := np.flatnonzero(lower < upper)):
        probe = (lower[active] + upper[active]) // 2
        take_left = comparator.in_order(
            runs[probe], runs[middle[active] + out_pos[active] - probe - 1]
        )
        lower[active[take_left]], upper[active[~take_left]] = (
            probe[take_left] + 1,
            probe[~take_left],
        )
    return lower


def _iter_hash_bases() -> Iterator[int]:
    for attempt in count(1):
        yield int(arrays.mix64(np.array([attempt], np.uint64))[0]) | 1
