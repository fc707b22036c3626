"""Find maximal repeats in short strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
Suffixes with a common prefix form an LCP (longest common prefix) interval, and these intervals nest
like the nodes of a suffix tree. An interval's prefix is always right-maximal. It is a maximal
repeat if it is also left-diverse, meaning its occurrences are not all preceded by the same byte.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadloom.llm.arrays import expand_group_indices, counts_to_offsets

# Pads strings to a common width. This byte never occurs in valid UTF-8.
PADDING = 0xFF
_LEFT_DIVERSE = -1


class Repeats(NamedTuple):
    """Occurrences of all maximal repeats. Repeat g occupies the slice `bounds[g]:bounds[g + 1]`."""

    bounds: np.ndarray
    length: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def as_sort_keys(rows: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a single key that sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def find_maximal_repeats(
    strings: np.ndarray,
    lengths: np.ndarray,
    has_duplicates: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find maximal repeats of at least `min_length` bytes in the distinct, padded `strings`.

    A string flagged in `has_duplicates` represents several identical strings, so it is itself a
    repeat. Its full-length suffix is inserted twice to detect this, but is reported only once.
    """
    string_idx, offset = expand_group_indices(lengths - min_length + 1 + has_duplicates)
    is_copy = offset > (lengths - min_length)[string_idx]
    offset[is_copy] = 0
    order, lcp = _sort_suffixes(strings, lengths, string_idx, offset)
    lcp[lcp < min_length] = 0
    in_interval = (lcp > 0) | (np.roll(lcp, 1) > 0)
    order, lcp = order[in_interval], lcp[in_interval]
    string_idx = string_idx[order]
    offset = offset[order]
    is_copy = is_copy[order]

    left_bytes = np.where(
        offset > 0, strings[string_idx, offset - 1].astype(np.int64), _LEFT_DIVERSE
    )
    intervals = _find_left_diverse_intervals(lcp.tolist(), left_bytes.tolist())
    length, first, last = np.array(intervals, np.int64).reshape(-1, 3).T
    repeat_idx, position = expand_group_indices(last - first + 1)
    suffix_idx = first[repeat_idx] + position
    repeat_idx = repeat_idx[~is_copy[suffix_idx]]
    suffix_idx = suffix_idx[~is_copy[suffix_idx]]
    return Repeats(
        counts_to_offsets(np.bincount(repeat_idx)),
        length[repeat_idx],
        string_idx[suffix_idx],
        offset[suffix_idx],
    )


def _sort_suffixes(
    strings: np.ndarray, lengths: np.ndarray, string_idx: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length between each entry and the next."""
    width = strings.shape[1] + 1
    padded = np.pad(strings, ((0, 0), (0, width)), constant_values=PADDING)
    suffixes = sliding_window_view(padded, width, axis=1)[string_idx, offset]
    order = np.argsort(as_sort_keys(suffixes))
    suffixes = suffixes[order]
    sizes = (lengths[string_idx] - offset)[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return order, np.append(lcp, 0)


def _find_left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> list[tuple[int, int, int]]:
    """Return `(prefix length, first index, last index)` for each left-diverse LCP interval.

    The stack holds the open intervals, each with the byte preceding all its suffixes so far, or
    `_LEFT_DIVERSE`. When an interval closes, that value propagates to its parent.
    """
    intervals, stack = [], [[0, 0, _LEFT_DIVERSE]]
    for i, (depth, byte) in enumerate(zip(lcp, left_bytes)):
        first = i
        while depth < stack[-1][0]:
            length, first, interval_byte = stack.pop()
            if interval_byte != byte:
                byte = _LEFT_DIVERSE
            if byte == _LEFT_DIVERSE:
                intervals.append((length, first, i))
        parent = stack[-1]
        if depth > parent[0]:
            stack.append([depth, first, byte])
        elif parent[2] != byte:
            parent[2] = _LEFT_DIVERSE
    return intervals
