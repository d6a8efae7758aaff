"""Sparse suffix array construction using mergesort with hash-based comparisons.

Given polynomial prefix hashes, binary search finds the longest common prefix (LCP) of two suffixes
in logarithmic time, and the next byte determines their order. All merges at one level are
vectorized as array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import HASH_BASE, PrefixHashes, offsets_to_row_indices


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    hash_base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:start + length]` within the groups delimited by `offsets`.

    Returns the sort order and the LCP array: each string's common prefix length with its
    predecessor, or -1 for the first in a group. Both are verified against the raw bytes. If a hash
    collision produced the wrong order, falls back to a bytewise sort.
    """
    groups = offsets_to_row_indices(offsets)
    suffixes = _Suffixes(data, starts, lengths, hash_base)
    order = _mergesort(suffixes, offsets[groups], offsets[groups + 1])
    lcp, is_ordered = suffixes.compare_bytes(order[:-1], order[1:])
    same_group = groups[:-1] == groups[1:]
    if not (
        is_ordered[same_group].all() and np.bincount(order, minlength=len(order)).all()
    ):
        order = np.array(
            sorted(range(len(order)), key=lambda i: (groups[i], suffixes.spelling(i)))
        )
        lcp, _ = suffixes.compare_bytes(order[:-1], order[1:])
    return order, np.append(-1, np.where(same_group, lcp, -1))[: len(order)]


class _Suffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=0))
        self._data = np.pad(data, (0, 2 * self._longest + 1))
        self._hashes = PrefixHashes(self._data, base)

    def spelling(self, suffix: int) -> bytes:
        return self._data[self._starts[suffix] :][: self._lengths[suffix]].tobytes()

    def compare_hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs by hash: negative if left sorts first, 0 if equal, else positive."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            a = left_starts + lcp
            b = right_starts + lcp
            step = 1 << bit
            equal = self._hashes.of(a, a + step) == self._hashes.of(b, b + step)
            lcp += step * (equal & (lcp + step <= max_lcp))
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def compare_bytes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix pair's exact LCP length and whether left <= right."""
        views = sliding_window_view(self._data, self._longest + 1)
        mismatches = views[self._starts[left]] != views[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        lcp = mismatches.argmax(axis=1)
        return lcp, self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def _byte_at(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        byte = self._data[self._starts[suffixes] + depth].astype(np.int16)
        return np.where(depth < self._lengths[suffixes], byte, -1)


def _mergesort(
    suffixes: _Suffixes, group_starts: np.ndarray, group_stops: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, using binary search to rank each suffix in the other run."""
    order, sizes, width = np.arange(len(group_starts)), group_stops - group_starts, 1
    while len(positions := np.flatnonzero(sizes > width)):
        start = positions - (positions - group_starts[positions]) % (2 * width)
        middle, stop = (
            np.minimum(start + n * width, group_stops[positions]) for n in (1, 2)
        )
        in_left = positions < middle
        low = np.where(in_left, middle, start)
        high = np.where(in_left, stop, middle)
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            sign = suffixes.compare_hashes(order[probe], order[positions[active]])
            is_before = (sign < 0) | ((sign == 0) & ~in_left[active])
            low[active[is_before]] = probe[is_before] + 1
            high[active[~is_before]] = probe[~is_before]
        order[positions + low - middle] = order[positions]
        width *= 2
    return order
