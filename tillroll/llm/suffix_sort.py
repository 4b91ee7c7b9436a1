"""Suffix array construction using hash-based comparisons.

A binary search over precomputed polynomial prefix hashes finds the longest common prefix (LCP) of
two suffixes, and the next symbol determines their order. Each comparison therefore takes
logarithmic time, even on highly repetitive text. A merge sort vectorises the comparisons at each
level. Because hashes can collide, the result is verified against the actual symbols, and the sort
is retried with another base if verification fails.
"""

from collections.abc import Iterable

import numpy as np

from tillroll.llm.arrays import mix64, offsets_to_row_indices

_HASH_BASES = tuple((mix64(np.arange(1, 9, dtype=np.uint64)) | 1).tolist())


def sort_suffixes(
    suffixes: np.ndarray, offsets: np.ndarray, bases: Iterable[int] = _HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's suffix array and each entry's LCP length with its predecessor.

    Each row of ``suffixes`` holds one suffix, truncated to the comparison width. ``offsets`` marks
    the group boundaries. The first entry of each group has an LCP length of -1.
    """
    for base in bases:
        order = _mergesort(_HashedSuffixes(suffixes, base), offsets)
        prev_rows, next_rows = suffixes[order[:-1]], suffixes[order[1:]]
        mismatch = (prev_rows != next_rows).argmax(axis=1)[:, None]
        prev_symbols, next_symbols = (
            np.take_along_axis(rows, mismatch, 1)[:, 0]
            for rows in (prev_rows, next_rows)
        )
        lcp = np.append(
            -1,
            np.where(prev_symbols == next_symbols, suffixes.shape[1], mismatch[:, 0]),
        )
        lcp[offsets[:-1]] = -1
        if ((prev_symbols <= next_symbols) | (lcp[1:] < 0)).all():
            return order, lcp
    raise ArithmeticError("The hashes of different suffixes collided under every base")


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int):
        self._width = suffixes.shape[1]
        self._symbols = suffixes.reshape(-1)
        terms = suffixes * np.cumprod(np.full(self._width, base, np.uint64))
        self._hashes = np.cumsum(terms, axis=1, out=terms).reshape(-1)

    def precedes(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right, breaking ties by row index."""
        left = left_rows * self._width
        right = right_rows * self._width
        # The search excludes the last symbol, so there is always one left to compare.
        lcp = np.zeros(len(left_rows), np.int64)
        search_size = self._width
        while search_size > 1:
            step = search_size // 2
            probe = lcp + (step - 1)
            lcp += step * (self._hashes[left + probe] == self._hashes[right + probe])
            search_size -= step
        left = self._symbols[left + lcp]
        right = self._symbols[right + lcp]
        return np.where(left == right, left_rows < right_rows, left < right)


def _mergesort(suffixes: _HashedSuffixes, offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, positioning each entry by its rank in the sibling run."""
    order = np.arange(offsets[-1])
    groups = offsets_to_row_indices(offsets)
    positions = order.copy()
    starts = offsets[groups]
    ends = offsets[groups + 1]
    run_length = 1
    while (unsorted := ends - starts > run_length).any():
        positions = positions[unsorted]
        starts = starts[unsorted]
        ends = ends[unsorted]
        run_start = positions - (positions - starts) % run_length
        pair_start = positions - (positions - starts) % (2 * run_length)
        sibling_start = np.minimum(
            np.where(run_start == pair_start, pair_start + run_length, pair_start), ends
        )
        low = sibling_start.copy()
        high = np.minimum(sibling_start + run_length, ends)
        entries = order[positions]
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_before = suffixes.precedes(order[middle], entries[active])
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
            active = active[low[active] < high[active]]
        # A hash collision can map two entries to the same position. Sorting by position keeps both.
        order[positions] = entries[
            np.argsort(
                pair_start + (positions - run_start) + (low - sibling_start),
                kind="stable",
            )
        ]
        run_length *= 2
    return order
