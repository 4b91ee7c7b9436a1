"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds the rank of the pair starting at symbol ``i``, with ``i`` packed into its low bits.
Each internal node holds the minimum of its children, so the root is the leftmost lowest-rank pair.
A merge updates three leaves, so a piece of n symbols takes O(n log n) regardless of ties. Pieces of
similar length are batched as rows of one array, with one merge per row per step. Very long pieces
have nothing to batch with and are merged in pure Python, which has lower per-step overhead.
"""

from functools import cached_property

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges

_NO_SYMBOL = -1
_MAX_SHARED_TREE_HEIGHT = 11


class MergeTable:
    """BPE merge rules, given as rows of (left, right, merged) token ids in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._no_rank = len(left)
        # Deduplicate pairs, keeping the rank of the last occurrence.
        pairs, reversed_indices = np.unique(
            (left << 32 | right)[::-1], return_index=True
        )
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(len(left) - 1 - reversed_indices, self._no_rank)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to each piece of a ragged array; return tokens and offsets."""
        tokens = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Each tree has a sentinel leaf at both ends, so that every symbol has two neighbours.
        heights = np.frexp(lengths + 1)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            pieces = np.flatnonzero((heights == height) & (lengths > 1))
            source = concat_ranges(offsets[pieces], lengths[pieces])
            target = concat_ranges(
                (np.arange(len(pieces)) << height) + 1, lengths[pieces]
            )
            leaves = np.full(len(pieces) << height, _NO_SYMBOL)
            leaves[target] = tokens[source]
            if height <= _MAX_SHARED_TREE_HEIGHT:
                self._merge_together(leaves, height)
            else:
                for row in leaves.reshape(len(pieces), -1):
                    row[:] = self._merge_alone(row, height)
            tokens[source] = leaves[target]
        is_token = tokens != _NO_SYMBOL
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _plant(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Build a tree per ``2 ** height`` symbols. Node ``n`` has children ``2n``, ``2n + 1``."""
        width = 1 << height
        trees = np.empty((len(symbols) >> height, 2 * width), np.int64)
        ranks = self._rank(symbols, np.roll(symbols, -1)).reshape(-1, width)
        trees[:, width:] = ranks << height | np.arange(width)
        for level in reversed(range(height)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_together(self, symbols: np.ndarray, height: int) -> None:
        """Apply merges to all rows in place, marking vacated slots with ``_NO_SYMBOL``."""
        width = 1 << height
        trees = self._plant(symbols, height)
        slots = np.arange(len(symbols))
        prev_idx, next_idx = slots - 1, slots + 1
        nodes = trees.reshape(-1)
        rows = np.arange(len(trees))
        while len(rows := rows[trees[rows, 1] >> height < self._no_rank]):
            roots = trees[rows, 1]
            left = rows << height | roots & (width - 1)
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[roots >> height], _NO_SYMBOL
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left

            changed = np.concatenate([prev_idx[left], left, right])
            tree_offset = changed >> height << (height + 1)
            node = width + (changed & (width - 1))
            ranks = self._rank(symbols[changed], symbols[next_idx[changed]])
            nodes[tree_offset + node] = values = ranks << height | changed & (width - 1)
            for _ in range(height):
                values = np.minimum(values, nodes[tree_offset + (node ^ 1)])
                node >>= 1
                nodes[tree_offset + node] = values

    def _merge_alone(self, row: np.ndarray, height: int) -> list[int]:
        """Merge one row in pure Python and return it with ``_NO_SYMBOL`` in the vacated slots."""
        width = 1 << height
        nodes = self._plant(row, height)[0].tolist()
        symbols = row.tolist()
        prev_idx = list(range(-1, width - 1))
        next_idx = list(range(1, width + 1))
        get_rank = self._rank_of_pair.get
        while (rank := nodes[1] >> height) < self._no_rank:
            left = nodes[1] & (width - 1)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _NO_SYMBOL
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left

            for changed in (prev_idx[left], left, right):
                pair = symbols[changed] << 32 | symbols[next_idx[changed]]
                node = width + changed
                value = get_rank(pair, self._no_rank) << height | changed
                while node and nodes[node] != value:
                    nodes[node] = value
                    value = min(value, nodes[node ^ 1])
                    node = node >> 1
        return symbols
