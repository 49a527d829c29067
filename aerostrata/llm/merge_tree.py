"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal node
stores the minimum of its two children. The root therefore identifies the leftmost merge with the lowest rank. A merge
updates three leaves, and each update propagates to the root. Merging stops when the root holds no valid rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

TOMBSTONE = -1
# With fewer words of the same width, the overhead of array operations exceeds that of plain loops.
_MIN_VECTORISED_BATCH_SIZE = 32


class MergeTable:
    """A vocabulary's BPE merge rules as (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._no_rank = len(merges)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        entries = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, self._no_rank),
        ]
        self._pairs, self._ranks = np.array(entries, np.int64).T.copy()

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place to the words concatenated in ``symbols``. Removed symbols become ``TOMBSTONE``."""
        starts = np.cumsum(lengths) - lengths
        heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            word_indices = np.flatnonzero(heights == height)
            columns = np.arange((1 << height) + 1)
            valid_mask = columns < lengths[word_indices, None]
            symbol_indices = (starts[word_indices, None] + columns)[valid_mask]
            padded = np.full(valid_mask.shape, TOMBSTONE, np.int64)
            padded[valid_mask] = symbols[symbol_indices]
            if len(word_indices) >= _MIN_VECTORISED_BATCH_SIZE:
                self._merge_in_lockstep(padded, height)
            else:
                padded[:] = [self._merge_word(word) for word in padded.tolist()]
            symbols[symbol_indices] = padded[valid_mask]

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word, padded with ``TOMBSTONE`` to a length of a power of two plus one."""
        width = len(symbols) - 1
        next_pos = list(range(1, width + 2))
        prev_pos = [0, *range(width)]

        def compute_leaf_key(pos: int) -> int:
            return (
                self._rank_of.get(
                    symbols[pos] << 32 | symbols[next_pos[pos]], self._no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf_key(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), TOMBSTONE
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, removed_pos):
                node = width + changed_pos
                min_key = compute_leaf_key(changed_pos)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
        return symbols

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _merge_in_lockstep(self, symbols: np.ndarray, height: int) -> None:
        """Run a vectorised :meth:`_merge_word` over a batch, with one row and one tree per word."""
        width = 1 << height
        rows = np.arange(len(symbols))
        next_pos = np.tile(np.arange(1, width + 2), (len(rows), 1))
        prev_pos = np.maximum(next_pos - 2, 0)
        tree = np.zeros((len(rows), 2 * width), np.int64)
        tree[:, width:] = self._pair_ranks(
            symbols[:, :-1], symbols[:, 1:]
        ) * width + np.arange(width)
        for level in reversed(range(height)):
            children = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while len(rows := rows[tree[rows, 1] < self._no_rank * width]):
            rank, pos = np.divmod(tree[rows, 1], width)
            removed_pos = next_pos[rows, pos]
            symbols[rows, pos], symbols[rows, removed_pos] = (
                self._merged[rank],
                TOMBSTONE,
            )
            next_pos[rows, pos] = successor_pos = next_pos[rows, removed_pos]
            prev_pos[rows, successor_pos] = pos
            for changed_pos in (prev_pos[rows, pos], pos, removed_pos):
                ranks = self._pair_ranks(
                    symbols[rows, changed_pos],
                    symbols[rows, next_pos[rows, changed_pos]],
                )
                node = width + changed_pos
                min_key = ranks * width + changed_pos
                for _ in range(height):
                    tree[rows, node] = min_key
                    min_key = np.minimum(min_key, tree[rows, node ^ 1])
                    node >>= 1
                tree[rows, 1] = min_key
