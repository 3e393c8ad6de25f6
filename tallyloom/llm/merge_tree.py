"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a piece's tree stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low
bits. Each internal node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair.
A merge updates three leaves and their paths to the root. Trees of the same width share one array and are
processed as a vectorised batch. Batches with few pieces, such as very long ones, use a scalar implementation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyloom.llm.words import RaggedArray, concat_ranges

NO_RANK = 2**31 - 1

_POSITION_BITS = 32
_DELETED = -1
_LEAVES_PER_BATCH = 1 << 17
# One vectorised merge step costs about as much as this many scalar merges, however small the batch is.
_MIN_BATCH_SIZE = 24


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair keys (``pairs``), their ``ranks``, and the merged token per rank (``makes``)."""

    pairs: np.ndarray
    ranks: np.ndarray
    makes: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> MergeTable:
        """Build a table from ``(left, right, merged)`` token rules, highest priority first."""
        left, right, merged_tokens = np.array(rules, np.int64).reshape(-1, 3).T
        pairs, ranks = np.unique(_pair_keys(left, right), return_index=True)
        return cls(
            np.r_[pairs, np.iinfo(np.int64).max], np.r_[ranks, NO_RANK], merged_tokens
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each token pair, or :data:`NO_RANK` if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], NO_RANK)

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Merge the symbols of each piece until no mergeable pair remains."""
        symbols = pieces.values.astype(np.int64)
        sizes = pieces.sizes
        heights = np.frexp(np.maximum(sizes - 1, 0))[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                positions = concat_ranges(pieces.bounds[batch], sizes[batch])
                mask = np.arange(1 << height) < sizes[batch, None]
                grid = np.full(mask.shape, _DELETED)
                grid[mask] = symbols[positions]
                use_scalar = len(grid) < _MIN_BATCH_SIZE
                merged = (
                    np.stack([self._merge_alone(row) for row in grid])
                    if use_scalar
                    else self._merge_rows(grid)
                )
                symbols[positions] = merged[mask]
        return RaggedArray(symbols.astype(np.int32), pieces.bounds).where(
            symbols != _DELETED
        )

    def _merge_rows(self, grid: np.ndarray) -> np.ndarray:
        """Apply merges within each row. A merged token replaces the left symbol; the right is marked as deleted."""
        num_rows, width = grid.shape
        # The sentinel column is the neighbour of a row's first and last symbols, and never merges.
        symbols = np.column_stack([grid, np.full(num_rows, _DELETED)])
        trees = BatchedRankTree(self.rank(grid, symbols[:, 1:]))
        prev_links, next_links = (
            np.tile(np.arange(width + 1) + step, (num_rows, 1)) for step in (-1, 1)
        )
        rows = np.arange(num_rows)
        while True:
            rows, rank, left = trees.lowest(rows)
            if not len(rows):
                return symbols[:, :width]
            merged = self.makes[rank]
            right = next_links[rows, left]
            prev_pos = prev_links[rows, left]
            next_pos = next_links[rows, right]
            symbols[rows, left], symbols[rows, right] = merged, _DELETED
            next_links[rows, left], prev_links[rows, next_pos] = next_pos, left
            trees.update(rows, right, np.full(len(rows), NO_RANK))
            trees.update(
                rows,
                np.maximum(prev_pos, 0),
                self.rank(symbols[rows, prev_pos], merged),
            )
            trees.update(rows, left, self.rank(merged, symbols[rows, next_pos]))

    def _merge_alone(self, row: np.ndarray) -> np.ndarray:
        """Apply merges to a single row; the scalar version of :meth:`_merge_rows`."""
        width = len(row)
        padded = np.append(row, _DELETED)
        ranks = self._ranks_by_pair
        tree = RankTree(self.rank(row, padded[1:]))
        symbols = memoryview(padded)
        merged_tokens = memoryview(self.makes)
        prev_links, next_links = (
            memoryview(np.arange(width + 1) + step) for step in (-1, 1)
        )
        while True:
            rank, left = tree.lowest()
            if rank == NO_RANK:
                return padded[:width]
            merged = merged_tokens[rank]
            right = next_links[left]
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            symbols[left], symbols[right] = merged, _DELETED
            next_links[left], prev_links[next_pos] = next_pos, left
            tree.update(right, NO_RANK)
            tree.update(
                max(prev_pos, 0),
                ranks.get(_pair_keys(symbols[prev_pos], merged), NO_RANK),
            )
            tree.update(left, ranks.get(_pair_keys(merged, symbols[next_pos]), NO_RANK))

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))


class RankTree:
    """A min segment tree over an array of ranks whose length is a power of two."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = len(ranks)
        self._nodes = memoryview(_build_tree_nodes(ranks[None]))

    def lowest(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], 1 << _POSITION_BITS)

    def update(self, position: int, rank: int) -> None:
        """Set one leaf and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        index = self._width + position
        min_value = rank << _POSITION_BITS | position
        while index and nodes[index] != min_value:
            nodes[index] = min_value
            if (sibling := nodes[index ^ 1]) < min_value:
                min_value = sibling
            index >>= 1


class BatchedRankTree:
    """One min segment tree per row of a rank matrix whose width is a power of two."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = ranks.shape[1]
        self._nodes, self._steps_up = (
            _build_tree_nodes(ranks),
            np.arange(self._width.bit_length())[:, None],
        )

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``rows`` that still have a mergeable pair, their minimum ranks and leftmost positions."""
        roots = self._nodes[rows * (2 * self._width) + 1]
        can_merge = roots < NO_RANK << _POSITION_BITS
        return rows[can_merge], *np.divmod(roots[can_merge], 1 << _POSITION_BITS)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set one leaf per row and update its ancestors to the running minimum of the leaf and the path's siblings."""
        path = rows * (2 * self._width) + ((positions + self._width) >> self._steps_up)
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = (
            ranks << _POSITION_BITS | positions,
            self._nodes[path[:-1] ^ 1],
        )
        self._nodes[path] = np.minimum.accumulate(candidates)


def _build_tree_nodes(ranks: np.ndarray) -> np.ndarray:
    """Build a flat array with one tree per row. Each root is node 1, and node ``i`` is the parent of ``2 * i``."""
    level_size = ranks.shape[1]
    nodes = np.zeros((len(ranks), 2 * level_size), np.int64)
    nodes[:, level_size:] = ranks << _POSITION_BITS | np.arange(level_size)
    while level_size := level_size // 2:
        children = nodes[:, 2 * level_size : 4 * level_size]
        nodes[:, level_size : 2 * level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return nodes.ravel()


def _pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right
