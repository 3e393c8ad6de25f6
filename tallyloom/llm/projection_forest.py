"""A forest of random-projection spill trees for unit vectors.

Each node splits on its own random hyperplane through the origin, and a vector close to the hyperplane
spills into both children. The hyperplane is derived from the node's path, so trees never need to be stored or
broadcast. The probability that a split separates two vectors depends only on their angle. This determines the
depth at which leaves are small enough, and the number of trees needed to reach a target recall at that depth.

Several trees share their upper levels (a *trunk*) down to nodes small enough to fit in one task (*boughs*).
Below a bough, each tree splits independently. A vector is therefore shuffled once per bough it
reaches rather than once per leaf.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.words import GOLDEN_GAMMA, RaggedArray, mix64

_NUM_DIRECTIONS = 1024
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a random-projection forest.

    ``bough_rows`` and ``leaf_rows`` are the target numbers of vectors per bough and per leaf. A vector spills when
    its projection, which is standard normal, lies within ``spill`` of zero. Enough trunks are used, each with at
    least ``trees`` trees, for a pair at the similarity threshold to be compared with probability ``recall`` or more.
    """

    leaf_rows: int = 512
    bough_rows: int = 8192
    spill: float = 0.1
    trees: int = 6
    recall: float = 0.995
    seed: int = 0

    def parting_chance(self, cosine: float) -> float:
        """Return the probability that two vectors with this cosine similarity share no child after one split."""
        # Over the hyperplanes that pass between the two vectors, the projection length is Rayleigh distributed.
        angle = math.acos(min(max(cosine, -1.0), 1.0))
        margins = np.sin((np.arange(64) + 0.5) / 64 * max(angle, 1e-9) / 2)
        return (
            angle / math.pi * float(np.exp(-((self.spill / margins) ** 2) / 2).mean())
        )

    def depth(self, fraction: float, mean_cosine: float, threshold: float) -> int:
        """Return the depth at which a node holds ``fraction`` of the vectors, given their mean pairwise cosine."""
        # Cap the mean cosine: there is no benefit in deepening the trees until they separate matching pairs.
        angle = math.acos(min(mean_cosine, 0.8 * threshold))
        fraction_per_level = 1 - angle / math.pi * math.erfc(self.spill / math.sqrt(2))
        return max(math.ceil(math.log(fraction, fraction_per_level)), 0)

    def trunk_count(self, depth: int, threshold: float) -> int:
        """Return the number of trunks needed at ``depth`` for a miss rate of at most ``(1 - recall) / 2``."""
        miss_probability = 1 - (1 - self.parting_chance(threshold)) ** depth
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if miss_probability
            else 1
        )

    def tree_count(self, depth: int, threshold: float) -> int:
        """Return the number of trees needed ``depth`` levels below a bough, which is at least ``trees``.

        The trees get the half of the allowed miss rate that :meth:`trunk_count` leaves unused.
        """
        return max(self.trees, self.trunk_count(depth, threshold))

    def leaves_below(
        self,
        boughs: RaggedArray,
        unit_vectors: np.ndarray,
        depth: int,
        threshold: float,
    ) -> RaggedArray:
        """Return the keys of the leaves that each vector reaches ``depth`` levels below its ``boughs``.

        Leaves are derived from the vector alone, so any task can determine where else two vectors were compared.
        """
        depths_and_tree_counts = (
            np.full(len(boughs.values), value)
            for value in (depth, self.tree_count(depth, threshold))
        )
        leaf_keys = self.leaves(
            unit_vectors[boughs.owners], *depths_and_tree_counts, boughs.values
        )
        return RaggedArray(leaf_keys.values, leaf_keys.bounds[boughs.bounds])

    def leaves(
        self,
        unit_vectors: np.ndarray,
        depths: np.ndarray,
        tree_counts: np.ndarray,
        start_nodes: np.ndarray | int = 0,
    ) -> RaggedArray:
        """Return the leaf keys each vector reaches from ``start_nodes``, given per-vector depths and tree counts."""
        directions = np.random.default_rng(
            [self.seed, unit_vectors.shape[1]]
        ).standard_normal((_NUM_DIRECTIONS, unit_vectors.shape[1]))
        chunk_size = max(_VALUES_PER_CHUNK // unit_vectors.shape[1], 1)
        leaf_assignments = []

        def descend(rows: np.ndarray, nodes: np.ndarray, level: int) -> None:
            at_leaf = depths[rows] == level
            leaf_assignments.append((rows[at_leaf], nodes[at_leaf]))
            rows, nodes = rows[~at_leaf], nodes[~at_leaf]
            for start in range(0, len(rows), chunk_size):
                chunk_rows = rows[start : start + chunk_size]
                chunk_nodes = nodes[start : start + chunk_size]
                projection = np.einsum(
                    "ij,ij->i",
                    unit_vectors[chunk_rows],
                    directions[chunk_nodes % _NUM_DIRECTIONS],
                )
                left = projection <= self.spill
                right = projection > -self.spill
                descend(
                    np.r_[chunk_rows[left], chunk_rows[right]],
                    mix64(np.r_[chunk_nodes[left] + 1, chunk_nodes[right] + 2]),
                    level + 1,
                )

        rows, tree_ids = np.nonzero(np.arange(tree_counts.max()) < tree_counts[:, None])
        start_keys = np.broadcast_to(start_nodes, len(unit_vectors))[rows].astype(
            np.uint64
        )
        descend(
            rows,
            mix64(
                (tree_ids.astype(np.uint64) + 1) * np.uint64(GOLDEN_GAMMA) + start_keys
            ),
            0,
        )
        rows, nodes = map(np.concatenate, zip(*leaf_assignments))
        return RaggedArray.of_sizes(
            nodes[np.argsort(rows, kind="stable")].view(np.int64), np.bincount(rows)
        )
