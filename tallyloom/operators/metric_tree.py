"""A hierarchical k-means tree that gives a lower bound on the distance from a query to any point in a subtree.

In high dimensions, a cluster's points lie far from its boundaries, and neither bounding balls nor boxes fit them
tightly. Nodes are therefore pruned with supporting hyperplanes, one for each of a bounded number of *pivots*.
A query uses the hyperplane facing its nearest pivot, and the Voronoi boundary with the sibling nearest to the query.

The root has ID 1, and the children of node ``n`` have consecutive IDs starting at ``32 * n``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyloom.operators.tiles import query_chunks

FAN_OUT = 32
ROOT = 1
MAX_DEPTH = 5
MAX_PIVOTS = 256
SAMPLES_PER_CHILD = 32

_KMEANS_ITERATIONS = 5
# Cluster sizes are uneven, so target a fan-out below the maximum.
_TARGET_FAN_OUT = 24
# Approximate number of pivot distance matrices held in memory while computing margins.
_WORKING_COPIES = 6


class MetricTree(NamedTuple):
    """A tree stored as sorted non-root node IDs (``nodes``) and their ``centres``.

    For each node and pivot, ``margins`` holds the minimum, over the node's points, of the squared distance to the
    pivot minus the squared distance to the centre.
    """

    nodes: np.ndarray
    centres: np.ndarray
    pivots: np.ndarray | None = None
    margins: np.ndarray | None = None

    @classmethod
    def grow(cls, points: np.ndarray, leaf_rows: int) -> tuple[MetricTree, np.ndarray]:
        """Build a tree from one task's points and return it with each point's leaf ID."""
        assignments = np.full(len(points), ROOT)
        nodes = []
        centres = []
        queue = [(ROOT, np.arange(len(points)))]
        for node, members in queue:
            node_points = points[members]
            centres.append(
                fit_cluster_centres(
                    node_points, choose_fan_out(len(members) / leaf_rows)
                )
            )
            nodes.append(FAN_OUT * node + np.arange(len(centres[-1])))
            assignments[members] = nodes[-1][nearest_centre(node_points, centres[-1])]
            children = (
                (child, members[assignments[members] == child])
                for child in nodes[-1]
                if child < FAN_OUT**MAX_DEPTH
            )
            queue += [
                (child, rows)
                for child, rows in children
                if 2 * leaf_rows < len(rows) < len(members)
            ]
        return cls(np.concatenate(nodes), np.concatenate(centres)), assignments

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the nodes that have no children."""
        return ~np.isin(self.nodes, self.nodes // FAN_OUT)

    @property
    def leaves(self) -> np.ndarray:
        """Leaf IDs in left-to-right order, so each subtree's leaves are contiguous."""
        sort_keys = leaves = self.nodes[self.is_leaf]
        for _ in range(MAX_DEPTH):
            sort_keys = np.where(
                sort_keys < FAN_OUT**MAX_DEPTH, sort_keys * FAN_OUT, sort_keys
            )
        return leaves[np.argsort(sort_keys)]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at each level."""
        assignments = np.full(len(points), ROOT)
        internal_nodes = self.nodes[~self.is_leaf]
        queue = [(ROOT, np.arange(len(points)))]
        for node, rows in queue:
            children = self._children(node)
            assignments[rows] = self.nodes[children][
                nearest_centre(points[rows], self.centres[children])
            ]
            queue += [
                (child, rows[assignments[rows] == child])
                for child in np.intersect1d(assignments[rows], internal_nodes)
            ]
        return assignments

    def measure(self, points: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
        """Compute margins for the points' leaves and their ancestors. Merge partial results by element-wise minimum."""
        margins = np.full((len(self.nodes), len(self.pivots)), np.inf)
        for chunk in query_chunks(len(points), _WORKING_COPIES * len(self.pivots)):
            chunk_points = points[chunk]
            nodes = leaf_ids[chunk]
            pivot_sq_dists = squared_distances(
                chunk_points, self.pivots
            ) - self._rounding(chunk_points)
            while len(rows := np.flatnonzero(nodes > ROOT)):
                rows = rows[np.argsort(nodes[rows])]
                node_idx = np.searchsorted(self.nodes, nodes[rows])
                gaps = pivot_sq_dists[rows] - np.square(
                    chunk_points[rows] - self.centres[node_idx]
                ).sum(axis=1, keepdims=True)
                unique_idx, starts = np.unique(node_idx, return_index=True)
                margins[unique_idx] = np.minimum(
                    margins[unique_idx], np.minimum.reduceat(gaps, starts)
                )
                nodes = nodes // FAN_OUT
        return margins

    def reach(
        self,
        points: np.ndarray,
        should_visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the tree and return point indices, visited leaf IDs and lower bounds on the distance to each leaf.

        ``should_visit(rows, nodes, bounds)`` returns a mask over ``bounds`` of which rows descend into which nodes.
        """
        pivot_sq_dists = squared_distances(points, self.pivots)
        tolerance = self._rounding(points)
        is_leaf = self.is_leaf
        nearest_pivot = pivot_sq_dists.argmin(axis=1)
        min_pivot_sq_dist = pivot_sq_dists.min(axis=1, keepdims=True)
        queue = [(ROOT, np.arange(len(points)), np.zeros((len(points), 1)))]
        leaf_visits = []
        for node, rows, parent_bounds in queue:
            children = self._children(node)
            nodes = self.nodes[children]
            centres = self.centres[children]
            centre_sq_dists = squared_distances(points[rows], centres)
            support_offsets = (
                centre_sq_dists
                - min_pivot_sq_dist[rows]
                + self.margins[children].T[nearest_pivot[rows]]
            )
            voronoi_offsets = centre_sq_dists - centre_sq_dists.min(
                axis=1, keepdims=True
            )
            planes = (
                (
                    support_offsets,
                    squared_distances(self.pivots, centres)[nearest_pivot[rows]],
                ),
                (
                    voronoi_offsets,
                    squared_distances(centres, centres)[centre_sq_dists.argmin(axis=1)],
                ),
            )
            bounds = np.maximum(
                parent_bounds,
                np.maximum(
                    *(
                        _distance_to_hyperplane(*plane, tolerance[rows])
                        for plane in planes
                    )
                ),
            )
            visit_mask = should_visit(rows, nodes, bounds)
            row, child = np.nonzero(visit_mask & is_leaf[children])
            leaf_visits.append((rows[row], nodes[child], bounds[row, child]))
            for child in np.flatnonzero(visit_mask.any(axis=0) & ~is_leaf[children]):
                queue.append(
                    (
                        nodes[child],
                        rows[visit_mask[:, child]],
                        bounds[visit_mask[:, child], child, None],
                    )
                )
        return tuple(map(np.concatenate, zip(*leaf_visits)))

    def _children(self, node: int) -> slice:
        return slice(
            *np.searchsorted(self.nodes, [FAN_OUT * node, FAN_OUT * (node + 1)])
        )

    def _rounding(self, points: np.ndarray) -> np.ndarray:
        """Return each point's floating-point tolerance for squared distances to centres and pivots."""
        max_sq_norm = max(
            np.square(vectors).sum(axis=1).max()
            for vectors in (self.centres, self.pivots)
        )
        return 1e-12 * (np.square(points).sum(axis=1, keepdims=True) + max_sq_norm)


def choose_fan_out(num_leaves: float) -> int:
    """Choose a node's fan-out from its target leaf count, filling the lowest level of the tree first."""
    while num_leaves > FAN_OUT:
        num_leaves /= _TARGET_FAN_OUT
    return max(math.ceil(num_leaves), 2)


def fit_cluster_centres(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centres with a few k-means iterations on a seeded sample of the points."""
    sample = points[
        np.random.default_rng(0).permutation(len(points))[
            : SAMPLES_PER_CHILD * num_clusters
        ]
    ]
    centres = sample[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centre(sample, centres)
        order = np.argsort(assignments, kind="stable")
        _, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centres


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of two matrices, subject to rounding error."""
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _distance_to_hyperplane(
    offsets: np.ndarray, sq_separation: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Compute the distance to a hyperplane perpendicular to the line between two points.

    ``offsets`` are differences of squared distances to those two points.
    """
    scale = 2 * np.sqrt(np.abs(sq_separation) + tolerance)
    return np.divide(
        offsets - tolerance,
        scale,
        out=np.zeros_like(offsets),
        where=(offsets > tolerance) & (scale > 0),
    )
