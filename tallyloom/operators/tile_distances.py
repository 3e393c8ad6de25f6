"""Per-task k-nearest-neighbour kernels that find each query's nearest vectors within one tile.

Pairs are pruned in three stages. First, the metric tree is extended within the tile, down to leaves of a few dozen
vectors, and a query visits only the leaves within its radius, nearest first. Second, distances are computed on the
leading principal components, which gives a lower bound on the true distances. Third, queries that still have a
candidate get a single-precision matrix multiplication over all dimensions. Each stage allows for rounding error, and
the few remaining pairs are computed exactly, so identical vectors have distance 0 and ties are exact.

When the space is partitioned into cells, routing has already selected the cells to probe. The first two stages would
then cost more than they save, so each cell is multiplied directly with the queries routed to it.
A very large cell is split into concentric rings, and a query skips the rings outside its radius.
Vectors dominated by a few coordinates use specialised bounds instead of the first two stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import SparkSession

from tallyloom.functions.numeric import TIE_DECIMALS
from tallyloom.operators.cells import to_point_matrix
from tallyloom.operators.metric_tree import (
    FAN_OUT,
    MAX_PIVOTS,
    MetricTree,
    fit_cluster_centres,
)
from tallyloom.operators.peaks import dominant_axis_blocks
from tallyloom.operators.tiles import (
    top_k_per_query,
    entries_within,
    group_indices,
    kth_cost_bound,
    query_chunks,
)

Metric = Literal["euclidean", "rounded_euclidean", "cosine"]

# Maximum difference between the squared distances of tied neighbours; the last two metrics compare after rounding.
TIE_TOLERANCES = {
    "euclidean": 0.0,
    "rounded_euclidean": 1e-4,
    "cosine": 4 * 10.0**-TIE_DECIMALS,
}
HIT_SCHEMA = "space bigint, id bigint, neighbour_id bigint, neighbour_cell int, squared double, cost double"

_BLOCK_ROWS = 4_096
_RING_ROWS = 512
_QUERIES_PER_BATCH = 8_192
_LEAF_ROWS = 32
# With fewer rows on either side, a tree costs more than it saves.
_MIN_ROWS_FOR_TREE = 256
_QUERIES_PER_PIVOT = 8
_LEADING_VARIANCE = 0.85
# Leaves within this fraction of a query's radius are visited first, which usually shrinks the radius for the rest.
_NEAR_THRESHOLD = 0.4
# If a sample of queries must visit more than this fraction of the leaves, brute-force multiplication is cheaper.
_MAX_UNPRUNED_SHARE = 0.9
_PROBES = 64
_MAX_PENDING_HITS = 1 << 17
_ORIGIN_ROWS = 1_024
# Double-precision arithmetic uses about as much memory as this many single-precision copies of its input.
_WORKING_COPIES = 8


@dataclass(frozen=True)
class SearchCounters:
    """Accumulators that count distance computations.

    ``began`` counts all computations started, including distances to centres and pivots. ``finished`` counts the
    pairs compared over all dimensions. Re-executed tasks are counted again.
    """

    began: Accumulator
    finished: Accumulator

    @classmethod
    def of(cls, spark: SparkSession) -> SearchCounters:
        """Create both accumulators, initialised to 0."""
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


@dataclass(frozen=True)
class _LowerBoundFilter:
    """Factor matrices whose product is a lower bound on the tile's squared distances, in units of ``scale``.

    The true squared distance is at most ``(bound + slack) * stretch``, where ``slack`` is per query.
    """

    queries: np.ndarray
    candidates: np.ndarray
    scale: float
    slack: np.ndarray
    stretch: float

    @classmethod
    def of(cls, queries: np.ndarray, candidates: np.ndarray) -> _LowerBoundFilter:
        # Rounding error grows with distance from the origin, so centre the points on the tile.
        origin = np.median(
            candidates[:: math.ceil(len(candidates) / _ORIGIN_ROWS)], axis=0
        )
        corners = [
            corner
            for vectors in (queries, candidates)
            for corner in (vectors.min(axis=0), vectors.max(axis=0))
        ]
        max_abs = np.abs(corners - origin).max() or 1.0
        n_dims = len(origin)
        float32_info = np.finfo(np.float32)
        rel_error = (n_dims + 8) * float(float32_info.eps)
        underflow = (n_dims + 8) * float(float32_info.tiny)

        def build_factors(
            vectors: np.ndarray, multiplier: int, norm_col: int
        ) -> tuple[np.ndarray, np.ndarray]:
            factors = np.ones((len(vectors), n_dims + 2), np.float32)
            sq_norms = np.empty(len(vectors))
            for chunk in query_chunks(len(vectors), _WORKING_COPIES * n_dims):
                points = (vectors[chunk] - origin) / max_abs
                factors[chunk, :n_dims], sq_norms[chunk] = (
                    multiplier * points,
                    np.square(points).sum(axis=1),
                )
            factors[:, norm_col] = sq_norms * (1 - rel_error) - underflow
            return factors, sq_norms

        (lhs, sq_norms), (rhs, _) = build_factors(queries, -2, n_dims), build_factors(
            candidates, 1, n_dims + 1
        )
        return cls(
            lhs,
            rhs,
            scale=max_abs * max_abs,
            slack=8 * (rel_error * sq_norms + underflow),
            stretch=1 + 8 * rel_error,
        )


def nearest_in_tile(
    stored: pa.Table,
    visitors: pa.Table,
    k: int,
    metric: Metric,
    counters: SearchCounters | None = None,
    by_cell: bool = False,
) -> pa.Table:
    """Return the ``k`` nearest ``stored`` rows for each query in ``visitors``.

    A query considers only the cells in its ``mask``, and prunes rows beyond its squared-distance ``limit``.
    """
    batch_size = math.ceil(
        visitors.num_rows / math.ceil(visitors.num_rows / _QUERIES_PER_BATCH)
    )
    batches = (
        visitors.slice(offset, batch_size)
        for offset in range(0, visitors.num_rows, batch_size)
    )
    return pa.concat_tables(
        [
            _nearest_in_batch(stored, batch, k, metric, counters, by_cell)
            for batch in batches
        ]
    )


def nearest_by_dominant_axes(
    stored: pa.Table,
    visitors: pa.Table,
    k: int,
    metric: Metric,
    counters: SearchCounters | None = None,
) -> pa.Table:
    """Return the same result as :func:`nearest_in_tile`, faster if a few coordinates dominate and each ``limit`` is tight."""
    state = _SearchState(stored, visitors, k, metric)
    state.through_peaks()
    return _build_hits_table(state, stored, visitors, counters)


def _nearest_in_batch(
    stored: pa.Table,
    visitors: pa.Table,
    k: int,
    metric: Metric,
    counters: SearchCounters | None,
    by_cell: bool,
) -> pa.Table:
    state = _SearchState(stored, visitors, k, metric)
    if by_cell:
        state.through_cells()
    elif min(stored.num_rows, visitors.num_rows) >= _MIN_ROWS_FOR_TREE:
        state.through_tree()
    else:
        state.compare(_blocks(np.arange(visitors.num_rows), np.arange(stored.num_rows)))
    return _build_hits_table(state, stored, visitors, counters)


def _build_hits_table(
    state: _SearchState,
    stored: pa.Table,
    visitors: pa.Table,
    counters: SearchCounters | None,
) -> pa.Table:
    if counters:
        counters.began.add(state.began)
        counters.finished.add(state.finished)

    query_idx, cand_idx, sq_dist, cost = state.hits
    queries = visitors.select(["space", "id"]).take(query_idx)
    neighbours = stored.select(["id", "cell"]).take(cand_idx)
    names = ["space", "id", "neighbour_id", "neighbour_cell", "squared", "cost"]
    return pa.table([*queries.columns, *neighbours.columns, sq_dist, cost], names)


class _SearchState:
    """Tracks the current top-k ``hits`` as parallel arrays of query index, candidate index, squared distance and cost."""

    def __init__(
        self, stored: pa.Table, visitors: pa.Table, k: int, metric: Metric
    ) -> None:
        self._k = k
        self._metric = metric
        self._ids = stored["id"].to_numpy()
        self._queries, self._candidates = (
            to_point_matrix(table["vector"], metric == "cosine")
            for table in (visitors, stored)
        )
        self._sieve = _LowerBoundFilter.of(self._queries, self._candidates)
        self._limits = visitors["limit"].to_numpy().copy()
        self._masks, cells = (
            column.to_numpy().astype(np.int64)
            for column in (visitors["mask"], stored["cell"])
        )
        self._bits = 1 << cells % FAN_OUT
        has_folds = visitors["fold"].null_count < visitors.num_rows
        self._folds = (
            (visitors["fold"].to_numpy(), stored["fold"].to_numpy())
            if has_folds
            else None
        )
        self.hits = (*np.zeros((2, 0), np.int64), *np.zeros((2, 0)))
        self.began = 0
        self.finished = 0

    def through_cells(self) -> None:
        """Compare each query with all candidates in the cells of its mask."""
        cells = (
            (np.flatnonzero(self._masks & bit), cand_idx)
            for bit, cand_idx in group_indices(self._bits)
        )
        self.compare(block for cell in cells for block in self._rings(*cell))

    def through_peaks(self) -> None:
        """Compare each query with the candidates whose dominant-axis bound is within its limit."""
        prefilter = self._sieve
        self.compare(
            dominant_axis_blocks(
                prefilter.queries[:, :-2] / -2,
                prefilter.candidates[:, :-2],
                self._limits / prefilter.scale,
            )
        )

    def through_tree(self) -> None:
        """Compare each query with its assigned leaf, then with the near and the far leaves within its radius."""
        origin = np.median(self._candidates, axis=0)
        queries = self._queries - origin
        candidates = self._candidates - origin
        tree, cand_leaves = MetricTree.grow(candidates, max(_LEAF_ROWS, 3 * self._k))
        tree = tree._replace(
            pivots=fit_cluster_centres(
                queries, min(len(queries) // _QUERIES_PER_PIVOT, MAX_PIVOTS)
            )
        )
        tree = tree._replace(margins=tree.measure(candidates, cand_leaves))
        self.began += (len(queries) + len(candidates)) * len(tree.pivots)
        leaf_members = dict(group_indices(cand_leaves))
        query_leaves = tree.homes(queries)
        pca = _PcaFilter.of(queries, candidates)

        def is_within_radius(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            self.began += bounds.size
            return np.square(bounds) <= self._limits[rows, None]

        self.compare(
            self._enter(
                leaf_members,
                pca,
                np.arange(len(queries)),
                query_leaves,
                np.zeros(len(queries)),
            )
        )
        sample_idx = np.arange(len(queries))[:: math.ceil(len(queries) / _PROBES)]
        sample_visits, _, _ = tree.reach(
            queries[sample_idx],
            lambda idx, _, bounds: is_within_radius(sample_idx[idx], bounds),
        )
        if len(sample_visits) > _MAX_UNPRUNED_SHARE * len(sample_idx) * len(
            leaf_members
        ):
            # Clear the hits but keep the limits: the brute-force pass finds the assigned leaf's hits again.
            self.hits = tuple(array[:0] for array in self.hits)
            self.through_cells()
            return
        for chunk in query_chunks(len(queries), len(leaf_members)):
            chunk_idx = np.arange(len(queries))[chunk]
            row, leaf_ids, bound = tree.reach(
                queries[chunk],
                lambda idx, _, bounds: is_within_radius(chunk_idx[idx], bounds),
            )
            query_idx = chunk_idx[row]
            sq_bounds = np.square(bound)
            is_near = sq_bounds <= _NEAR_THRESHOLD**2 * self._limits[query_idx]
            for pass_mask in (is_near, ~is_near):
                visits = np.flatnonzero(
                    pass_mask & (leaf_ids != query_leaves[query_idx])
                )
                self.compare(
                    self._enter(
                        leaf_members,
                        pca,
                        query_idx[visits],
                        leaf_ids[visits],
                        sq_bounds[visits],
                    )
                )

    def compare(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Update the hits from blocks of query and candidate indices, and tighten each limit to the query's k-th hit."""
        pending, n_pending = [], 0
        for block in blocks:
            pending.append(self._sift(*block))
            if (n_pending := n_pending + len(pending[-1][0])) > min(
                self._k * len(self._queries), _MAX_PENDING_HITS
            ):
                self._take_in(pending)
                pending, n_pending = [], 0
        self._take_in(pending)

    def _take_in(self, pending: list[tuple[np.ndarray, ...]]) -> None:
        if not pending:
            return
        new_hits = self._measure(*map(np.concatenate, zip(*pending)))
        self.hits = query_idx, _, sq_dist, _ = self._best(
            *map(np.concatenate, zip(self.hits, new_hits))
        )
        kth_idx = np.flatnonzero(
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            == self._k - 1
        )
        np.minimum.at(
            self._limits,
            query_idx[kth_idx],
            sq_dist[kth_idx] + TIE_TOLERANCES[self._metric],
        )

    def _rings(
        self, query_idx: np.ndarray, cand_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a cell's blocks. In a large cell, a query scans its own ring first, then the others within its radius."""
        if len(cand_idx) <= _BLOCK_ROWS or len(query_idx) < _MIN_ROWS_FOR_TREE:
            yield from _blocks(query_idx, cand_idx)
            return
        centre = np.median(
            self._candidates[cand_idx[:: len(cand_idx) // _ORIGIN_ROWS]], axis=0
        )
        query_dist = _distances(self._queries, query_idx, centre)
        cand_dist = _distances(self._candidates, cand_idx, centre)
        rings = np.array_split(
            np.argsort(cand_dist), math.ceil(len(cand_idx) / _RING_ROWS)
        )
        query_rings = np.searchsorted(
            [cand_dist[ring[-1]] for ring in rings[:-1]], query_dist
        )
        for is_own_ring in (True, False):
            for ring_id, ring in enumerate(rings):
                inner, outer = cand_dist[ring[[0, -1]]]
                lower_bounds = np.maximum(
                    inner - query_dist, query_dist - outer
                ) - 1e-12 * (query_dist + outer)
                should_scan = ((query_rings == ring_id) == is_own_ring) & ~(
                    lower_bounds > np.sqrt(self._limits[query_idx])
                )
                yield from _blocks(query_idx[should_scan], cand_idx[ring])

    def _enter(
        self,
        leaf_members: dict[int, np.ndarray],
        pca: _PcaFilter,
        query_idx: np.ndarray,
        leaf_ids: np.ndarray,
        sq_bounds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks for the query-leaf pairs that are not pruned by ``sq_bounds`` or the PCA filter."""
        for leaf_id, visits in group_indices(leaf_ids):
            if (cand_idx := leaf_members.get(leaf_id)) is not None:
                active_idx = query_idx[visits]
                in_mask = (
                    self._masks[active_idx] & np.bitwise_or.reduce(self._bits[cand_idx])
                ) != 0
                for active_idx, cand_idx in _blocks(
                    active_idx[
                        in_mask & (sq_bounds[visits] <= self._limits[active_idx])
                    ],
                    cand_idx,
                ):
                    within_limit = (
                        pca.least(active_idx, cand_idx) <= self._limits[active_idx]
                    )
                    self.began += np.count_nonzero(~within_limit) * len(cand_idx)
                    if within_limit.any():
                        yield active_idx[within_limit], cand_idx

    def _sift(
        self, query_idx: np.ndarray, cand_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-candidate pairs in a block that pass the lower-bound filter."""
        prefilter = self._sieve
        bounds = (
            prefilter.queries.take(query_idx, axis=0)
            @ prefilter.candidates.take(cand_idx, axis=0).T
        )
        self.began, self.finished = (
            self.began + bounds.size,
            self.finished + bounds.size,
        )
        if not (
            can_improve := bounds.min(axis=1)
            <= self._limits[query_idx] / prefilter.scale * prefilter.stretch
        ).all():
            query_idx = query_idx[can_improve]
            bounds = bounds[can_improve]
        if not len(query_idx):
            return query_idx, query_idx
        if self._folds:
            np.putmask(
                bounds,
                self._folds[0][query_idx, None] == self._folds[1][cand_idx],
                np.inf,
            )
        if (~self._masks[query_idx] & np.bitwise_or.reduce(self._bits[cand_idx])).any():
            np.putmask(
                bounds,
                (self._masks[query_idx, None] & self._bits[cand_idx]) == 0,
                np.inf,
            )
        kth_bound = (
            kth_cost_bound(bounds, self._k) + prefilter.slack[query_idx]
        ) * prefilter.stretch
        self._limits[query_idx] = np.minimum(
            self._limits[query_idx],
            kth_bound * prefilter.scale + TIE_TOLERANCES[self._metric],
        )
        row, column = entries_within(bounds, self._limits[query_idx] / prefilter.scale)
        return query_idx[row], cand_idx[column]

    def _measure(
        self, query_idx: np.ndarray, cand_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sq_dist = np.empty(len(query_idx))
        for chunk in query_chunks(
            len(query_idx), _WORKING_COPIES * self._queries.shape[1]
        ):
            sq_dist[chunk] = np.square(
                self._queries[query_idx[chunk]] - self._candidates[cand_idx[chunk]]
            ).sum(axis=1)
        return query_idx, cand_idx, sq_dist, _ranking_cost(sq_dist, self._metric)

    def _best(
        self,
        query_idx: np.ndarray,
        cand_idx: np.ndarray,
        sq_dist: np.ndarray,
        cost: np.ndarray,
    ) -> tuple:
        top_idx = top_k_per_query(query_idx, cost, self._ids[cand_idx], self._k)
        return query_idx[top_idx], cand_idx[top_idx], sq_dist[top_idx], cost[top_idx]


@dataclass(frozen=True)
class _PcaFilter:
    """A lower-bound filter on the leading principal components. ``rounding`` bounds the projection's rounding error."""

    sieve: _LowerBoundFilter
    rounding: float

    @classmethod
    def of(cls, queries: np.ndarray, candidates: np.ndarray) -> _PcaFilter:
        variances, axes = np.linalg.eigh(candidates.T @ candidates)
        components = axes[
            :,
            np.searchsorted(
                np.cumsum(variances), (1 - _LEADING_VARIANCE) * variances.sum()
            ) :,
        ]
        max_norm = max(
            np.linalg.norm(vectors, axis=1).max() for vectors in (queries, candidates)
        )
        return cls(
            _LowerBoundFilter.of(queries @ components, candidates @ components),
            1e-12 * max_norm,
        )

    def least(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's squared distance to its nearest candidate."""
        min_bounds = (
            (self.sieve.candidates[cand_idx] @ self.sieve.queries[query_idx].T)
            .min(axis=0)
            .astype(float)
        )
        return np.square(
            np.maximum(
                np.sqrt(np.maximum(min_bounds, 0) * self.sieve.scale) - self.rounding, 0
            )
        )


def _ranking_cost(sq_dist: np.ndarray, metric: Metric) -> np.ndarray:
    if metric == "euclidean":
        return sq_dist
    return np.round(
        sq_dist / 2 - 1 if metric == "cosine" else np.sqrt(sq_dist), TIE_DECIMALS
    )


def _distances(points: np.ndarray, rows: np.ndarray, origin: np.ndarray) -> np.ndarray:
    chunks = query_chunks(len(rows), _WORKING_COPIES * len(origin))
    return np.concatenate(
        [np.linalg.norm(points[rows[chunk]] - origin, axis=1) for chunk in chunks]
    )


def _blocks(
    query_idx: np.ndarray, cand_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the Cartesian product of query and candidate indices into blocks of bounded size."""
    for cand_block in np.array_split(cand_idx, math.ceil(len(cand_idx) / _BLOCK_ROWS)):
        yield from (
            (query_idx[chunk], cand_block)
            for chunk in query_chunks(len(query_idx), len(cand_block))
        )
