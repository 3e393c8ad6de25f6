"""Exact distance bounds for vectors whose norm is concentrated in a few *dominant axes*, such as word frequencies.

These vectors point in many directions, so no single partitioning into cells prunes well. Instead, queries are
grouped by their two dominant axes, and the candidates are sorted separately for each group.
Reducing vectors to their norms along those two axes plus a residual norm gives a lower bound on their distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyloom.operators.tiles import group_indices, query_chunks

_CHUNK_ROWS = 384
# Smaller query groups do not justify a separate sort, so they are grouped by their largest axis alone.
_MIN_QUERIES = 48
# Coordinates are quantized for sorting, in steps of this fraction of the median norm. The lowest bin is narrower.
_STEP = 0.1
_LOWEST_STEP = 0.3
_LEVELS = 16
_MIN_PEAK_SHARE = 0.4
# In fewer dimensions, every vector has dominant axes and cell pruning is more effective.
_MIN_DIMENSIONS = 24


def has_dominant_axes(points: np.ndarray) -> bool:
    """Check whether two axes hold much of the squared norm of most points, with no axis pair being too common."""
    if points.shape[1] < _MIN_DIMENSIONS:
        return False
    squares, (_, pair_counts) = np.sort(np.square(points)), np.unique(
        find_dominant_axes(points)[1], return_counts=True
    )
    is_concentrated = squares[:, -2:].sum(axis=1) > _MIN_PEAK_SHARE * squares.sum(
        axis=1
    )
    return bool(is_concentrated.mean() > 0.5 and pair_counts.max() < len(points) / 8)


def find_dominant_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's largest axis by magnitude, and an ID for the unordered pair of its two largest axes."""
    first_axis, second_axis = np.empty((2, len(points)), np.int32)
    for chunk in query_chunks(*points.shape):
        magnitudes = np.abs(points[chunk])
        first_axis[chunk] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(magnitudes)), first_axis[chunk]] = -1
        second_axis[chunk] = magnitudes.argmax(axis=1)
    return first_axis, np.minimum(first_axis, second_axis) * points.shape[
        1
    ] + np.maximum(first_axis, second_axis)


def dominant_axis_blocks(
    queries: np.ndarray, candidates: np.ndarray, sq_radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query and candidate indices that cover each pair within the queries' squared radii exactly once.

    The points may have been rounded to single precision. No coordinate may exceed 1 in absolute value.
    """
    sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    starts = np.arange(0, len(candidates), _CHUNK_ROWS)
    norm_order = np.argsort(sq_norms)
    sq_norms = np.sort(sq_norms)
    blocks = [slice(start, start + _CHUNK_ROWS) for start in starts.tolist()]
    step = _STEP * np.sqrt(np.median(sq_norms))
    squares, levels = (
        np.empty(candidates.T.shape, dtype) for dtype in (np.float32, np.int8)
    )
    for block in blocks:
        magnitudes = np.abs(candidates[norm_order[block]]).T
        squares[:, block] = np.square(magnitudes)
        levels[:, block] = np.minimum(
            np.ceil(magnitudes / (step or 1) - _LOWEST_STEP), _LEVELS - 1
        )

    for axes, query_idx in _group_by_dominant_axes(queries):
        first = levels[axes[0]]
        second = levels[axes[-1]] * (len(axes) > 1)
        # Sort from high on the second axis, through low on both, to high on the first, then both. Ties keep norm order.
        order = np.argsort(
            first - second + 2 * _LEVELS * np.minimum(first, second).clip(max=3),
            kind="stable",
        )
        candidate_idx = norm_order[order]
        components = _split_squared_norms(
            squares[axes].take(order, axis=1), sq_norms[order]
        )
        min_squares, max_squares = (
            ufunc.reduceat(components, starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        block_low, block_high = _norm_bounds(min_squares, max_squares, len(squares))
        for chunk in query_chunks(
            len(query_idx), max(len(components) * len(blocks), _CHUNK_ROWS)
        ):
            chunk_idx = query_idx[chunk]
            query_squares = np.square(queries[chunk_idx].T, dtype=float)
            query_squares = _split_squared_norms(
                query_squares[axes], query_squares.sum(axis=0)
            )
            query_low, query_high = _norm_bounds(
                query_squares, query_squares, len(squares)
            )
            gaps = np.maximum(
                block_low[:, :, None] - query_high[:, None],
                query_low[:, None] - block_high[:, :, None],
            ).clip(min=0)
            in_range = ~(np.einsum("prq,prq->rq", gaps, gaps) > sq_radii[chunk_idx])
            yield from (
                (chunk_idx[in_range[i]], candidate_idx[blocks[i]])
                for i in np.flatnonzero(in_range.any(axis=1)).tolist()
            )


def _group_by_dominant_axes(
    queries: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each group's one or two dominant axes and its query indices."""
    (first_axis, pair_ids), num_dims = find_dominant_axes(queries), queries.shape[1]
    _, group_idx, counts = np.unique(pair_ids, return_inverse=True, return_counts=True)
    for pair_id, query_idx in group_indices(
        np.where(
            counts[group_idx] < _MIN_QUERIES, first_axis * (num_dims + 1), pair_ids
        )
    ):
        yield sorted(set(divmod(pair_id, num_dims))), query_idx


def _split_squared_norms(axis_squares: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Split squared norms into one row per selected axis and a final residual row for all other axes."""
    return np.vstack([axis_squares, whole - axis_squares.sum(axis=0)])


def _norm_bounds(
    min_squares: np.ndarray, max_squares: np.ndarray, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert bounds on squared norms to bounds on norms, allowing for single-precision summation error."""
    float32_info = np.finfo(np.float32)
    tolerance = (num_dims + 8) * (
        float(float32_info.eps) * np.abs(max_squares).sum(axis=0, dtype=float)
        + float(float32_info.tiny)
    )
    return np.sqrt((min_squares - tolerance).clip(min=0)), np.sqrt(
        max_squares.clip(min=0) + tolerance
    )
