"""Test the memory usage of nearest-neighbour search on a full tile of synthetic vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.functions.arrays import from_matrix, pack_rows, to_matrix, unpack_rows
from tallyloom.operators.metric_tree import MAX_PIVOTS, MetricTree
from tallyloom.operators.tile_distances import nearest_in_tile


def make_tile(points, n_cells=1):
    n = len(points)
    cells = np.arange(len(points)) % n_cells
    columns = {
        "id": np.arange(n),
        "vector": from_matrix(points),
        "cell": cells,
        "mask": 1 << cells,
    }
    return pa.table(
        columns
        | {"fold": pa.nulls(n, pa.int32()), "space": [0] * n, "limit": [np.inf] * n}
    )


@pytest.mark.parametrize(
    ("n_queries", "width", "n_cells"), [(32_768, 64, 32), (2_000, 32, 1)]
)
def test_full_tile_search_is_exact_with_bounded_memory(n_queries, width, n_cells):
    points = np.random.default_rng(0).integers(0, 17, (32_768, width), dtype=np.int32)
    candidate_tile = make_tile(points, n_cells)
    query_tile = make_tile(points[:n_queries], n_cells)
    tracemalloc.start()
    try:
        hits = nearest_in_tile(
            candidate_tile, query_tile, 15, "euclidean", by_cell=n_cells > 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    neighbour_ids = hits["neighbour_id"].to_numpy().reshape(n_queries, 15)
    for query_id in range(0, n_queries, 97):
        candidate_ids = np.arange(query_id % n_cells, len(points), n_cells)
        nearest = (
            np.square(points[candidate_ids] - points[query_id])
            .sum(axis=1)
            .argsort(kind="stable")[:15]
        )
        assert neighbour_ids[query_id].tolist() == candidate_ids[nearest].tolist()
    assert peak_bytes < 70 * 2**20


def test_unpacking_tile_vectors_is_zero_copy():
    points = np.arange(40.0).reshape(10, 4)
    packed = pack_rows(points)
    unpacked = to_matrix(
        pa.chunked_array([from_matrix(unpack_rows(pa.chunked_array([packed[3:8]])))])
    )
    assert unpacked.tolist() == points[3:8].tolist() and np.shares_memory(
        unpacked, points
    )
    assert (
        unpack_rows(pa.chunked_array([packed[7:], packed[:2]])).tolist()
        == points[[7, 8, 9, 0, 1]].tolist()
    )


def test_metric_tree_computes_batch_margins_with_bounded_memory():
    points = np.random.default_rng(0).random((10_000, 64))
    tree, leaf_ids = MetricTree.grow(points, leaf_rows=100)
    tracemalloc.start()
    try:
        tree._replace(pivots=points[:MAX_PIVOTS]).measure(points, leaf_ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * 2**20
