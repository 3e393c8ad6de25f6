"""Test the exact k-NN join on synthetic vectors dominated by a few dimensions."""

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.operators.neighbours import knn_join
from tallyloom.operators.parcels import rebatch
from tallyloom.operators.tile_distances import SearchCounters, nearest_by_dominant_axes
from tests.test_metric_tree import assert_exact, make_sparse_counts, vectors
from tests.test_tile_memory import make_tile


def with_limits(query_tile, limits):
    return query_tile.drop("limit").append_column("limit", [limits])


def test_knn_join_on_sparse_vectors_is_exact_without_per_tile_replication(spark):
    session = spark.newSession()
    points = make_sparse_counts(3_000)
    session.conf.set("spark.tallyloom.tileRows", 300)
    points[::50], points[1::50] = 0, points[1]
    queries, candidates = np.split(points, [700])
    result_df = knn_join(vectors(session, queries), vectors(session, candidates), 5)
    assert_exact(result_df, queries, candidates, 5)
    assert "Generate" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert knn_join(
        vectors(session, queries).limit(0), vectors(session, candidates), 5
    ).isEmpty()


@pytest.mark.parametrize(
    ("scale", "outlier"),
    [(1, 1), (1e-9, 1), (-1e20, 1), (1, 1e8), (1, 1e21), (1, 1e60)],
)
def test_dominant_axis_search_includes_neighbours_at_distance_limit(scale, outlier):
    points = make_sparse_counts(2_000) * scale
    points[::3, ::2] *= -1
    points[::400] *= outlier
    sq_distances = np.array(
        [np.square(query - points).sum(axis=1) for query in points[:600]]
    )
    limits = np.where(np.arange(600) % 7, np.sort(sq_distances)[:, 2], np.inf)
    hits = nearest_by_dominant_axes(
        make_tile(points), with_limits(make_tile(points[:600]), limits), 3, "euclidean"
    )
    assert (
        hits["neighbour_id"].to_pylist()
        == sq_distances.argsort(kind="stable")[:, :3].ravel().tolist()
    )


def test_dominant_axis_search_prunes_most_pairs(spark):
    points = make_sparse_counts(120_000)
    counters = SearchCounters.of(spark)
    candidates, query_pool = np.split(points, [20_000])
    queries = query_pool[(np.argsort(query_pool)[:, -2:] < 3).all(axis=1)]
    sq_distances = (
        np.square(queries).sum(axis=1)[:, None]
        + np.square(candidates).sum(axis=1)
        - 2 * queries @ candidates.T
    )
    query_tile = with_limits(make_tile(queries), np.partition(sq_distances, 4)[:, 4])
    hits = nearest_by_dominant_axes(
        make_tile(candidates), query_tile, 5, "euclidean", counters
    )
    assert (
        hits["neighbour_id"].to_pylist()
        == sq_distances.argsort(kind="stable")[:, :5].ravel().tolist()
    )
    assert counters.finished.value < sq_distances.size / 4


@pytest.mark.parametrize("sizes", [[], [0], [4], [1, 0, 2], [3, 3, 2], [9, 1]])
def test_rebatch_uses_target_size_regardless_of_input_sizes(sizes):
    id_chunks = np.split(np.arange(sum(sizes)), np.cumsum(sizes, dtype=int))[:-1]
    batches = [
        batch["id"].to_pylist()
        for batch in rebatch((pa.record_batch({"id": ids}) for ids in id_chunks), 4)
    ]
    assert batches == [
        list(range(sum(sizes))[start : start + 4]) for start in range(0, sum(sizes), 4)
    ]
