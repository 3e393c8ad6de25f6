"""Test k-NN voting with many queries and a small training set, using synthetic vectors."""

import numpy as np
import pytest
from tallyloom.operators.tile_distances import SearchCounters, nearest_in_tile
from tests.comparison import collect_sorted_tuples
from tests.test_tile_memory import make_tile


def test_search_prunes_distant_candidates_in_large_cell(spark):
    points = np.random.default_rng(0).integers(0, [3_000, 4, 4], (10_000, 3))
    counters = SearchCounters.of(spark)
    hits = nearest_in_tile(
        make_tile(points),
        make_tile(points[:300]),
        5,
        "euclidean",
        counters,
        by_cell=True,
    )
    expected = (
        np.square(points[:300, None] - points).sum(axis=2).argsort(kind="stable")[:, :5]
    )
    assert hits["neighbour_id"].to_pylist() == expected.ravel().tolist()
    assert counters.finished.value < 300 * 10_000 / 5
