"""Tests that nearest-neighbour search with metric trees is exact and scales subquadratically."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.functions.arrays import from_matrix
from tallyloom.operators.metric_tree import FAN_OUT, MetricTree
from tallyloom.operators.neighbours import NeighbourIndex
from tallyloom.operators.tile_distances import SearchCounters, nearest_in_tile
from tallyloom.sources.index_tables import load_index, save_index
from tests import brute_force


def vectors(session, points):
    return session.createDataFrame(
        pa.table({"id": range(len(points)), "vector": from_matrix(points)})
    )


def assert_exact(result, queries, candidates, k):
    # The coordinates are small integers, so the matrix product has no rounding error.
    scores = np.square(candidates).sum(axis=1) - 2 * queries @ candidates.T
    sort_keys = np.sort(
        np.partition(
            scores.astype(int) * len(candidates) + np.arange(len(candidates)), k
        )[:, :k]
    )
    ordered = result.toArrow().sort_by([("id", "ascending"), ("rank", "ascending")])
    assert (
        ordered["neighbour_id"].to_pylist()
        == (sort_keys % len(candidates)).ravel().tolist()
    )


@pytest.mark.parametrize("width", [1, 3, 24])
def test_leaf_lower_bound_never_exceeds_true_distance(width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(3_000, width)).round(1)
    queries = 2 * rng.normal(size=(40, width))
    tree, leaf_ids = MetricTree.grow(points, leaf_rows=3)
    tree = tree._replace(pivots=rng.normal(size=(9, width)))
    tree = tree._replace(
        margins=np.minimum(
            *(tree.measure(points[i::2], leaf_ids[i::2]) for i in (0, 1))
        )
    )
    assert leaf_ids.max() >= FAN_OUT**3

    distances = brute_force.pairwise_distances(queries, points)
    rows, leaves, bounds = tree.reach(
        queries, lambda rows, nodes, bounds: bounds < np.inf
    )
    assert (
        len(rows) == len(queries) * len(set(leaf_ids))
        and bounds.mean() > 0.3 * distances.mean()
    )
    min_distances = {
        leaf: distances[:, leaf_ids == leaf].min(axis=1) for leaf in set(leaf_ids)
    }
    assert all(
        bound <= min_distances[leaf][row]
        for row, leaf, bound in zip(rows, leaves, bounds)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 24), st.integers(-9, 0), st.integers(0, 25)
)
def test_nearest_in_tile_matches_brute_force_at_any_scale(
    seed, n_dims, min_exponent, max_exponent
):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, n_dims)) * 10.0 ** rng.integers(
        0, max_exponent + 1, (6, 1)
    )
    points = (
        centroids[rng.integers(0, 6, 400)]
        + rng.integers(-3, 4, (400, n_dims)) * 10.0**min_exponent
    )
    folds = rng.integers(0, 3, 400)
    cells = rng.integers(32, 36, 400)
    masks = rng.integers(1, 16, 400)
    columns = {
        "id": range(400),
        "vector": from_matrix(points),
        "fold": folds,
        "cell": cells,
        "mask": masks,
    }
    tile = pa.table(columns | {"space": [0] * 400, "limit": [np.inf] * 400})
    is_excluded = (folds[:, None] == folds) | (masks[:, None] >> cells % 32 & 1 == 0)
    expected = np.where(
        is_excluded, np.inf, np.square(points[:, None] - points).sum(axis=2)
    ).argsort(kind="stable")
    assert (
        nearest_in_tile(tile, tile, 3, "euclidean")["neighbour_id"].to_pylist()
        == expected[:, :3].ravel().tolist()
    )


def test_multilevel_tree_search_is_exact_after_save_and_load(spark, tmp_path):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.tallyloom.cellRows", 8)
    session.conf.set("spark.tallyloom.tileRows", 1_000)
    candidates, queries = (
        rng.integers(0, 30, (count, 4)).astype(float) for count in (12_000, 2_000)
    )
    candidates[:4_000] = 7
    save_index(
        session,
        str(tmp_path),
        **NeighbourIndex.build(vectors(session, candidates), 4).write(str(tmp_path)),
    )
    index = NeighbourIndex.read(**load_index(session, str(tmp_path), "neighbour index"))
    assert MetricTree(*index.cells.trees.value[0]).nodes.max() >= FAN_OUT**2
    assert_exact(index.search(vectors(session, queries)), queries, candidates, 4)


def test_digit_search_scales_subquadratically(spark, medium_data):
    pixels = np.random.default_rng(0).permutation(
        brute_force.load_complete_images(medium_data)[1]
    )
    sizes = [len(pixels) // 9, len(pixels) // 3, len(pixels)]
    counts = []
    for size in sizes:
        (queries, candidates), counters = np.split(
            pixels[:size], [size // 5]
        ), SearchCounters.of(spark)
        index = replace(
            NeighbourIndex.build(vectors(spark, candidates), 5), effort=counters
        )
        assert_exact(index.search(vectors(spark, queries)), queries, candidates, 5)
        counts.append((counters.began.value, counters.finished.value))
    started_exponent, finished_exponent = np.polyfit(np.log(sizes), np.log(counts), 1)[
        0
    ]
    assert started_exponent < 1.65 and finished_exponent < 1.5, counts


def make_sparse_counts(n_rows):
    """Generate sparse vectors with a few large counts, which produce an unbalanced tree."""
    rng = np.random.default_rng(0)
    return (rng.exponential(6, (n_rows, 30)) * (rng.random((n_rows, 30)) < 0.2)).round()


def test_unbalanced_tree_fills_bundles_and_maintains_recall(spark):
    points = make_sparse_counts(8_000)
    index = NeighbourIndex.build(vectors(spark, points), 5, recall=0.95)
    n_cells = np.count_nonzero(MetricTree(*index.cells.trees.value[0]).is_leaf)
    assert index.vectors.select("bundle").distinct().count() == -(-n_cells // FAN_OUT)

    distances = (
        index.search(vectors(spark, points[:300]))
        .toArrow()
        .sort_by("id")["distance"]
        .to_numpy()
        .reshape(300, 5)
    )
    assert (
        distances
        <= np.sort(brute_force.pairwise_distances(points[:300], points))[:, 4:5] + 1e-6
    ).mean() >= 0.9


def test_cell_fitting_uses_one_python_worker_per_task(spark, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.tallyloom.cellRows", 8)
    session.conf.set("spark.tallyloom.tileRows", 500)
    vectors_df = vectors(session, np.random.default_rng(0).random((3_000, 4)))

    def to_arrow_spy(df, original=type(vectors_df).toArrow):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original(df)

    monkeypatch.setattr(type(vectors_df), "toArrow", to_arrow_spy)
    assert (
        MetricTree(
            *NeighbourIndex.build(vectors_df, 3).cells.trees.value[0]
        ).nodes.max()
        >= FAN_OUT**2
    )
    assert max(plan.count("ArrowEvalPython") for plan in plans) <= 1
