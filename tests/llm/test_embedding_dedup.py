"""Test projection forest deduplication against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.frames import small_table
from tallyloom.llm import embedding_dedup
from tallyloom.llm.embedding_dedup import find_embedding_duplicates
from tallyloom.llm.projection_forest import ForestConfig
from tallyloom.llm.words import RaggedArray
from tallyloom.llm.queries import embedding_near_copies
from tests.llm.corpus import (
    find_connected_components,
    sort_rows,
    collect_sorted_rows,
    add_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count):
    """Generate labelled vectors with exact duplicates and cosine similarities on both sides of the threshold.

    A third of the vectors belong to a single cluster.
    """
    rng = np.random.default_rng(0)
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(1, count // 8, count), 0)
    noise = rng.normal(size=(count, 32)) * rng.choice([0, 0.1, 0.25, 0.3], (count, 1))
    return (rng.normal(size=(count, 32))[cluster_ids] + noise).astype(
        np.float32
    ), rng.choice([0, 0, 0, 1], count)


def brute_force_dedup(vectors, labels):
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(degree), components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("depth", [4, 16])
def test_leaf_collision_rate_is_high_at_threshold_and_low_for_orthogonal_vectors(depth):
    rng = np.random.default_rng(0)
    forest = ForestConfig(trees=1, recall=0.97)
    left = normalize_vectors(rng.normal(size=(2_000, 64)))
    orthogonal = rng.normal(size=(2_000, 64))
    orthogonal = normalize_vectors(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    forest_shape = np.full(2_000, depth), np.full(2_000, forest.tree_count(depth, 0.93))

    def collision_rate(right):
        pairs = zip(
            forest.leaves(left, *forest_shape), forest.leaves(right, *forest_shape)
        )
        return np.mean([bool(set(a) & set(b)) for a, b in pairs])

    assert collision_rate(0.93 * left + math.sqrt(1 - 0.93**2) * orthogonal) >= 0.955
    assert collision_rate(orthogonal) <= 1.5 * forest_shape[1][0] * 0.6**depth


def test_query_matches_brute_force(spark, tmp_path):
    vectors, labels = make_clustered_vectors(1_200)
    embeddings = pa.table(
        {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert collect_sorted_rows(
        embedding_near_copies(spark, str(tmp_path))
    ) == sort_rows(brute_force_dedup(vectors, labels))


def test_deep_trees_and_tiled_subtrees_do_not_double_count_edges(cramped):
    vectors, labels = make_clustered_vectors(450)
    df = small_table(
        cramped, zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    forest = ForestConfig(leaf_rows=4, bough_rows=16)
    actual = find_embedding_duplicates(
        df, 0.93, label_column="label", forest=forest, tile_rows=40
    )
    actual = np.array(sorted(collect_sorted_rows(actual)))
    expected = np.array(brute_force_dedup(vectors, labels))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.99 * expected[:, 1].sum()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all() and (
        actual[:, 2] == expected[:, 2]
    ).mean() >= 0.99


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrames of vectors that are shuffled for comparison."""
    captured_dfs = []

    def tiles_spy(*args, original=embedding_dedup._tiles):
        captured_dfs.append(original(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    return captured_dfs


def test_extra_trees_and_large_leaf_do_not_increase_shuffle_size(table, sent):
    vectors, labels = make_clustered_vectors(2_400)
    vectors[:1_500] = 1 + np.random.default_rng(1).normal(size=(1_500, 32)) / 4
    df = table(zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA)
    actual = find_embedding_duplicates(df, 0.93, forest=ForestConfig(trees=12))
    assert collect_sorted_rows(actual) == sort_rows(
        brute_force_dedup(vectors, 0 * labels)
    )
    assert sent[0].count() == len(np.unique(vectors, axis=0))


def test_dense_cluster_is_counted_without_pairwise_block_comparison(table, sent):
    vectors = np.random.default_rng(0).normal(size=(1_200, 32))
    labels = np.zeros(1_200, int)
    vectors[:1_000] = 1 + vectors[:1_000] / 20
    df = table(zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA)
    actual = find_embedding_duplicates(
        df, 0.93, forest=ForestConfig(leaf_rows=16, bough_rows=64), tile_rows=50
    )
    assert collect_sorted_rows(actual) == sort_rows(brute_force_dedup(vectors, labels))
    assert sent[0].count() < 2 * ForestConfig().trees * len(vectors)


def test_verified_pairs_are_counted_once_across_subtrees(table, sent):
    rng = np.random.default_rng(0)
    forest = ForestConfig(leaf_rows=2, bough_rows=64, trees=1, recall=0.5)
    vectors = (
        np.repeat(rng.normal(size=(300, 32)), 2, axis=0)
        + rng.normal(size=(600, 32)) / 4
    )
    df = table([(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA)
    actual = sorted(
        collect_sorted_rows(find_embedding_duplicates(df, 0.93, forest=forest))
    )

    verified_pairs = []
    for (subtree, depth), points in (
        sent[0].toPandas().groupby(["bough", "leaf_depth"]).point
    ):
        ids = np.sort(points)
        unit_vectors = normalize_vectors(vectors[ids])
        subtrees = RaggedArray(np.full(len(ids), subtree), np.arange(len(ids) + 1))
        leaves = list(
            map(set, forest.leaves_below(subtrees, unit_vectors, depth, 0.93))
        )
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
        verified_pairs += [
            ids[[left, right]].tolist()
            for left, right in similar_pairs
            if leaves[left] & leaves[right]
        ]
    components = find_connected_components(range(len(vectors)), verified_pairs)
    assert sum(is_kept for *_, is_kept in actual) == sum(
        components[i] == i for i in range(len(vectors))
    )
    assert [component for _, _, component, _ in actual] == [
        components[i] for i in range(len(vectors))
    ]
    degrees = Counter(
        left for left, right in set(map(tuple, verified_pairs)) if left != right
    )
    assert [n_links for _, n_links, *_ in actual] == [
        degrees[i] for i in range(len(vectors))
    ]
    assert all(is_kept or n_links for _, n_links, _, is_kept in actual)


def test_batching_bounds_shuffle_size_without_changing_result(table, sent, monkeypatch):
    vectors, labels = make_clustered_vectors(450)
    df = table(zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA)
    forest = ForestConfig(leaf_rows=8, bough_rows=64)
    batches = []
    unbatched_result = collect_sorted_rows(
        find_embedding_duplicates(df, 0.93, forest=forest, copies_at_once=1_000)
    )

    def checkpoint_spy(edges, original=embedding_dedup.checkpoint_and_release):
        batches.append(edges)
        return original(edges)

    monkeypatch.setattr(embedding_dedup, "checkpoint_and_release", checkpoint_spy)
    assert (
        collect_sorted_rows(find_embedding_duplicates(df, 0.93, forest=forest))
        == unbatched_result
    )
    rows_per_batch = np.bincount(
        sent[1].select("bough").toPandas().bough % len(batches)
    )
    assert len(batches) > 2 and rows_per_batch.max() < 3.5 * len(vectors)


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    ones = [1.0, 1.0]
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        (ones, None),
        (ones, None),
        (ones, 2),
        ([1.0] * 3, 1),
    ]
    rows = [(100 + i, *row) for i, row in enumerate(singletons)]
    duplicates = [
        (1, ones, 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1.1e-300], 1),
        (4, ones, 1),
        (4, ones, 1),
    ]
    df = add_conflicting_columns(
        table([*rows, *duplicates, (None, [1.0, 1.0], 1)], SCHEMA)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in [*rows, (None,)]] + [
        (vec_id, 4, 1, vec_id == 1) for vec_id, *_ in duplicates
    ]
    assert collect_sorted_rows(
        find_embedding_duplicates(df, 0.93, label_column="label")
    ) == sort_rows(expected)


def test_empty_input(table):
    assert find_embedding_duplicates(table([], SCHEMA), 0.93).isEmpty()
