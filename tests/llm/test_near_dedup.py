"""Test MinHash signatures, connected components and near-duplicate groups against brute-force references."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import near_dedup
from tallyloom.llm.components import connected_components
from tallyloom.llm.minhash import Banding, super_minhash
from tallyloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyloom.llm.overlaps import intersection_sizes
from tallyloom.llm.queries import text_near_copies
from tallyloom.llm.words import GOLDEN_GAMMA, RaggedArray, mix64, shingle_sets
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_connected_components,
    find_near_duplicate_groups,
    sort_rows,
    random_text,
    collect_sorted_rows,
    shingles_of,
)

TEXT_PARTS = st.sampled_from(
    [
        "a",
        "A",
        "b ",
        "É",
        "é",
        " ",
        "\n",
        "\u00a0",
        "\x00",
        "\x1c",
        "x" * 63,
        "a b c d ",
    ]
)


def make_ragged(sets):
    values = np.array([value for values in sets for value in values], np.uint64)
    return RaggedArray.of_sizes(values, np.array(list(map(len, sets))))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXT_PARTS, max_size=25).map("".join), max_size=14))
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 5)
    reference = list(map(shingles_of, texts))
    assert hashed.sizes.tolist() == list(map(len, reference))
    expected = [
        [len(a & b) * (i < j) for j, b in enumerate(reference)]
        for i, a in enumerate(reference)
    ]
    assert intersection_sizes(hashed).tolist() == expected


def test_intersection_sizes_are_exact_with_many_shared_values():
    membership = np.random.default_rng(0).random((30, 5_000)) < np.linspace(0, 1, 5_000)
    actual = intersection_sizes(
        make_ragged([np.flatnonzero(row) for row in membership])
    )
    assert np.array_equal(actual, np.triu(membership.astype(int) @ membership.T, 1))


def test_early_stopping_signature_matches_full_permutations():
    def element_signature(element, num_slots):
        permutation = list(range(num_slots))
        values = [0] * num_slots
        for rank in range(num_slots):
            hash_value = int(
                mix64(
                    np.array([(element + GOLDEN_GAMMA * (rank + 1)) % 2**64], np.uint64)
                )[0]
            )
            swap_index = rank + hash_value % 2**20 * (num_slots - rank) // 2**20
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            values[permutation[rank]] = rank << 44 | hash_value >> 20
        return values

    sets = [range(size, 2 * size) for size in (1, 2, 5, 20, 150)]
    expected = [
        np.min([element_signature(element, 16) for element in values], axis=0)
        for values in sets
    ]
    assert np.array_equal(super_minhash(make_ragged(sets), 16), expected)


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    sides = (
        [range(start, start + 30) for start in range(shift, 10**5, 50)]
        for shift in (0, 10)
    )
    left, right = (super_minhash(make_ragged(sets), 128) for sets in sides)
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / 128
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_pairs_at_threshold_share_lsh_band(threshold):
    banding = Banding.for_threshold(threshold, miss=1e-4)
    supersets, subsets = (
        [range(start, start + size) for start in range(0, 10**5, 100)]
        for size in (100, round(100 * threshold))
    )
    assert (
        banding.keys(make_ragged(supersets)) == banding.keys(make_ragged(subsets))
    ).any(axis=1).mean() >= 0.999


def test_connected_components_handles_chains_hub_and_degenerate_edges(table):
    shuffled_nodes = Random(0).sample(range(1_000, 1_200), 200)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5_000, i) for i in range(2_000, 2_300)),
    ]
    actual = connected_components(
        table([*edges, *edges[:9], (7, 7), (None, 8)], "a bigint, b bigint"),
        task_links=100,
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sort_rows(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_query_matches_brute_force(spark, small_data):
    texts = brute_force.read(small_data, "documents").set_index("doc_id").text.to_dict()
    groups = find_near_duplicate_groups(texts, 85)
    expected = [
        (doc_id, len(shingles_of(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(text_near_copies(spark, small_data)) == sort_rows(
        expected
    )


def test_finds_duplicates_across_blocks_of_large_candidate_group(cramped):
    rng, template = Random(0), random_text(1, 150)
    variants = [apply_random_edits(template, rng, 3) for _ in range(40)]
    texts = [
        *variants,
        *(apply_random_edits(text, rng, 1) for text in variants[:25] + [template] * 30),
    ]
    texts += [
        random_text(2, 24),
        random_text(2, 20),
        random_text(3, 25),
        random_text(3, 20),
    ]
    texts = dict(zip(rng.sample(range(1_000), len(texts)), texts))
    actual = find_near_duplicates(
        documents(cramped, [(*row, None) for row in texts.items()]),
        block_shingles=8_000,
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == sort_rows(
        find_near_duplicate_groups(texts, 80).items()
    )


def test_heavy_duplication_and_shared_passage_avoid_pairwise_block_comparison(
    spark, monkeypatch
):
    max_tile_sizes = []
    original = near_dedup._confirmed_links

    def confirmed_links_spy(tiles, similarity):
        max_tile_sizes.append(
            max(
                row["count"]
                for row in tiles.groupBy("pivot", "row", "column").count().collect()
            )
        )
        return original(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    duplicate_rows = [
        (i, f"{random_text(1, 100)} end{i % 150}", None) for i in range(300)
    ]
    shared_passage_rows = [
        (i, f"{random_text(2, 100)} {random_text(i, 20)}", None)
        for i in range(300, 600)
    ]
    actual = find_near_duplicates(
        documents(spark, duplicate_rows + shared_passage_rows), block_shingles=15_000
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == sort_rows(
        (i, i * (i >= 300)) for i in range(600)
    )
    assert len(max_tile_sizes) == 1 and max_tile_sizes[0] < 50


def test_edge_case_rows(spark):
    actual = find_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    groups = find_near_duplicate_groups(
        {doc_id: text for doc_id, text, _ in EDGE_CASE_DOCUMENTS if doc_id is not None},
        80,
    ) | {None: None}
    expected = [
        (doc_id, len(shingles_of(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
