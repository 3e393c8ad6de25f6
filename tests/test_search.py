"""Test nearest-neighbour search and passage retrieval against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, greatest, lit

from tallyloom.frames import small_table
from tallyloom.functions.arrays import from_matrix
from tallyloom.models.term_vectors import embed_texts, learn_term_vectors
from tallyloom.operators.neighbours import NeighbourIndex, knn_join, knn_self_join
from tallyloom.operators.retrieval import PassageIndex, chunk_documents
from tallyloom.operators.tile_distances import nearest_in_tile
from tallyloom.operators.tiles import cogroup_in_tiles
from tallyloom.plans.knowledge import semantic_passage_embedding
from tallyloom.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import DST_GAP_TIME, write_tables
from tests.comparison import collect_sorted_tuples


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_knn_join_is_exact_with_spaces_folds_and_duplicates(either_session):
    rng = np.random.default_rng(0)
    vectors = np.where(
        rng.random((300, 1)) < 1 / 3, 1e3, 1e3 + rng.integers(-40, 40, (300, 3)) / 8
    )
    spaces = rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 2, 3], 300)
    folds = rng.integers(0, 3, 300)
    spaces[:3] = 9
    data = zip(range(300), spaces.tolist(), folds.tolist(), vectors.tolist())
    df = small_table(
        either_session, data, "id bigint, space bigint, fold int, vector array<double>"
    )

    expected = []
    for query_id, distances in enumerate(
        brute_force.pairwise_distances(vectors, vectors)
    ):
        candidate_ids = np.flatnonzero(
            (spaces == spaces[query_id]) & (folds != folds[query_id])
        )
        nearest = sorted(candidate_ids, key=lambda i: (distances[i], i))[:4]
        expected += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, start=1)
        ]
    assert (
        collect_sorted_tuples(
            knn_join(df, df, 4), "id", "rank", "neighbour_id", "distance"
        )
        == expected
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 40), st.integers(-9, 0), st.integers(0, 25)
)
def test_float32_prefilter_preserves_exact_neighbours(
    seed, n_dims, min_exponent, max_exponent
):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, n_dims)) * 10.0 ** rng.integers(
        0, max_exponent + 1, (6, 1)
    )
    points = (
        centres[rng.integers(0, 6, 200)]
        + rng.integers(-3, 4, (200, n_dims)) * 10.0**min_exponent
    )
    constants = {"space": 0, "cell": 0, "mask": 1, "limit": np.inf}
    tile = pa.table(
        {
            "id": range(200),
            "vector": from_matrix(points),
            "fold": pa.nulls(200, pa.int32()),
        }
        | {name: [value] * 200 for name, value in constants.items()}
    )
    expected = (
        np.square(points[:, None] - points).sum(axis=2).argsort(kind="stable")[:, :3]
    )
    assert (
        nearest_in_tile(tile, tile, 3, "euclidean")["neighbour_id"].to_pylist()
        == expected.ravel().tolist()
    )


def test_approximate_index_uses_multiple_cells_for_small_input(table):
    df = table([(i, [float(i)]) for i in range(30)], "id bigint, vector array<double>")
    assert (
        NeighbourIndex.build(df, 2, recall=0.9)
        .vectors.select("cell")
        .distinct()
        .count()
        > 1
    )


def test_knn_self_join_excludes_self_matches(table):
    df = table(
        [(i, [1.0]) for i in range(6)] + [(6, [2.0])], "id bigint, vector array<double>"
    )
    actual = collect_sorted_tuples(knn_self_join(df, 2), "id", "neighbour_id")
    assert actual == [(0, 1), (0, 2), (1, 0), (1, 2)] + [
        (i, j) for i in range(2, 7) for j in (0, 1)
    ]


def test_tiling_splits_skewed_cell_and_covers_each_pair_once(cramped):
    def count_tile_rows(candidates, queries):
        return pa.table(
            {"stored": [candidates.num_rows], "visitors": [queries.num_rows]}
        )

    df = cramped.range(150).withColumn("cell", greatest(floor(col("id") / 5), lit(20)))
    tiles = cogroup_in_tiles(
        df,
        df.where("id < 140"),
        ["cell"],
        count_tile_rows,
        "stored bigint, visitors bigint",
    ).collect()
    assert (
        sum(n_candidates * n_queries for n_candidates, n_queries in tiles)
        == 105 * 105 + 7 * 25
    )
    assert max(map(max, tiles)) <= 24


def test_chunks_reconstruct_original_document(table):
    words = [f"w{i}" for i in range(5_003)]
    passages = collect_sorted_tuples(
        chunk_documents(table([("\n".join(words),)], "text string"), 7, 2),
        "chunk_no",
        "text",
    )
    assert [
        word
        for chunk_no, text in passages
        for word in text.split()[2 if chunk_no else 0 :]
    ] == words


def test_persisted_index_can_be_loaded_and_searched(spark, table, tmp_path):
    files = [
        (1, 1, "hours.txt", "Open on Sunday"),
        (2, 1, "menu.txt", "Tea on ice"),
        (3, 2, "other.txt", "Sunday"),
    ]
    with pytest.raises(FileNotFoundError, match="Build the index first"):
        PassageIndex.load(spark, str(tmp_path))
    documents_df = table(
        files, "document_id bigint, collection_id bigint, file_name string, text string"
    )
    PassageIndex.build(documents_df, str(tmp_path))
    questions_df = table(
        [(7, 1, "SUNDAY? open on ... holidays")],
        "question_id bigint, collection_id bigint, text string",
    )
    hits_df = PassageIndex.load(spark, str(tmp_path)).search(questions_df, 1)
    assert collect_sorted_tuples(hits_df, "file_name", "score") == [
        ("hours.txt", pytest.approx(1))
    ]


def recall(hits, distances, query_ids, candidate_ids, hit_distances):
    """Return recall@5, counting ties with the true fifth neighbour, and assert that reported distances are exact."""
    query_idx = np.searchsorted(query_ids, hits.iloc[:, 0])
    candidate_idx = np.searchsorted(candidate_ids, hits.iloc[:, 2])
    np.testing.assert_allclose(
        hit_distances, distances[query_idx, candidate_idx], atol=1e-9
    )
    assert (
        len(hits) == 5 * len(query_ids) and not hits.iloc[:, [0, 2]].duplicated().any()
    )
    return (
        distances[query_idx, candidate_idx] <= np.sort(distances)[query_idx, 4] + 1e-6
    ).mean()


def test_semantic_search_matches_a_synonym(spark, tmp_path):
    drinks_vector = [1.0] + [0.0] * 31
    hours_vector = [0.0] * 31 + [1.0]
    tables = {
        "kb_documents": [
            (1, 1, "menu.txt", DST_GAP_TIME, "our coffee and tea", drinks_vector),
            (2, 1, "hours.txt", DST_GAP_TIME, "our doors open early", hours_vector),
            (3, 1, "empty.txt", DST_GAP_TIME, None, None),
        ],
        "kb_questions": [
            (1, 2, DST_GAP_TIME, "which beverages", drinks_vector, None),
            (2, 1, DST_GAP_TIME, "Any beverages?", None, None),
            (3, 1, DST_GAP_TIME, "unheard", None, None),
        ],
    }
    result_df = semantic_passage_embedding(spark, write_tables(tmp_path, tables))
    expected = [(1, 0, None), (2, 1, "menu.txt"), (2, 2, "hours.txt"), (3, 0, None)]
    assert (
        collect_sorted_tuples(result_df, "question_id", "rank", "file_name") == expected
    )


def test_encoder_predicts_held_out_embeddings(spark, small_data):
    encoder = learn_term_vectors(read_table(spark, small_data, "kb_documents"), 32)
    questions_df = read_table(spark, small_data, "kb_questions").withColumnRenamed(
        "embedding", "truth"
    )
    pairs = (
        embed_texts(questions_df, ["question_id", "truth"], encoder, 32)
        .where("size(truth) = 32")
        .collect()
    )
    similarities = np.array([np.dot(row.truth, row.embedding) for row in pairs])
    assert (similarities > 0).mean() > 0.8
