"""Tests for the peak memory usage of keyword search on a full block. The terms and weights are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallyloom.functions.arrays import from_matrix
from tallyloom.operators.term_search import _top_k_in_block


def test_full_block_is_scored_exactly_within_memory_limit():
    rng, offset = np.random.default_rng(0), 3 * 8_192
    doc_ids = np.array(
        [np.sort(rng.choice(4_096, 500, replace=False)) * 2 + 1 for _ in range(2_000)]
    )
    query_terms = np.array([rng.choice(2_000, 8, replace=False) for _ in range(1_000)])
    posting_cols = {"term": np.arange(2_000), "number": from_matrix(offset + doc_ids)}
    postings = pa.table(posting_cols | {"weight": from_matrix(np.ones(doc_ids.shape))})
    query_cols = {
        "id": np.arange(1_000),
        "collection_id": np.ones(1_000, int),
        "floor": np.zeros(1_000),
    }
    queries = pa.table(
        query_cols
        | {
            "terms": from_matrix(query_terms),
            "weights": from_matrix(np.ones(query_terms.shape)),
        }
    )
    tracemalloc.start()
    try:
        hits = _top_k_in_block(postings, queries, 1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert hits["number"].to_pylist() == [
        offset + np.bincount(doc_ids[terms].ravel()).argmax() for terms in query_terms
    ]
    assert peak < 30 * 2**20
