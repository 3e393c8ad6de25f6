"""Exact top-k search over a persisted inverted index of sparse term vectors, such as keyword sets or TF-IDF weights.

The documents of a collection are numbered in tie-break order and split into *blocks*. A term has one posting list
per block. All posting lists for a collection and term share a partition, so a query reads only the partitions of
its own terms, and the rest of the index is never read, shuffled or rewritten.

A block-max tree is built over the posting lists: each node stores a term's maximum weight under each of its children,
which bounds the score of any document in that subtree (after Ding and Suel, 2011). A query first scores
block 0 and the block found by a greedy traversal, which gives it a score threshold. A second traversal then
visits only the subtrees that could exceed the threshold, or match it and win the tie-break. Within a block, one task
scores all queries against the posting lists they need and returns only their top k, so the query-document pairs
are never materialised as a table.

Queries have an ``id``, a ``collection_id`` and the parallel arrays ``terms`` (distinct) and ``weights``
(positive). The score is the dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.frames import broadcast_if_small, repartition_by_group
from tallyloom.functions.numeric import TIE_DECIMALS, round_for_ranking
from tallyloom.operators.ranking import first_per_group, top_per_group
from tallyloom.operators.running import RunningAggregate, with_running_aggregates
from tallyloom.operators.tiles import (
    top_k_per_query,
    entries_within,
    kth_cost_bound,
    query_chunks,
)
from tallyloom.session import run_concurrently, get_setting, get_shuffle_partitions
from tallyloom.sources.index_tables import IndexTable
from tallyloom.storage import checkpoint

DOCUMENT_KEY = ["collection_id", "number"]
TERM_KEY = ["collection_id", "term"]

_QUESTION_COLUMNS = ["id", "collection_id", "terms", "weights"]
_TASK_KEY = ["collection_id", "block", "batch"]
_HIT_SCHEMA = "collection_id bigint, number bigint, score double, cost double"
_FAN_OUT = 32
_ENTRIES_PER_BATCH = 100_000
_TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS
_SUM_TOLERANCE = 1e-12
# Accumulating one posting takes about as long as this many steps of a matrix multiplication.
_PRODUCT_STEPS_PER_ENTRY = 256
_MAX_DENSE_WEIGHTS = 1 << 21
# Scoring a chunk of queries needs about this many temporary arrays, each as long as the postings it reads.
_WORKING_COPIES = 4


def number_documents(
    documents: DataFrame, tiebreak_cols: Sequence[str], greatest_wins: bool = False
) -> DataFrame:
    """Add a zero-based ``number`` per collection, with the winner on ``tiebreak_cols`` first, and checkpoint the result."""
    running_count = RunningAggregate(
        "sum", lit(1), "after" if greatest_wins else "through"
    )
    numbered = with_running_aggregates(
        documents, ["collection_id"], tiebreak_cols, number=running_count
    )
    return checkpoint(
        numbered if greatest_wins else numbered.withColumn("number", col("number") - 1)
    )


@dataclass(frozen=True)
class TermIndex:
    """An inverted index of ``documents`` and ``postings``, with a block-max tree (``maxima``) of ``height`` levels.

    Each block holds up to ``block_size`` documents. Block 0 is always scanned, so it is left out of the tree.
    ``maxima`` is None if every collection fits in one block.
    """

    documents: IndexTable
    postings: IndexTable
    maxima: IndexTable | None
    block_size: int
    height: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        entries: DataFrame,
        folder: str,
        n_entries: int = 0,
        unit_length: bool = False,
    ) -> TermIndex:
        """Build and write the index tables for documents numbered by :func:`number_documents`.

        ``entries`` has a document's ``collection_id`` and ``number``, a ``term`` and its ``weight``. Any other
        columns are kept in the posting lists. It should be materialised unless ``n_entries`` gives its row count.
        With ``unit_length``, each document's weights are L2-normalised; this assumes that documents are short.
        """
        spark = documents.sparkSession
        block_size = get_setting(spark, "shardRows")
        n_entries = n_entries or entries.count()
        posting_lists = _build_posting_lists(
            entries, n_entries, block_size, unit_length
        )
        jobs = [
            partial(
                IndexTable.write,
                documents,
                folder,
                "documents",
                DOCUMENT_KEY,
                n_entries,
            ),
            partial(
                IndexTable.write,
                posting_lists,
                folder,
                "postings",
                TERM_KEY,
                n_entries,
                within=["block"],
            ),
            lambda: documents.agg(F.max("number")).first()[0] or 0,
        ]
        stored_documents, postings, max_doc_number = run_concurrently(spark, jobs)

        height = 0
        while max_doc_number >= block_size * _FAN_OUT**height:
            height += 1
        maxima = None
        if height:
            tree = _build_block_max_tree(postings.rows.where("block > 0"), height)
            maxima = IndexTable.write(
                tree,
                folder,
                "maxima",
                TERM_KEY,
                n_entries // _FAN_OUT,
                within=["level", "node"],
            )
        return cls(stored_documents, postings, maxima, block_size, height)

    def entries(self) -> DataFrame:
        """Return the indexed entries, joined with their document's columns."""
        return self.postings.rows.select(*TERM_KEY, inline("entries")).join(
            self.documents.rows, DOCUMENT_KEY
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` documents with a positive score for each query.

        Each row has the query ``id``, the ``rank``, the ``score`` and the document's columns. Scores that are equal
        to nine decimal places tie, and the smaller ``number`` wins.
        """
        queries = checkpoint(queries.select(_QUESTION_COLUMNS))
        root_queries = queries.withColumns(
            {"node": lit(0).cast("bigint"), "floor": lit(0.0)}
        )
        if not self.height:
            return self._with_documents(self._best(self._scan(root_queries, k), k))

        initial_probes = checkpoint(
            root_queries.unionByName(self._descend(root_queries, greedy=True))
        )
        initial_hits = self._best(self._scan(initial_probes, k), k)
        thresholds = initial_hits.where(col("rank") == k).selectExpr(
            "id", "score as floor", "number as floor_number"
        )
        candidate_probes = self._descend(
            root_queries.drop("floor")
            .join(thresholds, "id", "left")
            .fillna({"floor": 0.0})
        )
        remaining_probes = checkpoint(
            candidate_probes.join(
                initial_probes.select("id", "node"), ["id", "node"], "left_anti"
            )
        )
        return self._with_documents(
            self._best(
                initial_hits.drop("rank").unionByName(self._scan(remaining_probes, k)),
                k,
            )
        )

    def _descend(self, root_queries: DataFrame, greedy: bool = False) -> DataFrame:
        """Traverse the tree and return, as ``node``, every block that could beat a query's ``floor`` threshold.

        With ``greedy``, follow only the child with the highest upper bound, giving at most one block per query.
        """
        queries = checkpoint(root_queries.drop("node"))
        frontier = root_queries.select("id", "node")
        weighted_terms = inline(arrays_zip("terms", "weights")).alias("term", "weight")
        bound = col("bound")
        threshold = round_for_ranking("floor")
        for level in reversed(range(self.height)):
            query_terms = frontier.join(queries, "id").select(
                "id", "collection_id", "node", weighted_terms
            )
            with_maxima = self.maxima.attach_to(
                checkpoint(query_terms.withColumn("level", lit(level))), "id"
            )
            children = with_maxima.select("id", "weight", inline("children")).groupBy(
                "id", col("child").alias("node")
            )
            bounds = children.agg(
                round_for_ranking(
                    F.sum(col("weight") * col("peak")) + _SUM_TOLERANCE
                ).alias("bound")
            )
            if greedy:
                selected_nodes = first_per_group(bounds, ["id"], [bound.desc(), "node"])
            else:
                starts_after_kth = col("node") * (
                    self.block_size * _FAN_OUT**level
                ) > col("floor_number")
                can_win_tiebreak = (bound == threshold) & ~coalesce(
                    starts_after_kth, lit(False)
                )
                selected_nodes = bounds.join(queries, "id").where(
                    (bound > threshold) | can_win_tiebreak
                )
            frontier = selected_nodes.select("id", "node")
        return frontier.join(queries, "id")

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` documents in block ``node`` that score at least its ``floor``.

        Queries on a hot block are salted into batches, and each batch receives only the posting lists of its own terms.
        """
        spark = probes.sparkSession
        block_key = _TASK_KEY[:2]
        probes = probes.select(*_QUESTION_COLUMNS, "floor", col("node").alias("block"))
        batch_counts = probes.groupBy(block_key).agg(
            ceil(count("*") / get_setting(spark, "tileRows")).alias("batches")
        )
        salt = pmod(xxhash64("id"), coalesce("batches", lit(1)))
        salted = probes.join(
            broadcast_if_small(batch_counts.where("batches > 1")), block_key, "left"
        ).withColumn("batch", salt)
        batch_terms = checkpoint(
            salted.select(*_TASK_KEY, explode("terms").alias("term")).distinct()
        )
        postings = self.postings.attach_to(batch_terms, "batch").select(
            *_TASK_KEY, "term", "entries.number", "entries.weight"
        )

        # Re-alias the columns to disambiguate the two sides. Repartition explicitly, as the tasks are small but CPU-bound.
        sides = (
            side.toDF(*side.columns).repartition(
                get_shuffle_partitions(spark), *_TASK_KEY
            )
            for side in (postings, salted)
        )
        grouped_postings, grouped_queries = (side.groupBy(_TASK_KEY) for side in sides)

        def score_block(posting_lists: pa.Table, queries: pa.Table) -> pa.Table:
            return (
                _top_k_in_block(posting_lists, queries, k)
                if posting_lists.num_rows
                else pa.table({})
            )

        return grouped_postings.cogroup(grouped_queries).applyInArrow(
            score_block, f"id {dict(probes.dtypes)['id']}, {_HIT_SCHEMA}"
        )

    @staticmethod
    def _best(hits: DataFrame, k: int) -> DataFrame:
        return checkpoint(top_per_group(hits, ["id"], ["cost", "number"], k))

    def _with_documents(self, top_hits: DataFrame) -> DataFrame:
        return self.documents.attach_to(top_hits, "id").drop("cost", *DOCUMENT_KEY)


def _build_posting_lists(
    entries: DataFrame, n_entries: int, block_size: int, unit_length: bool
) -> DataFrame:
    """Build the posting list (``entries``) and maximum weight (``peak``) for each term and ``block``.

    Uses a single shuffle into small buckets. A bucket holds complete posting lists, and complete blocks if
    ``unit_length`` requires their documents to be normalised.
    """
    payload_cols = [name for name in entries.columns if name not in TERM_KEY]
    with_block = entries.withColumn("block", expr(f"number div {block_size}"))
    template = with_block.select(
        *TERM_KEY,
        "block",
        col("weight").alias("peak"),
        array(struct(*payload_cols)).alias("entries"),
    )
    schema = template.schema.toNullable()
    n_buckets = max(math.ceil(n_entries / _ENTRIES_PER_BATCH), 1)
    bucket = pmod(
        F.hash(*(["collection_id"] if unit_length else TERM_KEY)) + col("block"),
        lit(n_buckets),
    )

    def build_bucket_postings(rows: pa.Table) -> pa.Table:
        (collection, term), doc_number = (
            _dense_ranks(rows[name]) for name in TERM_KEY
        ), rows["number"].to_numpy()
        order = np.lexsort((doc_number, term, collection))
        rows, collection, term, doc_number = (
            rows.take(order),
            collection[order],
            term[order],
            doc_number[order],
        )
        fields = {name: rows[name].combine_chunks() for name in payload_cols}
        weight = rows["weight"].to_numpy()
        if unit_length:
            doc_idx = _dense_ranks(
                pa.chunked_array([collection * (doc_number.max() + 1) + doc_number])
            )
            fields["weight"] = weight = (
                weight / np.sqrt(np.bincount(doc_idx, weight * weight))[doc_idx]
            )
        starts = np.flatnonzero(
            np.diff([collection, term, doc_number // block_size], prepend=-1).any(
                axis=0
            )
        )
        posting_lists = pa.ListArray.from_arrays(
            np.r_[starts, len(rows)],
            pa.StructArray.from_arrays(fields.values(), payload_cols),
        )
        keys = rows.select([*TERM_KEY, "block"]).take(starts)
        max_weights = np.maximum.reduceat(weight, starts)
        return pa.table([*keys.columns, max_weights, posting_lists], schema.names).cast(
            to_arrow_schema(schema)
        )

    bucketed = repartition_by_group(
        with_block.withColumn("_share", bucket), ["_share"], n_entries
    )
    return bucketed.groupBy("_share").applyInArrow(build_bucket_postings, schema)


def _dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    encoded = values.combine_chunks().dictionary_encode("encode")
    return np.argsort(pc.sort_indices(encoded.dictionary).to_numpy())[
        encoded.indices.to_numpy()
    ]


def _build_block_max_tree(postings: DataFrame, height: int) -> DataFrame:
    """Collect each ``child``'s maximum weight (``peak``) per term, ``level`` and ``node``. Level 0's children are blocks."""
    ancestors = array(
        *(expr(f"block div {_FAN_OUT**level}") for level in range(height))
    )
    block_maxima = postings.select(
        *TERM_KEY, "peak", posexplode(ancestors).alias("level", "child")
    )
    children = block_maxima.groupBy(*TERM_KEY, "level", "child").agg(
        F.max("peak").alias("peak")
    )
    nodes = children.groupBy(*TERM_KEY, "level", expr(f"child div {_FAN_OUT} as node"))
    return nodes.agg(collect_list(struct("child", "peak")).alias("children"))


def _score_matrices(
    posting_lists: pa.Table, doc_idx: np.ndarray, queries: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of queries with its score matrix against all documents in the posting lists.

    Long posting lists shared by many queries, such as those of stop words, are scored in one matrix multiplication.
    """
    terms = queries["terms"].combine_chunks()
    doc_weights = pc.list_flatten(posting_lists["weight"]).to_numpy()
    query_idx = pc.list_parent_indices(terms).to_numpy()
    query_weights = pc.list_flatten(queries["weights"]).to_numpy()
    # Terms with no postings in this block map to an empty sentinel list at the end.
    sizes = np.append(pc.list_value_length(posting_lists["number"]), 0)
    term_to_list = (
        pc.index_in(terms.flatten(), posting_lists["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    offsets = sizes.cumsum() - sizes
    n_docs = int(doc_idx.max()) + 1
    dense_lists = _select_dense_lists(
        sizes * np.bincount(term_to_list % len(sizes), minlength=len(sizes)),
        queries.num_rows,
        n_docs,
    )
    doc_matrix = np.zeros((len(dense_lists), n_docs))
    list_to_row = np.full(len(sizes), -1)
    for row, list_idx in enumerate(dense_lists):
        span = slice(offsets[list_idx], offsets[list_idx] + sizes[list_idx])
        doc_matrix[row], list_to_row[list_idx] = (
            np.bincount(doc_idx[span], doc_weights[span], n_docs),
            row,
        )
    term_to_row = list_to_row[term_to_list]
    starts = offsets[term_to_list]
    lengths = np.where(term_to_row < 0, sizes[term_to_list], 0)

    entries_per_query = (
        n_docs
        + len(dense_lists)
        + _WORKING_COPIES * np.bincount(query_idx, lengths, queries.num_rows)
    )
    for chunk in query_chunks(queries.num_rows, entries_per_query):
        term_idx = np.arange(*np.searchsorted(query_idx, [chunk.start, chunk.stop]))
        query_matrix = np.zeros((chunk.stop - chunk.start, len(dense_lists)))
        dense_terms = term_idx[term_to_row[term_idx] >= 0]
        np.add.at(
            query_matrix,
            (query_idx[dense_terms] - chunk.start, term_to_row[dense_terms]),
            query_weights[dense_terms],
        )
        scores = query_matrix @ doc_matrix
        sparse_terms = np.repeat(term_idx, lengths[term_idx])
        list_pos = np.arange(len(sparse_terms)) - np.repeat(
            lengths[term_idx].cumsum() - lengths[term_idx], lengths[term_idx]
        )
        posting_idx = starts[sparse_terms] + list_pos
        flat_idx = (query_idx[sparse_terms] - chunk.start) * n_docs + doc_idx[
            posting_idx
        ]
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            query_weights[sparse_terms] * doc_weights[posting_idx],
        )
        yield chunk, scores


def _select_dense_lists(
    entries_read: np.ndarray, n_queries: int, n_docs: int
) -> np.ndarray:
    """Select the posting lists that are cheaper to score as dense matrix rows, up to the matrix size limit."""
    most_read = np.argsort(-entries_read, kind="stable")[: _MAX_DENSE_WEIGHTS // n_docs]
    return most_read[
        entries_read[most_read] * _PRODUCT_STEPS_PER_ENTRY > n_queries * n_docs
    ]


def _factorize_numbers(doc_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct document numbers and the inverse indices. The range is small, so no sort is needed."""
    min_number = doc_numbers.min()
    offsets = doc_numbers - min_number
    is_present = np.bincount(offsets) > 0
    return (
        np.flatnonzero(is_present) + min_number,
        (is_present.cumsum(dtype=np.int32) - 1)[offsets],
    )


def _top_k_in_block(posting_lists: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    doc_numbers, posting_doc_idx = _factorize_numbers(
        pc.list_flatten(posting_lists["number"]).to_numpy()
    )
    min_scores = queries["floor"].to_numpy()

    hits = []
    for chunk, scores in _score_matrices(posting_lists, posting_doc_idx, queries):
        costs = -scores
        max_costs = (
            np.minimum(kth_cost_bound(costs, k), -min_scores[chunk]) + _TIE_TOLERANCE
        )
        query_idx, doc_idx = entries_within(
            costs, np.minimum(max_costs, -np.finfo(float).tiny)
        )
        score = scores[query_idx, doc_idx]
        cost = -np.round(score, TIE_DECIMALS)
        top_idx = top_k_per_query(query_idx, cost, doc_idx, k)
        hits.append(
            (
                query_idx[top_idx] + chunk.start,
                doc_numbers[doc_idx[top_idx]],
                score[top_idx],
                cost[top_idx],
            )
        )

    query_idx, doc_number, score, cost = map(np.concatenate, zip(*hits))
    query_cols = {
        name: queries[name].take(query_idx) for name in ("id", "collection_id")
    }
    return pa.table(query_cols | {"number": doc_number, "score": score, "cost": cost})
