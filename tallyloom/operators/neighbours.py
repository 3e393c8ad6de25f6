"""Exact and approximate nearest-neighbour joins that avoid a cross join.

Each query first searches its own cell of a metric tree to get a search radius, then searches only the
cells that cannot be pruned at that radius. Pruned cells cannot contain a nearer neighbour, so the result is exact
(Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).
Approximate search shrinks the radius to meet a target recall, calibrated on exact results for a sample of queries.
Cell pruning is weak for vectors with a few dominant axes, so large exact joins on them prune by those axes instead.

Vector tables have the columns ``id`` (bigint) and ``vector`` (finite numbers), and optionally:

* ``space`` (bigint): only vectors in the same space are compared;
* ``fold`` (int): vectors in the same non-null fold are not compared, for cross-validation;
* ``code``: a compact encoding of a candidate's vector, which a saved index stores instead of the vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    when,
    xxhash64,
)

from tallyloom.functions.arrays import from_matrix, pack_rows, to_matrix, unpack_rows
from tallyloom.operators.cells import CellPartitioner, fit_cells
from tallyloom.operators.metric_tree import FAN_OUT
from tallyloom.operators.peak_search import PeakedSpace
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.tile_distances import (
    HIT_SCHEMA,
    TIE_TOLERANCES,
    SearchCounters,
    Metric,
    nearest_in_tile,
)
from tallyloom.operators.tiles import cogroup_in_tiles
from tallyloom.sources.index_tables import IndexTable
from tallyloom.storage import checkpoint

_CALIBRATION_QUERIES = 1_000
_ALL_CELLS = -1
_QUERY_KEY = ["space", "id"]
_CELL_GROUP_KEY = ["space", "bundle"]
_ELEMENT_DTYPES = {"array<int>": np.int32, "array<float>": np.float32}

_Unpack = Callable[[pa.ChunkedArray], pa.Array]


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-nearest-neighbour index of candidate vectors partitioned into cells.

    Searches update the optional ``effort`` counters. ``decode`` converts stored codes back to vectors.
    """

    vectors: DataFrame | IndexTable
    cells: CellPartitioner
    k: int
    metric: Metric
    recall: float
    effort: SearchCounters | None = None
    decode: _Unpack | None = None

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        k: int,
        metric: Metric = "euclidean",
        recall: float = 1.0,
    ) -> NeighbourIndex:
        """Index the candidates. The cosine metric requires non-zero vectors.

        With ``recall`` below 1, searches find about that fraction of the true neighbours and use the same
        routing regardless of the number of candidates.
        """
        return cls._of(
            _store_eligible_candidates(candidates, k, metric), k, metric, recall
        )

    @classmethod
    def _of(
        cls, vectors: DataFrame, k: int, metric: Metric, recall: float = 1.0
    ) -> NeighbourIndex:
        partitioner, assigned_df = fit_cells(
            vectors, by_direction=metric == "cosine", at_any_size=recall < 1
        )
        return cls(_with_cell_group(assigned_df), partitioner, k, metric, recall)

    def write(self, folder: str) -> dict:
        """Write the tree and the vectors, keyed by cell group, to ``folder``. Return the arguments for :meth:`read`."""
        num_vectors = self.vectors.count()
        nodes_df = self.cells.as_table(self.vectors.sparkSession)
        has_codes = "code" in self.vectors.columns
        vectors_df = (
            self.vectors.drop("vector").withColumnRenamed("code", "vector")
            if has_codes
            else self.vectors
        )
        return {
            "vectors": IndexTable.write(
                vectors_df, folder, "vectors", _CELL_GROUP_KEY, num_vectors
            ),
            "tree": IndexTable.write(nodes_df, folder, "tree", ["space"], 0),
            "k": self.k,
            "metric": self.metric,
            "cells_in_a_row": self.cells.in_a_row,
        }

    @classmethod
    def read(
        cls,
        vectors: IndexTable,
        tree: IndexTable,
        k: int,
        metric: Metric,
        cells_in_a_row: bool = False,
        **options,
    ) -> NeighbourIndex:
        """Load a saved index. A search reads only the cell groups that its queries probe."""
        return cls(
            vectors,
            CellPartitioner.from_table(tree.rows, metric == "cosine", cells_in_a_row),
            k,
            metric,
            1.0,
            **options,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find each query's nearest candidates, breaking ties by the smaller ``neighbour_id``.

        Returns ``space``, ``id``, ``rank``, ``neighbour_id`` and ``distance`` or, under the cosine
        metric, ``score``. At any recall every query gets ``k`` results, and their distances are exact.
        """
        assigned_df = checkpoint(
            _normalize_schema(queries).withColumn("cell", self.cells.home())
        )
        unbounded_df = assigned_df.withColumns(
            {"limit": lit(math.inf), "mask": lit(_ALL_CELLS)}
        )
        neighbours_df = self._best(self._scan(_with_cell_group(unbounded_df), "cell"))
        if self.cells.divided_spaces:
            neighbours_df = checkpoint(neighbours_df)
            bounded_df = self._with_limits(assigned_df, neighbours_df)
            radius_scale = (
                1.0
                if self.recall >= 1
                else self._reach_for(self.recall, bounded_df, neighbours_df)
            )
            neighbours_df = self._widened(neighbours_df, bounded_df, radius_scale)
        return _with_distance_or_similarity(neighbours_df, self.metric)

    def _scan(
        self, probes_df: DataFrame, group_col: str, unpack: _Unpack | None = None
    ) -> DataFrame:
        """Cogroup queries with candidates and find the nearest neighbours in each tile.

        Queries that probe many tiles pass packed vectors and an ``unpack`` function. Candidates are then packed too.
        """
        candidates, k, metric, counters, decode = (
            self.vectors,
            self.k,
            self.metric,
            self.effort,
            self.decode,
        )
        if isinstance(candidates, IndexTable):
            candidates = candidates.rows_for(probes_df)
        if unpack and not decode:
            candidates, decode = _pack_vectors(candidates)
        partitioned_spaces = set(self.cells.divided_spaces)

        def search_tile(candidate_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
            candidate_tile, query_tile = (
                (
                    tile.drop("vector").append_column("vector", decoder(tile["vector"]))
                    if decoder
                    else tile
                )
                for tile, decoder in ((candidate_tile, decode), (query_tile, unpack))
            )
            return nearest_in_tile(
                candidate_tile,
                query_tile,
                k,
                metric,
                counters,
                by_cell=candidate_tile["space"][0].as_py() in partitioned_spaces,
            )

        return cogroup_in_tiles(
            candidates, probes_df, ["space", group_col], search_tile, HIT_SCHEMA
        )

    def _best(self, hits_df: DataFrame) -> DataFrame:
        return top_per_group(hits_df, ["id", "space"], ["cost", "neighbour_id"], self.k)

    def _with_limits(
        self, assigned_df: DataFrame, neighbours_df: DataFrame
    ) -> DataFrame:
        """Return the queries in partitioned spaces, with their squared search radius as ``limit``."""
        limits_df = neighbours_df.where(col("rank") == self.k).select(
            *_QUERY_KEY, col("squared").alias("limit")
        )
        queries = assigned_df.where(col("space").isin(*self.cells.divided_spaces))
        limit = coalesce(col("limit") + TIE_TOLERANCES[self.metric], lit(math.inf))
        return queries.join(limits_df, _QUERY_KEY, "left").withColumn("limit", limit)

    def _widened(
        self, neighbours_df: DataFrame, bounded_df: DataFrame, radius_scale: float
    ) -> DataFrame:
        """Refine the results by probing other cells within ``radius_scale`` times each query's radius."""
        radius = when(col("limit") == math.inf, math.inf).otherwise(
            sqrt("limit") * radius_scale
        )
        routed_df, unpack = _pack_vectors(
            bounded_df.withColumn("visits", self.cells.within(radius))
        )
        extra_hits_df = self._scan(
            checkpoint(routed_df).select("*", inline("visits")).drop("visits"),
            "bundle",
            unpack,
        )
        return self._best(neighbours_df.drop("rank").unionByName(extra_hits_df))

    def _reach_for(
        self, recall: float, bounded_df: DataFrame, neighbours_df: DataFrame
    ) -> float:
        """Estimate the smallest fraction of the search radius that achieves ``recall`` on a sample of queries."""
        sample_df = checkpoint(
            bounded_df.sample(
                _CALIBRATION_QUERIES / max(bounded_df.count(), _CALIBRATION_QUERIES), 0
            )
        )
        exact_df = self._widened(
            neighbours_df.join(sample_df, _QUERY_KEY, "left_semi"), sample_df, 1.0
        )
        required_scale = self.cells.distance_to("neighbour_cell") / sqrt("limit")
        scales_df = exact_df.join(sample_df.where("limit > 0"), _QUERY_KEY).select(
            required_scale.alias("share")
        )
        return scales_df.agg(percentile_approx("share", recall)).first()[0] or 0.0


def knn_join(
    queries: DataFrame, candidates: DataFrame, k: int, metric: Metric = "euclidean"
) -> DataFrame:
    """Find the exact ``k`` nearest candidates for each query; see :meth:`NeighbourIndex.search`."""
    vectors = _store_eligible_candidates(candidates, k, metric)
    if metric != "cosine" and (peaked_space := PeakedSpace.of(vectors)):
        return _with_distance_or_similarity(
            peaked_space.nearest(_normalize_schema(queries), k, metric), metric
        )
    return NeighbourIndex._of(vectors, k, metric).search(queries)


def knn_self_join(vectors: DataFrame, k: int, recall: float = 1.0) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, excluding self-matches."""
    # Each row also matches itself, which must not count towards the recall.
    neighbours_df = NeighbourIndex.build(
        vectors, k + 1, recall=(recall * k + 1) / (k + 1)
    ).search(vectors)
    non_self_df = neighbours_df.where(
        col("id") != col("neighbour_id")
    ).withColumnRenamed("rank", "place")
    return top_per_group(non_self_df, ["id", "space"], ["place"], k).select(
        *neighbours_df.columns
    )


def _store_eligible_candidates(
    candidates: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Checkpoint the candidates that a search can return, in hash order."""
    if metric not in TIE_TOLERANCES:
        raise ValueError(
            f"Unknown metric {metric!r}; choose one of {list(TIE_TOLERANCES)}."
        )
    # Ties are broken by the smaller id, so only the first k duplicates of a vector can be returned.
    dedup_key = [xxhash64("space", "vector"), "space", "fold", "vector"]
    return checkpoint(
        top_per_group(_normalize_schema(candidates), dedup_key, ["id"], k).drop("rank")
    )


def _with_distance_or_similarity(neighbours_df: DataFrame, metric: Metric) -> DataFrame:
    metric_expr = (
        "1 - squared / 2 as score"
        if metric == "cosine"
        else "sqrt(squared) as distance"
    )
    return neighbours_df.selectExpr(*_QUERY_KEY, "rank", "neighbour_id", metric_expr)


def _pack_vectors(df: DataFrame) -> tuple[DataFrame, _Unpack]:
    """Encode ``vector`` as binary, which Spark copies much faster than an array. Return the DataFrame and a decoder."""
    dtype = _ELEMENT_DTYPES.get(dict(df.dtypes)["vector"], np.float64)

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return pack_rows(to_matrix(vectors).astype(dtype))

    return df.withColumn("vector", pack("vector")), lambda packed: from_matrix(
        unpack_rows(packed, dtype)
    )


def _with_cell_group(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.withColumn("bundle", expr(f"cell div {FAN_OUT}"))


def _normalize_schema(df: DataFrame) -> DataFrame:
    input_cols = df.columns
    return df.select(
        (col("space") if "space" in input_cols else lit(0))
        .cast("bigint")
        .alias("space"),
        (col("fold") if "fold" in input_cols else lit(None)).cast("int").alias("fold"),
        col("id").cast("bigint"),
        *(name for name in ("vector", "code") if name in input_cols),
    )
