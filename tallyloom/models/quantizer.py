"""Product quantisation of L2-normalised vectors (Jégou, Douze and Schmid, 2011).

A unit vector is split into subvectors, each encoded as the index of the nearest of at most 256 centroids,
so a vector takes one byte per subvector. All subspaces share the same k-means passes, which Spark aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    shiftrightunsigned,
    xxhash64,
)

from tallyloom.frames import ColumnLike, column
from tallyloom.functions.arrays import from_matrix, pack_rows, unpack_rows
from tallyloom.operators.cells import to_point_matrix
from tallyloom.operators.partials import reduce_batches
from tallyloom.operators.tiles import query_chunks
from tallyloom.storage import checkpoint

CODEBOOK_SIZE = 256

_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser whose ``centres`` are centroids indexed by subspace, code and coordinate."""

    centres: np.ndarray

    def encode(self, vector_col: ColumnLike) -> Column:
        """Normalise a vector column and encode it as binary codes."""

        @arrow_udf("binary")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            return pack_rows(self._nearest(self._cut(vectors)))

        return encode_batch(column(vector_col))

    def rebuild(self, code_col: ColumnLike) -> Column:
        """Reconstruct unit vectors from a column of codes."""

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            return self.decode(codes)

        return decode_batch(column(code_col))

    def decode(self, codes: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Decode an Arrow array of codes into unit vectors, for use inside a Spark task."""
        vectors = self.centres[
            np.arange(len(self.centres)), unpack_rows(codes, np.uint8)
        ].reshape(len(codes), -1)
        vectors[~vectors.any(axis=1)] = 1
        return from_matrix(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    def _cut(self, vectors: pa.Array) -> np.ndarray:
        return to_point_matrix(vectors, by_direction=True).reshape(
            len(vectors), len(self.centres), -1
        )

    def _nearest(self, subvectors: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives identical vectors identical codes regardless of batch position.
        codes = np.empty(subvectors.shape[:2], np.uint8)
        axes = range(subvectors.shape[2])
        for chunk in query_chunks(len(subvectors), self.centres.size):
            squared_diffs = (
                np.square(subvectors[chunk, :, None, axis] - self.centres[:, :, axis])
                for axis in axes
            )
            codes[chunk] = sum(squared_diffs).argmin(axis=2)
        return codes

    def member_totals(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sum of the assigned subvectors, followed by their count, for each subspace and centroid."""
        subvectors, (n_subvectors, n_centroids, subvector_dim) = (
            self._cut(batch["vector"]),
            self.centres.shape,
        )
        totals = np.zeros((n_subvectors, n_centroids, subvector_dim + 1))
        np.add.at(
            totals,
            (np.arange(n_subvectors), self._nearest(subvectors)),
            np.insert(subvectors, subvector_dim, 1, axis=2),
        )
        return totals


def fit_quantizer(
    vectors: DataFrame, dimensions: int, n_subvectors: int, max_rows: int = 100_000
) -> ProductQuantizer:
    """Fit a quantiser on a hash-based sample of up to roughly ``max_rows`` distinct ``vector`` values.

    Every vector must be non-zero with ``dimensions`` finite values, and ``n_subvectors`` must divide ``dimensions``.
    """
    if dimensions % n_subvectors:
        raise ValueError(
            f"{dimensions} numbers cannot be cut into {n_subvectors} equal parts."
        )
    uniform_hash = shiftrightunsigned(xxhash64("vector"), 1) / 2.0**63
    n_distinct = vectors.agg(approx_count_distinct(uniform_hash)).first()[0]
    if not n_distinct:
        return ProductQuantizer(np.ones((n_subvectors, 1, dimensions // n_subvectors)))
    distinct_df = (
        vectors.where(uniform_hash * n_distinct < max_rows).select("vector").distinct()
    )
    sample_df = checkpoint(
        distinct_df.repartition(
            vectors.sparkSession.sparkContext.defaultParallelism, "vector"
        )
    )
    initial_centroids = to_point_matrix(
        sample_df.orderBy(uniform_hash).limit(CODEBOOK_SIZE).toArrow()["vector"],
        by_direction=True,
    )
    quantizer = ProductQuantizer(
        initial_centroids.reshape(len(initial_centroids), n_subvectors, -1).swapaxes(
            0, 1
        )
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums, counts = np.split(
            reduce_batches(sample_df, quantizer.member_totals, np.add), [-1], axis=2
        )
        quantizer = ProductQuantizer(
            np.where(counts > 0, sums / np.maximum(counts, 1), quantizer.centres)
        )
    return quantizer
