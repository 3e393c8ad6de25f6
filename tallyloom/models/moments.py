"""Means and co-moments of a vector column: sufficient statistics for scaling, PCA and least squares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyloom.frames import ColumnLike, column
from tallyloom.functions.arrays import to_matrix
from tallyloom.operators.partials import reduce_batches


@dataclass(frozen=True)
class Moments:
    """Mergeable statistics of ``n`` vectors; ``scatter`` sums the outer products of the centred vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows."""
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        mean = np.clip(vectors.mean(axis=0), low, high)
        centred = vectors - mean
        return cls(len(vectors), mean, centred.T @ centred, low, high)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return self.low < self.high

    @property
    def scale(self) -> np.ndarray:
        """Each feature's population standard deviation, or 1 for a constant feature."""
        return np.where(self.varies, np.sqrt(np.diag(self.scatter) / self.n), 1.0)


def moments_by(
    df: DataFrame, group_col: ColumnLike, vector_col: ColumnLike = "features"
) -> dict[int, Moments]:
    """Compute moments in one pass, grouped by a low-cardinality integer column such as the fold."""

    # Partial aggregates are plain dicts so that any worker can deserialise them.
    def aggregate_batch(batch: pa.RecordBatch) -> dict[int, dict]:
        groups = batch.column(0).to_numpy()
        vectors = to_matrix(batch.column(1))
        return {
            int(group): vars(Moments.of(vectors[groups == group]))
            for group in np.unique(groups)
        }

    def merge_partials(
        left: dict[int, dict], right: dict[int, dict]
    ) -> dict[int, dict]:
        common_keys = left.keys() & right.keys()
        return (
            left
            | right
            | {
                key: vars(Moments(**left[key]) + Moments(**right[key]))
                for key in common_keys
            }
        )

    vectors_df = df.select(
        column(group_col).alias("group"), column(vector_col).alias("vector")
    )
    merged = reduce_batches(vectors_df, aggregate_batch, merge_partials) or {}
    return {group: Moments(**fields) for group, fields in sorted(merged.items())}


def moments(df: DataFrame, vector_col: ColumnLike = "features") -> Moments | None:
    """Return the moments of all rows, or ``None`` if ``df`` is empty."""
    return moments_by(df, lit(0), vector_col).get(0)
