"""Standard scaling (z-scores) and principal component analysis.

Spark's scaler uses the sample standard deviation, its PCA does not centre the scores, and each needs
its own passes over the data. Here both are derived from one set of :class:`Moments`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.frames import quoted
from tallyloom.functions.arrays import from_matrix, to_matrix
from tallyloom.models.moments import Moments


@dataclass(frozen=True)
class Projection:
    """Subtract ``centre``, divide by ``scale`` and optionally project onto the rows of ``axes``."""

    centre: np.ndarray
    scale: np.ndarray
    axes: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The number of output dimensions."""
        return len(self.centre if self.axes is None else self.axes)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Project the rows of a matrix."""
        scaled = (vectors - self.centre) / self.scale
        return scaled if self.axes is None else scaled @ self.axes.T

    def of_column(self, name: str, tolerance: float = 0.0) -> Column:
        """Project an array column with no missing values, zeroing magnitudes below ``tolerance``."""

        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                _zero_small_values(self.apply(to_matrix(vectors)), tolerance)
            )

        return arrow_udf(project, "array<double>")(name)

    def pull_back(self, weights: np.ndarray) -> np.ndarray:
        """Convert linear model weights (intercept last) from the projected space to the raw feature space."""
        coefficients = (
            weights[:-1] if self.axes is None else weights[:-1] @ self.axes
        ) / self.scale
        return np.append(coefficients, weights[-1] - coefficients @ self.centre)


def _zero_small_values(values: np.ndarray, tolerance: float) -> np.ndarray:
    return np.where(np.abs(values) < tolerance, 0.0, values)


def fit_standard_scaler(summary: Moments) -> Projection:
    """Fit a scaler to zero mean and unit population standard deviation; constant features are only centred."""
    return Projection(summary.mean, summary.scale)


@dataclass(frozen=True)
class PrincipalComponents:
    """All components by descending variance, each signed so that its largest-magnitude loading is positive."""

    projection: Projection
    variances: np.ndarray

    @classmethod
    def of(cls, summary: Moments, scaled: bool) -> PrincipalComponents:
        """Eigendecompose the covariance matrix of the raw features or, if ``scaled``, of their z-scores."""
        scale = summary.scale if scaled else np.ones_like(summary.mean)
        variances, eigenvectors = np.linalg.eigh(
            summary.scatter / summary.n / np.outer(scale, scale)
        )
        axes = eigenvectors.T[::-1]
        largest_loadings = axes[
            np.arange(len(axes)), np.abs(axes).round(12).argmax(axis=1)
        ]
        projection = Projection(
            summary.mean, scale, axes * np.sign(largest_loadings)[:, None]
        )
        return cls(projection, np.maximum(variances[::-1], 0.0))

    @property
    def ratios(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        ratios = self.variances / (self.variances.sum() or 1.0)
        return np.where(ratios < 1e-12, 0.0, ratios)

    @property
    def cumulative(self) -> np.ndarray:
        """The cumulative explained variance ratios."""
        running_total = np.cumsum(self.ratios)
        return running_total / (running_total[-1] or 1.0)

    def fewest(self, variance_ratio: float) -> int:
        """Return the minimum number of components needed to explain ``variance_ratio`` of the variance."""
        return int(np.argmax(self.cumulative >= variance_ratio - 1e-12)) + 1

    def first(self, n_components: int) -> Projection:
        """Return the projection onto the first ``n_components`` components."""
        return replace(self.projection, axes=self.projection.axes[:n_components])


def fit_preprocessing(
    summary: Moments, variance_ratio: float | None = None
) -> Projection:
    """Fit a standard scaler and, given a ``variance_ratio``, PCA with the fewest components that reach it."""
    if variance_ratio is None:
        return fit_standard_scaler(summary)
    components = PrincipalComponents.of(summary, scaled=True)
    return components.first(components.fewest(variance_ratio))


def reconstruct(
    df: DataFrame,
    key: str,
    components: PrincipalComponents,
    component_counts: Sequence[int],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Reconstruct every row's ``features`` from the top components, once for each of ``component_counts``.

    Returns ``key``, ``n_components``, the ``rebuilt`` vector and its ``rmse`` against the original.
    """
    projections = {
        n_components: components.first(n_components)
        for n_components in component_counts
    }

    def reconstruct_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            for n_components, projection in projections.items():
                reconstructed = (
                    projection.apply(vectors) @ projection.axes * projection.scale
                    + projection.centre
                )
                rmse = np.sqrt(np.square(reconstructed - vectors).mean(axis=1))
                yield pa.record_batch(
                    {
                        key: batch[key],
                        "n_components": np.full(
                            len(vectors), n_components, dtype=np.int32
                        ),
                        "rebuilt": from_matrix(
                            _zero_small_values(reconstructed, tolerance)
                        ),
                        "rmse": _zero_small_values(rmse, tolerance),
                    }
                )

    key_field = f"{quoted(key)} {dict(df.dtypes)[key]}"
    schema = f"{key_field}, n_components int, rebuilt array<double>, rmse double"
    return df.select(key, "features").mapInArrow(reconstruct_batches, schema)
