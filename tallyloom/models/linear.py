"""Ordinary least squares regression with an intercept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_slope, when

from tallyloom.frames import require_columns
from tallyloom.functions.arrays import to_double_array
from tallyloom.functions.numeric import all_finite, linear_combination
from tallyloom.models.moments import Moments, moments


def simple_regression(
    df: DataFrame, x: str, y: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` over each group's finite pairs, returning ``n``, ``slope`` and ``intercept``.

    The slope and intercept are null for groups where ``x`` is constant.
    """
    require_columns(df, [x, y, *group_by])
    has_variance = F.min(x) < F.max(x)
    return (
        df.where(all_finite([x, y]))
        .groupBy(*group_by)
        .agg(
            count("*").alias("n"),
            when(has_variance, regr_slope(y, x)).alias("slope"),
            when(has_variance, regr_intercept(y, x)).alias("intercept"),
        )
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and coefficients keyed by feature name."""

    coefficients: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        return linear_combination(self.coefficients, self.intercept)


def fit_least_squares(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]], target: str
) -> dict[str, LinearModel]:
    """Fit one model per named feature set in a single pass; return an empty dict if there are no valid rows.

    Valid rows are finite in the target and every feature used. Collinear features get the minimum-norm solution.
    """
    names = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    require_columns(df, [*names, target])
    summary = moments(
        df.where(all_finite([*names, target])), to_double_array([*names, target])
    )
    if summary is None:
        return {}
    return {
        model_name: _solve_normal_equations(
            summary, features, [names.index(name) for name in features]
        )
        for model_name, features in feature_sets.items()
    }


def _solve_normal_equations(
    summary: Moments, features: Sequence[str], indices: list[int]
) -> LinearModel:
    """Solve the normal equations on standardised features; the target is the summary's last column."""
    scale = summary.scale[indices]
    gram_matrix = summary.scatter[np.ix_(indices, indices)] / np.outer(scale, scale)
    coefficients = (
        np.linalg.lstsq(gram_matrix, summary.scatter[indices, -1] / scale, rcond=1e-12)[
            0
        ]
        / scale
    )
    intercept = summary.mean[-1] - coefficients @ summary.mean[indices]
    return LinearModel(dict(zip(features, coefficients.tolist())), float(intercept))
