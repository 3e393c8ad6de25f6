"""Isotonic calibration: map scores to observed positive rates.

Rows are aggregated by score and range-partitioned into slices, then each slice runs pool adjacent violators (PAVA)
in a task. Scores pooled within a slice stay pooled in the global fit, so slices are merged by a PAVA tree reduction.
The steps of any fit have distinct positive rates, so ``n`` rows produce at most about ``n ** (2 / 3)`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
)

from tallyloom.frames import ColumnLike, column, small_table
from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators.partials import FAN_IN
from tallyloom.operators.running import SLICE_KEY, split_into_slices
from tallyloom.storage import checkpoint

_STEPS_DDL = "low double, high double, n bigint, hits bigint"


class IsotonicStep(NamedTuple):
    """A score interval ``[low, high]`` with row count ``n`` and positive count ``hits``."""

    low: float
    high: float
    n: int
    hits: int


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing function: constant within ``steps``, linear between them and clamped outside their range."""

    steps: list[IsotonicStep]

    @classmethod
    def from_table(cls, steps: DataFrame) -> IsotonicCalibration:
        """Load a calibration from a DataFrame produced by :meth:`as_table`."""
        return cls(
            sorted(
                map(IsotonicStep._make, steps.select(*IsotonicStep._fields).collect())
            )
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per step."""
        return small_table(spark, self.steps, _STEPS_DDL)

    def of(self, score: ColumnLike) -> Column:
        """Return the calibrated probability, or null if the score is missing or the calibration has no steps."""
        if not self.steps:
            return lit(None).cast("double")
        knots = {
            boundary: step.hits / step.n
            for step in self.steps
            for boundary in (step.low, step.high)
        }
        boundaries, probabilities = np.array(list(knots.items())).T

        @arrow_udf("double")
        def interpolate(scores: pa.Array) -> pa.Array:
            raw_scores = scores.to_numpy(zero_copy_only=False)
            return pa.array(
                np.interp(raw_scores, boundaries, probabilities),
                mask=np.isnan(raw_scores),
            )

        return interpolate(column(score).cast("double"))


def fit_isotonic(df: DataFrame, score: str, outcome: str) -> IsotonicCalibration:
    """Fit a non-decreasing least-squares regression of a boolean ``outcome`` on finite ``score`` values."""
    valid_df = df.select(
        finite_or_null(score).alias("low"), column(outcome).cast("boolean").alias("hit")
    ).dropna()
    score_counts = valid_df.groupBy("low").agg(
        count("*").alias("n"), count_if("hit").alias("hits")
    )
    sliced = split_into_slices(checkpoint(score_counts), [], ["low"]).rows
    steps = sliced.select(
        "low", col("low").alias("high"), "n", "hits", col(f"{SLICE_KEY}.slice")
    )
    while True:
        steps = checkpoint(
            steps.groupBy("slice").applyInArrow(
                _pool_adjacent_violators, f"{_STEPS_DDL}, slice bigint"
            )
        )
        if not steps.agg(F.max("slice")).first()[0]:
            return IsotonicCalibration.from_table(steps)
        steps = steps.withColumn("slice", expr(f"slice div {FAN_IN}"))


def brier_score(confidence: ColumnLike, outcome: ColumnLike) -> Column:
    """Return an aggregate expression for the mean squared error between a confidence and its boolean outcome."""
    return avg((column(confidence) - column(outcome).cast("int")) ** 2)


def compute_reliability_curve(
    df: DataFrame, confidences: Sequence[str], outcome: str, bins: int = 10
) -> DataFrame:
    """Compute the row count, mean confidence and positive rate per confidence ``measure`` and equal-width ``bin``."""
    unpivoted = df.unpivot([outcome], list(confidences), "measure", "stated")
    return unpivoted.groupBy(
        "measure", least(floor(col("stated") * bins), lit(bins - 1)).alias("bin")
    ).agg(
        count("*").alias("n"),
        avg("stated").alias("stated"),
        avg(column(outcome).cast("int")).alias("observed"),
    )


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    sorted_steps, pooled = steps.sort_by("low"), []
    for low, high, n, hits in zip(
        *(sorted_steps[name].to_pylist() for name in IsotonicStep._fields)
    ):
        while pooled and pooled[-1].hits * n >= hits * pooled[-1].n:
            previous = pooled.pop()
            low = previous.low
            n = n + previous.n
            hits = hits + previous.hits
        pooled.append(IsotonicStep(low, high, n, hits))
    return pa.table(
        [*zip(*pooled), [steps["slice"][0].as_py()] * len(pooled)],
        [*IsotonicStep._fields, "slice"],
    )
