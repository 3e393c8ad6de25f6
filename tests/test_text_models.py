"""Test calibration and the phrase model against reference solvers on synthetic data."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
import regex

from tallyloom.frames import small_table
from tallyloom.models.calibration import IsotonicCalibration, fit_isotonic
from tests.comparison import collect_sorted_tuples


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def reference_isotonic_regression(scores, outcomes, query_scores):
    """Group tied scores, run the pool adjacent violators algorithm (PAVA) and interpolate at `query_scores`."""
    groups = (
        pd.Series(np.asarray(outcomes, float))
        .groupby(np.asarray(scores))
        .agg(["sum", "size"])
    )
    pools = [np.array([*group, 1]) for group in groups.to_numpy()]
    while violations := [
        i for i, (a, b) in enumerate(pairwise(pools)) if a[0] / a[1] > b[0] / b[1]
    ]:
        pools[violations[0]] += pools.pop(violations[0] + 1)
    return np.interp(
        query_scores,
        groups.index,
        [positives / n for positives, n, width in pools for _ in range(int(width))],
    )


def test_distributed_isotonic_fit_matches_reference(cramped):
    rng = np.random.default_rng(0)
    scores = np.r_[rng.random(600).round(3), [0.5] * 300]
    outcomes = rng.random(900) < np.where(scores > 0.8, 0.3, scores)
    invalid_rows = [(None, True), (np.nan, True), (np.inf, False), (0.2, None)]
    df = small_table(
        cramped,
        [*zip(scores.tolist(), outcomes.tolist()), *invalid_rows],
        "score double, hit boolean",
    )
    calibration = IsotonicCalibration.from_table(
        fit_isotonic(df, "score", "hit").as_table(cramped)
    )

    query_scores = np.linspace(-0.1, 1.1, 500)
    query_df = small_table(cramped, zip([None, *query_scores.tolist()]), "score double")
    null_result, *actual = (
        value
        for _, value in collect_sorted_tuples(
            query_df.withColumn("value", calibration.of("score"))
        )
    )
    np.testing.assert_allclose(
        actual,
        reference_isotonic_regression(scores, outcomes, query_scores),
        atol=1e-12,
    )
    assert null_result is None and sum(step.n for step in calibration.steps) == 900
