"""Test descriptive statistics, t-tests, correlations, charts and metrics against NumPy and hand-calculated values."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.frames import small_table
from tallyloom.operators.charts import histogram, xy_series
from tallyloom.operators.profile import (
    class_balance,
    count_distinct,
    describe,
    distinct_values,
    table_profile,
)
from tallyloom.operators.roc import (
    best_f1_threshold,
    roc_auc,
    roc_curve,
    counts_by_threshold,
)
from tallyloom.operators.significance import (
    ttest_independent,
    ttest_one_sample,
    ttest_paired,
)
from tests import brute_force
from tests.comparison import collect_sorted_tuples

VALUES = st.one_of(
    st.sampled_from([None, math.nan, math.inf, 0.1, 0.1]),
    st.integers(-30, 30).map(lambda n: n / 4),
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(VALUES, min_size=1, max_size=40), min_size=6, max_size=6))
def test_describe_matches_pandas(cramped, groups):
    data = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    summary = describe(
        small_table(cramped, data, "name int, x double"), "x", ["name"]
    ).toPandas()
    assert len(summary) == len(groups)
    for row in summary.itertuples():
        series = (
            pd.Series(groups[row.name], dtype=float)
            .replace(math.inf, math.nan)
            .dropna()
        )
        actual = [
            row.n,
            row.mean,
            row.std,
            row.min,
            row.q1,
            row.median,
            row.q3,
            row.max,
            row.std_pop,
            row.mode,
        ]
        expected = [*series.describe(), series.std(ddof=0), series.mode().min()]
        assert actual == pytest.approx(expected, nan_ok=True)


def test_profiling_functions_on_small_table(table):
    df = table([("b", 1), ("a", 1), ("b", 0), (None, None)], "name string, label int")
    assert collect_sorted_tuples(table_profile(df)) == [
        (1, "name", "string", 4, 2),
        (2, "label", "int", 4, 2),
    ]
    assert collect_sorted_tuples(count_distinct(df, ["name", "label"])) == [(2, 2)]
    assert distinct_values(df, "name").collect() == [("a",), ("b",)]
    assert collect_sorted_tuples(class_balance(df, "label")) == [
        (0, 1, 1 / 3),
        (1, 2, 2 / 3),
    ]


@pytest.mark.parametrize("values", [[n / 10 for n in range(31)] * 2, [2.5, 2.5]])
def test_histogram_matches_numpy(table, values):
    counts, edges = np.histogram(values, 15)
    result_df = histogram(
        table([(value,) for value in [*values, None, math.nan]], "x double"), "x", 15
    )
    assert collect_sorted_tuples(result_df, "bin_start", "n") == list(
        zip(edges, counts)
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"y": "y", "kind": "scatter"}, "needs an x column"),
        ({"y": "y", "x": "y", "kind": "scatter"}, "needs an x column"),
        ({"y": "y", "kind": "pie"}, "Unknown chart kind"),
        ({"y": "z"}, "Unknown columns"),
    ],
)
def test_xy_series_rejects_invalid_arguments(table, arguments, message):
    with pytest.raises(ValueError, match=message):
        xy_series(table([], "id int, y double"), "id", **arguments)


def test_t_tests_match_hand_calculated_values(table):
    samples_df = table(
        [("a", 1.0, 2.0), ("a", 3.0, 7.0), ("b", 5.0, 9.0), ("b", 7.0, None)],
        "g string, x double, y double",
    )
    pooled = ttest_independent(samples_df, "x", "g", "a", "b").first()
    two_sided_p = 1 - math.sqrt(0.8)
    assert (pooled.t, pooled.df, pooled.p) == pytest.approx(
        (-math.sqrt(8), 2, two_sided_p)
    )
    assert (pooled.p_less, pooled.p_greater) == pytest.approx(
        (two_sided_p / 2, 1 - two_sided_p / 2)
    )
    paired = ttest_paired(samples_df, "x", "y").first()
    assert (paired.n, paired.mean, paired.t, paired.p) == pytest.approx(
        (3, -3, -3, 1 - 3 / math.sqrt(11))
    )
    assert ttest_one_sample(samples_df, "x", 4).select(
        "t", "p", "significant"
    ).first() == (0, 1, False)
    assert ttest_independent(samples_df, "x", "g", "a", "absent").select(
        "t", "p"
    ).first() == (None, None)


def test_ungrouped_roc_metrics_match_brute_force(either_session):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 150)
    scores = (rng.random(150) * 0.7 + labels * 0.3).round(2)
    df = small_table(
        either_session, zip(labels.tolist(), scores.tolist()), "label int, score double"
    )
    assert roc_auc(df, "label", "score").first().auc == pytest.approx(
        brute_force.auc(labels, scores)
    )

    curve = collect_sorted_tuples(
        roc_curve(counts_by_threshold(df, "label", "score"), drop_intermediate=False),
        "point_no",
        "tpr",
    )
    assert curve == list(
        enumerate(
            (scores[labels == 1] >= threshold).mean()
            for threshold in [2, *np.unique(scores)[::-1]]
        )
    )

    f1 = [
        2 * labels[scores >= i / 999].sum() / ((scores >= i / 999).sum() + labels.sum())
        for i in range(1000)
    ]
    assert collect_sorted_tuples(
        best_f1_threshold(df, "label", "score"), "threshold", "f1"
    ) == [(np.argmax(f1) / 999, max(f1))]
