"""Student's t-tests. Each aggregates its input to counts, means and variances in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from tallyloom.frames import ColumnLike, column, require_columns
from tallyloom.functions.numeric import snap_to_zero, finite_or_null
from tallyloom.functions.student_t import two_sided_p

ALPHA = 0.05
MIN_P_VALUE = 1e-12


def _sample_stats(value: Column, suffix: str = "") -> list[Column]:
    """Return the count, mean and sum of squared deviations (exactly 0 for a constant sample)."""
    sum_of_squares = when(
        F.min(value) < F.max(value), var_pop(value) * count(value)
    ).otherwise(0.0)
    return [
        count(value).alias(f"n{suffix}"),
        avg(value).alias(f"mean{suffix}"),
        sum_of_squares.alias(f"_squares{suffix}"),
    ]


def _with_p_values(t_stats: DataFrame, alpha: float) -> DataFrame:
    """Add the two-sided ``p``, the one-sided ``p_less`` and ``p_greater``, and ``significant``."""
    tail_prob, t = col("p") / 2, col("t")
    return t_stats.withColumn("p", two_sided_p("t", "df")).withColumns(
        {
            "p": snap_to_zero("p", MIN_P_VALUE),
            "p_less": snap_to_zero(
                when(t < 0, tail_prob).otherwise(1 - tail_prob), MIN_P_VALUE
            ),
            "p_greater": snap_to_zero(
                when(t > 0, tail_prob).otherwise(1 - tail_prob), MIN_P_VALUE
            ),
            "significant": col("p") < alpha,
        }
    )


def ttest_one_sample(
    input_df: DataFrame,
    value_col: ColumnLike,
    expected_mean: float,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-sample t-test per group, returning ``n``, ``mean``, ``t``, ``df`` and p-values.

    The test is undefined for a single observation or a constant sample, so ``t`` and the p-values are null.
    """
    samples = input_df.select(*by, finite_or_null(value_col).alias("_value")).where(
        col("_value").isNotNull()
    )
    n = col("n")
    std_error = sqrt(try_divide(col("_squares"), (n - 1.0) * n))
    t_stats = (
        samples.groupBy(*by)
        .agg(*_sample_stats(col("_value")))
        .withColumns(
            {
                "t": snap_to_zero(try_divide(col("mean") - expected_mean, std_error)),
                "df": n - 1,
            }
        )
    )
    return _with_p_values(t_stats.drop("_squares"), alpha)


def ttest_paired(
    input_df: DataFrame,
    first_col: str,
    second_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a paired t-test of ``first_col - second_col`` against 0; ``mean`` is the mean difference."""
    require_columns(input_df, [first_col, second_col, *by])
    return ttest_one_sample(
        input_df, finite_or_null(first_col) - finite_or_null(second_col), 0.0, by, alpha
    )


def _pooled_tests(pair_stats: DataFrame, alpha: float) -> DataFrame:
    n_a, n_b = col("n_a"), col("n_b")
    degrees_of_freedom = n_a + n_b - 2
    pooled_variance = try_divide(
        col("_squares_a") + col("_squares_b"), degrees_of_freedom
    )
    std_error = sqrt(pooled_variance * try_divide(n_a + n_b, n_a.cast("double") * n_b))
    t = snap_to_zero(try_divide(col("mean_a") - col("mean_b"), std_error))
    t_stats = pair_stats.withColumns({"t": t, "df": degrees_of_freedom}).drop(
        "_squares_a", "_squares_b"
    )
    return _with_p_values(t_stats, alpha)


def ttest_independent(
    input_df: DataFrame,
    value_col: str,
    group: str,
    a: object,
    b: object,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a pooled-variance t-test on group ``a``'s mean minus group ``b``'s, returning one row.

    The alternative hypothesis is that ``a`` has the smaller mean for ``p_less`` and the larger for ``p_greater``.
    """
    require_columns(input_df, [value_col, group])
    group_col = column(group)
    pair_stats = input_df.where((group_col == a) | (group_col == b)).agg(
        *_sample_stats(when(group_col == a, finite_or_null(value_col)), "_a"),
        *_sample_stats(when(group_col == b, finite_or_null(value_col)), "_b"),
    )
    return _pooled_tests(pair_stats, alpha)


def ttest_between_groups(
    input_df: DataFrame,
    value_col: str,
    group: str,
    partition_col: str,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run pairwise pooled-variance t-tests between groups (e.g. years or regions) within each ``partition_col``.

    Rows are aggregated to one summary per group first, so only the summaries are self-joined.
    """
    require_columns(input_df, [value_col, group, partition_col])
    summaries = (
        input_df.where(
            column(group).isNotNull() & finite_or_null(value_col).isNotNull()
        )
        .groupBy(partition_col, column(group).alias("group"))
        .agg(*_sample_stats(column(value_col)))
    )
    stats_a, stats_b = (
        summaries.toDF(
            partition_col, *(name + suffix for name in summaries.columns[1:])
        )
        for suffix in ("_a", "_b")
    )
    return _pooled_tests(
        stats_a.join(stats_b, partition_col).where("group_a < group_b"), alpha
    )
