"""Prepare data for histograms, box plots, trend tables, and line and scatter charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from tallyloom.frames import broadcast_if_small, column, require_columns
from tallyloom.functions.numeric import EPSILON, finite_or_null
from tallyloom.operators.profile import describe_value_counts, tally
from tallyloom.operators.running import with_row_number


def histogram(
    rows: DataFrame,
    value_col: str,
    bins: int,
    limits: tuple[float, float] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count finite values in equal-width bins, returning ``bin``, ``bin_start``, ``bin_end`` and ``n`` per group.

    Empty bins are included and the last bin includes its upper edge. Without ``limits``, the bins span the data
    (padded by 0.5 on both sides if all values are equal), and the result is empty if there are no finite values.
    """
    require_columns(rows, [value_col, *by])
    value = finite_or_null(value_col)
    low, high = limits or rows.agg(F.min(value), F.max(value)).first()
    if low is None:
        rows, low, high = rows.where(lit(False)), 0.0, 1.0
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = lit([float(low + i * width) for i in range(bins)] + [float(high)])

    # Floating-point division can be off by one bin near an edge, so check the estimate against the edges.
    estimated_bin = least(floor((value - low) / width), lit(bins - 1)).cast("int")
    corrected_bin = (
        when(value < get(edges, estimated_bin), estimated_bin - 1)
        .when(
            value >= get(edges, estimated_bin + 1),
            least(estimated_bin + 1, lit(bins - 1)),
        )
        .otherwise(estimated_bin)
    )
    assigned_bin = (
        when(value.between(low, high), corrected_bin).otherwise(-1).alias("bin")
    )
    counts_df = rows.groupBy(*by, assigned_bin).count()
    group_counts_df = counts_df.groupBy(*by).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    bin_index = col("bin")
    return (
        group_counts_df.where(size("counts") > 0)
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *by,
            bin_index,
            get(edges, bin_index).alias("bin_start"),
            get(edges, bin_index + 1).alias("bin_end"),
            coalesce(try_element_at("counts", bin_index), lit(0)).alias("n"),
        )
    )


def box_stats(
    rows: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and low/high outlier counts for each group with finite values.

    Whiskers end at the furthest values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    if not by:
        raise ValueError("Box figures need at least one grouping column.")
    counts_df = tally(rows.where(finite_or_null(value_col).isNotNull()), value_col, by)
    box_cols = ["n", "q1", "median", "q3"]
    quartiles_df = broadcast_if_small(
        describe_value_counts(counts_df, by).select(*by, *box_cols)
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - iqr_multiplier * (q3 - q1) - EPSILON
    is_high_outlier = value > q3 + iqr_multiplier * (q3 - q1) + EPSILON
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        counts_df.join(quartiles_df, list(by))
        .groupBy(*by, *box_cols)
        .agg(
            least(q1, F.min(inlier_value)).alias("whisker_low"),
            greatest(q3, F.max(inlier_value)).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("count")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(when(is_high_outlier, col("count")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def trend_pivot(
    rows: DataFrame,
    group: str,
    period_col: str,
    value_col: str,
    periods: Sequence,
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per group and one column per listed period, averaging the finite values."""
    require_columns(rows, [group, period_col, value_col])
    valid_df = rows.where(
        column(group).isNotNull()
        & column(period_col).isin(*periods)
        & finite_or_null(value_col).isNotNull()
    )
    means = (
        avg(when(column(period_col) == period, column(value_col))).alias(
            f"{prefix}{period}"
        )
        for period in periods
    )
    return valid_df.groupBy(column(group)).agg(*means)


def xy_series(
    rows: DataFrame, key: str, y: str, x: str | None = None, kind: str = "line"
) -> DataFrame:
    """Return the ``key``, ``x`` and ``y`` of each point in a line or scatter chart.

    A line chart keeps missing values as gaps and, without a separate ``x``, uses the zero-based
    row number in key order. A scatter chart requires a separate ``x`` and drops incomplete points.
    """
    if kind not in ("line", "scatter"):
        raise ValueError(f"Unknown chart kind {kind!r}; choose 'line' or 'scatter'.")
    require_columns(rows, [key, y] if x is None else [key, y, x])
    if x in (None, y):
        if kind == "scatter":
            raise ValueError("A scatter chart needs an x column that differs from y.")
        numbered_df = with_row_number(
            rows.select(column(key), finite_or_null(y).alias("y")), [key], name="x"
        )
        return numbered_df.select(
            column(key), (col("x") - 1).cast("double").alias("x"), "y"
        )
    is_numeric = dict(rows.dtypes)[x] not in (
        "string",
        "date",
        "timestamp",
        "timestamp_ntz",
    )
    x_value = finite_or_null(x) if is_numeric else column(x)
    points_df = rows.select(
        column(key), x_value.alias("x"), finite_or_null(y).alias("y")
    )
    return points_df.dropna(subset=["x", "y"]) if kind == "scatter" else points_df
