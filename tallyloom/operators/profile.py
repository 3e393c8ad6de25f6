"""Descriptive statistics with exact quantiles and modes.

Spark's built-in exact ``percentile`` and ``mode`` hold all of a group's values in one task. This module
first aggregates rows to one count per distinct value, then derives order statistics from a cumulative
sum of those counts distributed across the cluster. Groups that do not need splitting take a single shuffle,
with a task count that scales with the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyloom.frames import column, require_columns, small_table, split_by_group_size
from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators.cleaning import numeric_columns, stack_columns, union_by_name
from tallyloom.operators.running import RunningAggregate, with_running_aggregates
from tallyloom.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
DESCRIBE_STATS = ("mean", "std", "min", "q1", "median", "q3", "max")


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name and type, plus the table's row and column counts."""
    column_structs = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.count("*").alias("n_rows")).select(
        inline(array(*column_structs)).alias("position", "column_name", "data_type"),
        "n_rows",
        lit(len(column_structs)).alias("n_columns"),
    )


def tally(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint the ``count`` of each finite ``value`` per group. All other values are counted under null."""
    require_columns(df, [value_col, *by])
    return checkpoint(_count_by_value(df, value_col, by))


def _count_by_value(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(
        *map(column, by), finite_or_null(value_col).alias("value")
    ).count()


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Summarise the finite values of one column per group; see :func:`describe_value_counts`.

    With ``by``, ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    require_columns(df, [value_col, *by])
    return (
        _describe_partitions(split_by_group_size(df, by), value_col, by)
        if by
        else describe_value_counts(tally(df, value_col))
    )


def _describe_partitions(
    splits: Sequence[DataFrame], value_col: str, by: Sequence[str]
) -> DataFrame:
    small_groups_df, *large_group_dfs = splits
    counts_df = _count_by_value(small_groups_df, value_col, by)
    cumulative_df = counts_df.withColumns(
        {name: agg.within(by, "value") for name, agg in _running_aggregates().items()}
    )
    return union_by_name(
        [
            _aggregate_numeric_stats(cumulative_df, by),
            *(
                describe_value_counts(tally(df, value_col, by), by)
                for df in large_group_dfs
            ),
        ]
    )


def describe_value_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one row of statistics per group from the ``count`` of each distinct ``value``.

    The columns are ``n``, ``n_missing``, ``total``, ``mean``, ``std`` (sample), ``variance_pop``,
    ``std_pop``, ``min``, ``q1``, ``median``, ``q3``, ``max`` and ``mode`` (the smallest on a tie).
    Quartiles interpolate linearly between the sorted values.
    """
    return _aggregate_numeric_stats(
        with_running_aggregates(counts_df, by, ["value"], **_running_aggregates()), by
    )


def _weight() -> Column:
    return when(col("value").isNotNull(), col("count"))


def _running_aggregates() -> dict[str, RunningAggregate]:
    return {
        "_through": RunningAggregate("sum", _weight()),
        "_n": RunningAggregate("sum", _weight(), "whole"),
        "_total": RunningAggregate("sum", col("value") * _weight(), "whole"),
        "_most": RunningAggregate("max", _weight(), "whole"),
    }


def _aggregate_numeric_stats(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    value, weight = col("value"), _weight()
    n = coalesce(F.sum(weight), lit(0))
    has_variance = F.min(value) < F.max(value)
    deviation = value - try_divide("_total", "_n")
    sum_of_squares = when(has_variance, F.sum(weight * deviation * deviation)).when(
        n > 0, 0.0
    )
    return cumulative_df.groupBy(*map(column, by)).agg(
        n.alias("n"),
        (coalesce(F.sum("count"), lit(0)) - n).alias("n_missing"),
        coalesce(F.sum(value * weight), lit(0.0)).alias("total"),
        when(has_variance, F.sum(value * weight) / n)
        .otherwise(F.min(value))
        .alias("mean"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
        try_divide(sum_of_squares, n).alias("variance_pop"),
        sqrt(try_divide(sum_of_squares, n)).alias("std_pop"),
        F.min(value).alias("min"),
        *(_quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max(value).alias("max"),
        F.min(when(col("count") == col("_most"), value)).alias("mode"),
    )


def _quantile(p: float) -> Column:
    position = f"{p!r}D * (_n - 1)"
    lower = f"min(if(_through > floor({position}), value, null))"
    upper = f"min(if(_through > ceil({position}), value, null))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Apply :func:`describe` to several numeric columns in one pass, with their names in the ``label`` column."""
    if by:
        require_columns(df, [*by, *columns])
        splits = [
            stack_columns(split_df, columns, by, label)
            for split_df in split_by_group_size(df, by, len(columns))
        ]
        return _describe_partitions(splits, "value", [*by, label])
    counts_df = tally(stack_columns(df, columns, label=label), "value", [label])
    # Add a zero-count row per column so it appears in the summary even if the table is empty.
    placeholders = [(name, None, 0) for name in columns]
    schema = f"{label} string, value double, count bigint"
    return describe_value_counts(
        counts_df.unionByName(
            small_table(df.sparkSession, placeholders, schema).coalesce(1)
        ),
        [label],
    )


def describe_text(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Summarise a string column per group: ``n``, ``n_unique``, the most frequent value (``top``) and its ``freq``.

    ``df`` is read more than once.
    """
    return union_by_name(
        _aggregate_text_stats(split_df, value_col, by)
        for split_df in (split_by_group_size(df, by) if by else [df])
    )


def _aggregate_text_stats(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    counts_df = df.groupBy(*by, column(value_col).alias("value")).count()
    count = when(col("value").isNotNull(), col("count"))
    return counts_df.groupBy(*by).agg(
        coalesce(F.sum(count), lit(0)).alias("n"),
        F.count("value").alias("n_unique"),
        F.min(when(count > 0, struct(-count, "value")))["value"].alias("top"),
        F.max(count).alias("freq"),
    )


def describe_all(
    df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 3
) -> DataFrame:
    """Return one row per column with its data type and the applicable numeric or text statistics."""
    columns = list(columns or df.columns)
    require_columns(df, columns)
    selected_df = df.select(*map(column, columns))
    numeric_cols = numeric_columns(selected_df)
    text_cols = [name for name in columns if name not in numeric_cols]
    stats_ddl = ", ".join(f"{name} double" for name in DESCRIBE_STATS)
    schema = f"column_name string, n bigint, n_unique bigint, top string, freq bigint, {stats_ddl}"
    summaries = [small_table(df.sparkSession, [], schema)]
    if numeric_cols:
        rounded_stats = (bround(name, decimals).alias(name) for name in DESCRIBE_STATS)
        summaries.append(
            describe_columns(selected_df, numeric_cols).select(
                "column_name", "n", *rounded_stats
            )
        )
    if text_cols:
        text_df = stack_columns(selected_df, text_cols, data_type="string")
        summaries.append(describe_text(text_df, "value", ["column_name"]))
    default_n_unique = when(col("column_name").isin(text_cols), 0)
    return (
        table_profile(selected_df)
        .select("column_name", "data_type", "n_rows")
        .join(union_by_name(summaries), "column_name", "left")
        .fillna({"n": 0})
        .withColumn("n_unique", coalesce("n_unique", default_n_unique))
    )


def approximate_describe(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    distinct: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate statistics in one pass using fixed-size sketches.

    ``n``, ``min`` and ``max`` are exact. The quartiles have a relative rank error of at most ``rank_error``,
    and ``n_distinct`` estimates the cardinality of the ``distinct`` column to within about one percent.
    """
    require_columns(df, [value_col, distinct, *by])
    value = column(value_col)
    quartiles = percentile_approx(
        value, list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        df.where(finite_or_null(value_col).isNotNull())
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(value).alias("max"),
            hll_sketch_estimate(hll_sketch_agg(column(distinct), 14)).alias(
                "n_distinct"
            ),
        )
    )


def group_mean(
    df: DataFrame, by: Sequence[str], value_col: str, distinct: str | None = None
) -> DataFrame:
    """Compute ``n`` and ``mean`` of the finite values per group, dropping rows with a null grouping key.

    With ``distinct``, ``n_distinct`` counts that column's distinct values over the same rows.
    """
    require_columns(df, [value_col, *by])
    valid_df = df.dropna(subset=list(by)).where(finite_or_null(value_col).isNotNull())
    agg_exprs = [F.count("*").alias("n"), avg(column(value_col)).alias("mean")]
    if distinct:
        agg_exprs.append(F.count_distinct(column(distinct)).alias("n_distinct"))
    return valid_df.groupBy(*map(column, by)).agg(*agg_exprs)


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the exact number of distinct non-null values in each of ``columns``."""
    require_columns(df, columns)
    return df.agg(*(F.count_distinct(column(name)).alias(name) for name in columns))


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the distinct non-null values of a column in ascending order."""
    require_columns(df, [col_name])
    return df.select(column(col_name)).dropna().distinct().orderBy(column(col_name))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null values in each of ``columns`` as strings, with their count ``n`` and ``share``.

    ``position`` ranks a column's values in ascending order, numerically for numeric columns.
    """
    stacked_df = stack_columns(df, columns, data_type="string").where(
        col("value").isNotNull()
    )
    counts_df = checkpoint(
        stacked_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    numeric_value = when(col("column_name").isin(numeric_columns(df)), col("value"))
    ranked_df = with_running_aggregates(
        counts_df,
        ["column_name"],
        [numeric_value.try_cast("double"), numeric_value.try_cast("bigint"), "value"],
        position=RunningAggregate("sum", lit(1)),
        total=RunningAggregate("sum", "n", "whole"),
    )
    share = (col("n") / col("total")).alias("share")
    return ranked_df.select("column_name", "value", "n", share, "position")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count ``n`` and ``share`` of each class."""
    require_columns(df, [label])
    counts_df = checkpoint(
        df.dropna(subset=[label]).groupBy(label).agg(F.count("*").alias("n"))
    )
    return counts_df.withColumn("share", col("n") / counts_df.agg(F.sum("n")).scalar())
