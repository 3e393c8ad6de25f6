"""Sorting, top-k selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyloom.frames import ColumnLike, column, require_columns
from tallyloom.functions.numeric import finite_or_null, round_for_ranking
from tallyloom.operators.running import (
    RunningAggregate,
    descending,
    with_running_aggregates,
)
from tallyloom.storage import checkpoint


def sort_rows(rows: DataFrame, by: str, key: str, ascending: bool = True) -> DataFrame:
    """Sort by one column with nulls and NaNs last, breaking ties by ``key``."""
    require_columns(rows, [by, key])
    sort_col = column(by)
    if dict(rows.dtypes)[by] in ("float", "double"):
        sort_col = when(~isnan(sort_col), sort_col)
    return rows.orderBy(
        sort_col.asc_nulls_last() if ascending else sort_col.desc(), column(key)
    )


def head_rows(rows: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    require_columns(rows, [key])
    return rows.orderBy(column(key)).limit(n)


def top_per_group(
    rows: DataFrame,
    group: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep each group's first ``k`` rows by ``order``, with a 1-based row number in the ``rank`` column.

    Spark limits each input partition to ``k`` rows per group before the shuffle, so a hot key
    shuffles only a few rows per task.
    """
    window = Window.partitionBy(*map(column, group)).orderBy(*map(column, order))
    return rows.withColumn(rank, row_number().over(window)).where(col(rank) <= k)


def first_per_group(
    rows: DataFrame, group: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Keep each group's first row by ``order``, preserving all columns."""
    return top_per_group(rows, group, order, 1, rank="_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest values in the ``version`` columns."""
    return first_per_group(rows, key, [column(name).desc() for name in version])


def top_by_measure(
    rows: DataFrame,
    measure_col: str,
    n: int,
    tie_breakers: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return the ``n`` rows per group with the highest finite ``measure_col``, along with their ``rank``."""
    require_columns(rows, [measure_col, *tie_breakers, *by])
    valid_df = rows.where(finite_or_null(measure_col).isNotNull())
    return top_per_group(valid_df, by, [column(measure_col).desc(), *tie_breakers], n)


def rank_groups(
    groups_df: DataFrame,
    name_col: str,
    measure_col: str,
    n: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank groups (one row each) by ``measure_col`` in descending order and flag the top and bottom ``n``.

    Adds ``rank``, ``in_top`` and ``in_bottom``. With few groups, a row can have both flags set.
    """
    ranked_df = with_running_aggregates(
        checkpoint(groups_df),
        by,
        [*descending(round_for_ranking(measure_col)), name_col],
        rank=RunningAggregate("sum", lit(1)),
        _groups=RunningAggregate("sum", lit(1), "whole"),
    )
    rank = col("rank")
    flags = {"in_top": rank <= n, "in_bottom": rank > col("_groups") - n}
    return ranked_df.withColumns({"rank": rank.cast("int"), **flags}).drop("_groups")


def collect_ordered_list(
    value: ColumnLike, rank: ColumnLike = "rank", where: ColumnLike | None = None
) -> Column:
    """Collect values into an array ordered by ``rank``. Group size must already be bounded, for example by a top-k."""
    entry = struct(column(rank).alias("rank"), column(value).alias("value"))
    entries = collect_list(entry if where is None else when(column(where), entry))
    return sort_array(entries)["value"]
