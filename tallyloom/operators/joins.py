"""Joins for skewed data, where one key may account for a large fraction of the rows.

Hot keys are salted explicitly, so these joins do not depend on adaptive query execution (AQE) settings.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from tallyloom.frames import ColumnLike, column
from tallyloom.session import get_setting, get_shuffle_partitions
from tallyloom.storage import checkpoint

GROUP_ROWS = "group_rows"

_MIN_HOT_KEY_ROWS = 32


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` of any size with few rows per key, salting hot keys across tasks.

    Rows with a hot key are salted by a hash of ``spread_by``, and their lookup rows are replicated per salt.
    ``how`` must be an inner or left join type. Detecting hot keys costs an extra pass over ``rows``, unless
    ``counts`` provides the keys with their row counts in ``GROUP_ROWS``.
    """
    join_keys = list(on)
    hot_keys_df = _find_hot_keys(
        rows.withColumn(GROUP_ROWS, lit(1)) if counts is None else counts, join_keys
    )
    if hot_keys_df is None:
        return rows.join(lookup_df, join_keys, how)
    n_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(column(spread_by)), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(counts: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the keys that would fill over half a shuffle partition (at most two per partition), or None."""
    spark = counts.sparkSession
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    key = (
        struct(*join_keys)
        .cast(counts.select(*join_keys).schema.toNullable())
        .alias("key")
    )
    totals_df = (
        counts.select(key, GROUP_ROWS).rollup("key").agg(F.sum(GROUP_ROWS).alias("n"))
    )
    top_counts = (
        totals_df.where(col("n") > _MIN_HOT_KEY_ROWS)
        .orderBy(desc("n"))
        .limit(max_hot_keys + 1)
        .toArrow()
    )
    rows_per_salt = max(
        (pc.max(top_counts["n"]).as_py() or 0) // max_hot_keys, _MIN_HOT_KEY_ROWS
    )
    hot_keys = top_counts.filter(
        pc.and_(
            top_counts["key"].is_valid(), pc.greater(top_counts["n"], rows_per_salt)
        )
    )
    if not hot_keys.num_rows:
        return None
    n_salts = ceil(col("n") / rows_per_salt).alias("_salts")
    return broadcast(
        spark.createDataFrame(hot_keys, totals_df.schema).select("key.*", n_salts)
    )


def within_broadcast_limits(spark: SparkSession, rows: int, size: int) -> bool:
    """Tell whether so many rows and bytes are within ``spark.tallyloom.broadcastRows`` and ``broadcastBytes``."""
    return rows <= get_setting(spark, "broadcastRows") and size <= get_setting(
        spark, "broadcastBytes"
    )


def fits_broadcast(stored: DataFrame) -> bool:
    """Check a materialized DataFrame's row count and estimated size with :func:`within_broadcast_limits`."""
    spark = stored.sparkSession
    row_count = stored.count()
    if not within_broadcast_limits(spark, row_count, 0):
        return False
    size_bytes = 8 * row_count * len(stored.columns)
    if row_count and not all(
        isinstance(field.dataType, NumericType | BooleanType) for field in stored.schema
    ):
        size_bytes = stored.agg(
            F.sum(octet_length(struct("*").cast("string")))
        ).first()[0]
    return within_broadcast_limits(spark, row_count, size_bytes)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow lookup table with a broadcast join if it :func:`fits_broadcast`, otherwise a salted join."""
    checkpointed_df = checkpoint(lookup_df)
    if fits_broadcast(checkpointed_df):
        return rows.join(broadcast(checkpointed_df), list(on), how)
    return salted_join(rows, checkpointed_df, on, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    on: Sequence[str],
    spread_by: ColumnLike,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add each group's ``aggregates`` and ``GROUP_ROWS`` to its rows.

    Unlike a window function, this does not shuffle a whole group into one partition.
    Rows with a null key and groups that fail ``having`` are dropped. ``rows`` is read twice.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups_df = rows.groupBy(*on).agg(count("*").alias(GROUP_ROWS), *agg_exprs)
    groups_df = checkpoint(groups_df if having is None else groups_df.where(having))
    return salted_join(rows, groups_df, on, spread_by, counts=groups_df)
