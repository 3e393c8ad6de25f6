"""Exact, reproducible train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key, so a split depends only on the seed and the keys.
It is independent of partitioning and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, md5, substring, when

from tallyloom.frames import column, require_columns
from tallyloom.operators.running import RunningAggregate, with_running_aggregates

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def _places() -> dict[str, RunningAggregate]:
    return {
        "_place_no": RunningAggregate("sum", lit(1)),
        "_size": RunningAggregate("sum", lit(1), "whole"),
    }


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    stratify: str | None = None,
    test_share: float = TEST_SHARE,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Set ``side`` to 'test' for exactly ``test_share`` of the rows (rounded up) and 'train' for the rest.

    With ``stratify``, each class is split independently. Training rows also get a 0-based ``fold``;
    within a class, fold sizes differ by at most one. ``n_train`` and ``n_test`` are the train and
    test row counts for the row's class.
    """
    strata = [stratify] if stratify else []
    require_columns(df, [*key, *strata])
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1.")
    key_strings = (column(name).cast("string") for name in key)
    hashed = df.withColumn("_draw", md5(concat_ws(":", lit(str(seed)), *key_strings)))
    # The hash is uniformly distributed, so its prefix partitions each class into balanced slices.
    numbered = with_running_aggregates(
        hashed, strata, ["_draw", *key], substring("_draw", 1, 4), **_places()
    )

    numerator, denominator = (
        Fraction(test_share).limit_denominator(10_000).as_integer_ratio()
    )
    n_test = expr(f"(_size * {numerator} + {denominator - 1}) div {denominator}")
    is_train = expr("_place_no > n_test")
    fold = expr(f"int((_place_no - n_test - 1) * {int(n_folds)} div n_train)")
    return (
        numbered.withColumns({"n_train": col("_size") - n_test, "n_test": n_test})
        .withColumn("side", when(is_train, "train").otherwise("test"))
        .withColumn("fold", when(is_train, fold))
        .drop("_draw", "_place_no", "_size")
    )


def assign_ordered_folds(
    df: DataFrame, key: str, stratify: str, n_folds: int = FOLDS
) -> DataFrame:
    """Add unshuffled stratified folds by splitting each class into evenly sized, contiguous key ranges."""
    require_columns(df, [key, stratify])
    numbered = with_running_aggregates(df, [stratify], [key], **_places())
    fold = expr(f"int((_place_no - 1) * {int(n_folds)} div _size)")
    return numbered.withColumn("fold", fold).drop("_place_no", "_size")
