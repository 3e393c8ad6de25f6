"""Partition a large group's remaining pairwise comparisons into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def assign_tiles(members: DataFrame, key: str, is_unresolved: Column) -> DataFrame:
    """Hash each group member to a ``block`` by ``key`` and replicate it to that block's tiles (``row``, ``column``).

    ``n_loose`` and ``n_settled`` hold the group's unresolved and resolved block counts. Resolved members are already
    known to share a cluster, so their blocks are numbered last and paired only with unresolved blocks.
    """
    num_unresolved = col("n_loose")
    num_resolved = col("n_settled")
    key_hash = xxhash64(key)
    block = when(is_unresolved, pmod(key_hash, num_unresolved)).otherwise(
        num_unresolved + pmod(key_hash, num_resolved)
    )
    other_blocks = sequence(
        lit(0),
        when(is_unresolved, num_unresolved + num_resolved).otherwise(num_unresolved)
        - 1,
    )
    paired = (
        members.where(num_unresolved > 0)
        .withColumn("block", block)
        .withColumn("other", explode(other_blocks))
    )
    return paired.withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )
