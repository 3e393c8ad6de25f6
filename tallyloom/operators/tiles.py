"""Cogroup search queries and stored rows into tiles of bounded size.

A search routes each query to a few *cells* of its index. Within a cell, stored rows and
queries are cogrouped in an Arrow task that keeps only each query's top matches, so the candidate
pairs are never shuffled. A skewed cell is split on both sides, whichever side causes the skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyloom.frames import broadcast_if_small
from tallyloom.session import get_setting, get_shuffle_partitions
from tallyloom.storage import checkpoint

# Queries are scored in chunks whose arrays have at most about this many entries.
_CHUNK_ENTRIES = 1 << 20
# Splitting a cell into smaller tiles than this costs more in replication than it gains in parallelism.
_SMALLEST_TILE_ROWS = 1_024
_TILES_PER_PARTITION = 4


def cogroup_in_tiles(
    stored: DataFrame,
    queries: DataFrame,
    cell_key: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel(stored, queries)`` per tile, pairing each query with each row of its cell exactly once.

    Both DataFrames need an ``id`` column and are read twice. Each kernel input has at most about
    ``spark.tallyloom.tileRows`` rows and is never empty.
    """
    skewed_cells, n_tasks = _plan_tiles(stored, queries, cell_key)
    tile_key = [*cell_key, "_blocks", "_batches"]

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        n_splits = {
            name: greatest(col(name), lit(1)) for name in (salt_col, replica_col)
        }
        salted = (
            df.join(skewed_cells, list(cell_key), "left")
            .withColumn(salt_col, pmod(xxhash64("id"), n_splits[salt_col]))
            .withColumn(
                replica_col, explode(sequence(lit(0), n_splits[replica_col] - 1))
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return (
            salted.toDF(*salted.columns)
            .repartition(n_tasks, *tile_key)
            .groupBy(*tile_key)
        )

    def apply_kernel(stored_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        # Workers are reused across tasks, and Arrow's pool retains memory from earlier tiles.
        pa.default_memory_pool().release_unused()
        return (
            kernel(stored_rows, query_rows)
            if stored_rows.num_rows and query_rows.num_rows
            else pa.table({})
        )

    blocks = group_by_tile(stored, "_blocks", "_batches")
    batches = group_by_tile(queries, "_batches", "_blocks")
    return blocks.cogroup(batches).applyInArrow(apply_kernel, schema)


def _plan_tiles(
    stored: DataFrame, queries: DataFrame, cell_key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the split counts for cells that exceed a tile's row limit or target workload, and the task count.

    Tiles are small but CPU-bound, so Spark must not size the tasks by bytes.
    """
    spark = stored.sparkSession
    tagged = stored.selectExpr(*cell_key, "true as held").unionByName(
        queries.selectExpr(*cell_key, "false as held")
    )
    cell_counts = checkpoint(
        tagged.groupBy(*cell_key).agg(
            expr("count_if(held) as n_held"), expr("count_if(not held) as n_visiting")
        )
    )
    n_pairs = (
        cell_counts.agg(expr("sum(double(n_held) * n_visiting)")).first()[0] or 0.0
    )
    n_partitions = get_shuffle_partitions(spark)
    target_pairs = n_pairs / (n_partitions * _TILES_PER_PARTITION)
    max_rows = get_setting(spark, "tileRows")
    # Balance the load by splitting the queries, because pruning works better when stored rows stay together.
    batch_size = lit(target_pairs) / least(greatest("n_held", lit(1)), lit(max_rows))
    batch_size = least(greatest(batch_size, lit(_SMALLEST_TILE_ROWS)), lit(max_rows))
    n_blocks = ceil(col("n_held") / max_rows)
    n_batches = ceil(col("n_visiting") / batch_size)
    splits = cell_counts.select(
        *cell_key, n_blocks.alias("_blocks"), n_batches.alias("_batches")
    )
    n_tasks = (
        n_partitions * _TILES_PER_PARTITION
        if target_pairs > 4 * _SMALLEST_TILE_ROWS**2
        else n_partitions
    )
    return broadcast_if_small(splits.where("_blocks > 1 or _batches > 1")), n_tasks


def query_chunks(n_queries: int, entries_per_query: int | np.ndarray) -> list[slice]:
    """Split queries into chunks of bounded memory, given the number of array entries each query needs."""
    chunk_ids = np.broadcast_to(entries_per_query, n_queries).cumsum() // _CHUNK_ENTRIES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, n_queries])]


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def kth_cost_bound(costs: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on the ``k``-th smallest cost in each row.

    Uses the minima of strided column groups, which is much cheaper than selecting over the full row.
    """
    n_rows, n_cols = costs.shape
    n_groups = min(n_cols, max(64, 8 * k))
    if n_groups < k:
        return np.full(n_rows, np.inf)
    minima = (
        costs[:, : n_cols // n_groups * n_groups]
        .reshape(n_rows, -1, n_groups)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def entries_within(
    costs: np.ndarray, max_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the finite costs that do not exceed the per-row ``max_costs``."""
    thresholds = np.minimum(max_costs, np.finfo(costs.dtype).max).astype(costs.dtype)
    return np.divmod(np.flatnonzero(costs <= thresholds[:, None]), costs.shape[1])


def top_k_per_query(
    query_idx: np.ndarray, cost: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's first ``k`` entries, ordered by ``cost`` and then ``tiebreaker``."""
    order = np.lexsort((tiebreaker, cost, query_idx))
    sorted_queries = query_idx[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
