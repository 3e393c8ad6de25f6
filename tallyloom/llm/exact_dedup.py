"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Runs are then merged in a k-nomial tree: each level merges
``fan_in`` adjacent runs into one, reducing entries with the same full digest and length to the
smallest ID and a count. Each task therefore emits a single entry per duplicate group, regardless of
group size. As runs become fewer and longer they are partitioned into more digest ranges, so no level
bottlenecks on one task. Finally, duplicates are compared byte for byte with the retained row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    rpad,
    sha2,
    spark_partition_id,
    unhex,
)

from tallyloom.llm.documents import (
    prepare_for_text_join,
    select_id_and_text,
    filter_kept_documents,
)
from tallyloom.operators.joins import GROUP_ROWS, salted_join, with_group_aggregates
from tallyloom.storage import checkpoint

# A fingerprint is a 32-byte digest followed by the text's length in 4 bytes.
_FINGERPRINT_BYTES = 36
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", f"S{_FINGERPRINT_BYTES}"), ("rank", "<i8"), ("count", "<i8")]
)
_RUNS_SCHEMA = pa.schema(
    {"run": pa.int64(), "range": pa.int64(), "entries": pa.binary()}
)
_RUNS_DDL = "run bigint, range bigint, entries binary"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    max_entries_per_task: int = 500_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's ID, ``keep_id``, ``group_size``, ``kept`` and hex ``digest``.

    Among identical texts, the row with the smallest or largest ID is kept. A merge task holds at most about
    ``max_entries_per_task`` digests. ``digest`` returns up to 64 hex digits; the result is exact even with
    hash collisions.

    Null text is treated as empty, and texts of any length are compared in full. Repeated rows each count
    towards the group size and get the same result. A row with a null ID is kept in its own group. Empty
    input returns no rows, and other columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    # The merge retains the smallest rank. Bitwise NOT reverses the order and is its own inverse.
    rank_transform = bitwise_not if keep == "largest" else col
    texts_df = select_id_and_text(docs_df, id_column, text_column).select(
        rank_transform("id").alias("rank"), "text"
    )
    hashed_df = texts_df.withColumns(
        {"digest": digest(col("text")), "bytes": octet_length("text")}
    )
    fingerprint = unhex(concat(rpad("digest", 64, "0"), lpad(F.hex("bytes"), 8, "0")))
    entries_df = checkpoint(
        hashed_df.drop("text").withColumn("run", spark_partition_id())
    )
    entries_df = entries_df.withColumn("fingerprint", fingerprint)
    non_null_id_df = entries_df.where(col("rank").isNotNull())

    groups_df = checkpoint(
        _tree_merge_entries(
            non_null_id_df.select("run", "fingerprint", "rank"),
            fan_in,
            max_entries_per_task,
        )
    )
    decisions_df = checkpoint(
        salted_join(
            non_null_id_df, groups_df, ["fingerprint"], "rank", "left", counts=groups_df
        )
    )
    candidate_ranks_df = prepare_for_text_join(
        decisions_df.where(col("keep_rank").isNotNull()).select("rank")
    )
    candidates_df = hashed_df.join(candidate_ranks_df, "rank", "left_semi").withColumn(
        "fingerprint", fingerprint
    )
    decisions_df = _resolve_hash_collisions(
        decisions_df, checkpoint(candidates_df), groups_df
    )

    all_rows_df = decisions_df.unionByName(
        entries_df.where(col("rank").isNull()), allowMissingColumns=True
    )
    return all_rows_df.withColumn("keep_rank", coalesce("keep_rank", "rank")).select(
        rank_transform("rank").alias(id_column),
        rank_transform("keep_rank").alias("keep_id"),
        coalesce(GROUP_ROWS, lit(1)).alias("group_size"),
        col("rank").eqNullSafe(col("keep_rank")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns. Repeated rows appear once."""
    return filter_kept_documents(
        docs_df,
        find_exact_duplicates(docs_df, id_column, text_column, keep),
        id_column,
        text_column,
    )


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with a single entry per fingerprint."""
    entries = np.concatenate(runs)
    # The stable sort detects already sorted runs, so it acts as a multiway merge.
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    group_starts = np.flatnonzero(
        np.r_[True, entries["fingerprint"][1:] != entries["fingerprint"][:-1]]
    )
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["count"] = np.add.reduceat(entries["count"], group_starts)
    return merged


def _tree_merge_entries(
    entries_df: DataFrame, fan_in: int, max_entries_per_task: int
) -> DataFrame:
    """Return ``keep_rank`` and ``GROUP_ROWS`` for each fingerprint that occurs more than once."""
    initial_ranges, *later_ranges = _ranges_by_level(
        entries_df, fan_in, max_entries_per_task
    )
    runs_df = entries_df.mapInArrow(
        partial(_build_initial_runs, fan_in=fan_in, ranges=initial_ranges), _RUNS_DDL
    )
    for ranges in later_ranges:
        runs_df = runs_df.groupBy("run", "range").applyInArrow(
            _make_level_merger(fan_in, ranges), _RUNS_DDL
        )
    schema = f"fingerprint binary, keep_rank bigint, {GROUP_ROWS} bigint"
    return runs_df.groupBy("run", "range").applyInArrow(_find_duplicate_entries, schema)


def _ranges_by_level(
    entries_df: DataFrame, fan_in: int, max_entries_per_task: int
) -> list[int]:
    """Return the number of digest ranges per run at each level, chosen to bound task size and use every core."""
    run_stats = (
        entries_df.groupBy("run")
        .count()
        .agg(F.max("run") + 1, F.max("count"), F.sum("count"))
        .first()
    )
    num_runs, max_run_size, total_entries = (value or 1 for value in run_stats)
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    range_counts = []
    while num_runs > 1 or not range_counts:
        num_runs = math.ceil(num_runs / fan_in)
        max_run_size = min(max_run_size * fan_in, total_entries)
        range_counts.append(
            math.ceil(max(max_run_size / max_entries_per_task, parallelism / num_runs))
        )
    return range_counts


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], fan_in: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["fingerprint"], entries["rank"] = (
            batch["fingerprint"].to_pylist(),
            batch["rank"],
        )
        yield _partition_run(
            merge_runs([entries]), batch["run"][0].as_py() // fan_in, ranges
        )


def _make_level_merger(fan_in: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    def merge(received: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_serialized_runs(received),
                received["run"][0].as_py() // fan_in,
                ranges,
            )
        )

    return merge


def _merge_serialized_runs(received: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run, _ENTRY_DTYPE) for run in received["entries"].to_pylist()]
    )


def _partition_run(
    entries: np.ndarray, parent_run_id: int, ranges: int
) -> pa.RecordBatch:
    """Partition a sorted run into the digest ranges of its parent in the merge tree."""
    prefixes = entries["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    range_ids, starts = np.unique((prefixes * ranges) >> 32, return_index=True)
    chunks = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
    return pa.record_batch(
        [[parent_run_id] * len(chunks), range_ids, chunks], _RUNS_SCHEMA
    )


def _find_duplicate_entries(received: pa.Table) -> pa.Table:
    merged = _merge_serialized_runs(received)
    duplicate_groups = merged[merged["count"] > 1]
    buffers = [None, pa.py_buffer(duplicate_groups["fingerprint"].tobytes())]
    fingerprints = pa.Array.from_buffers(
        pa.binary(_FINGERPRINT_BYTES), len(duplicate_groups), buffers
    ).cast(pa.binary())
    columns = [
        fingerprints,
        duplicate_groups["rank"].copy(),
        duplicate_groups["count"].copy(),
    ]
    return pa.table(columns, ["fingerprint", "keep_rank", GROUP_ROWS])


def _resolve_hash_collisions(
    decisions_df: DataFrame, candidates_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Compare each candidate duplicate with its retained row, and regroup by full text where fingerprints collide."""
    retained_keys_df = groups_df.select("fingerprint", col("keep_rank").alias("rank"))
    retained_df = candidates_df.join(
        retained_keys_df, ["fingerprint", "rank"], "left_semi"
    )
    retained_df = (
        retained_df.select("fingerprint", "rank", col("text").alias("original"))
        .distinct()
        .drop("rank")
    )
    comparison_df = salted_join(
        candidates_df, retained_df, ["fingerprint"], "rank", counts=groups_df
    )
    collisions_df = checkpoint(
        comparison_df.where(col("text") != col("original"))
        .select("fingerprint")
        .distinct()
    )
    if collisions_df.isEmpty():
        return decisions_df
    colliding_rows_df = salted_join(
        candidates_df,
        collisions_df,
        ["fingerprint"],
        "rank",
        "left_semi",
        counts=groups_df,
    )
    regrouped_df = with_group_aggregates(
        colliding_rows_df, ["text"], "rank", keep_rank=F.min("rank")
    ).drop("text")
    collision_free_df = salted_join(
        decisions_df,
        collisions_df,
        ["fingerprint"],
        "rank",
        "left_anti",
        counts=groups_df,
    )
    return collision_free_df.unionByName(regrouped_df, allowMissingColumns=True)
