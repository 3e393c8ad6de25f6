"""Size-balanced sharding using histogram sort.

Each row gets a pseudo-random sort key. Key-only passes compute the exact cumulative bytes at
candidate boundaries, and each pass refines the histogram where a boundary is still too far from its
target. The full rows are then shuffled once. Shards are split into range partitions in the same way,
so the number of tasks scales with the data size rather than the number of shards.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyloom.frames import ColumnLike, column
from tallyloom.llm.documents import text_or_empty, unique_column_name
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import checkpoint

# A sort key holds the hash of the row's group in its high bits and the hash of its id in its low bits.
_GROUP_BITS, _MEMBER_BITS = 40, 22
_KEY_BITS = _GROUP_BITS + _MEMBER_BITS
_PROBE_BITS = 14


class Boundary(NamedTuple):
    """A split point in the key space, with the exact byte and row counts below it."""

    key: int
    size: int
    rows: int


_ORIGIN = Boundary(0, 0, 0)


class _HistogramBucket(NamedTuple):
    """The range between two adjacent candidate boundaries, with the minimum and maximum key of its rows."""

    start: Boundary
    end: Boundary
    least: int
    greatest: int


def line_bytes(text: ColumnLike) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte; a null text counts as empty."""
    return octet_length(text_or_empty(text)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnLike,
    id_column: str = "doc_id",
    group: ColumnLike | None = None,
    tolerance: float = 0.002,
    range_bytes: int = 1 << 30,
    seed: int = 0,
    small_group_fraction: float = 0.05,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard. Rows are sorted by both.

    Each shard boundary deviates from its target by at most ``tolerance`` times the shard size, or half the
    largest row if that is greater. Rows with the same ``group`` always share a shard if they fill at most
    ``small_group_fraction`` of one: the boundary then moves to the nearer end of the group. Larger groups are split
    only when the tolerance cannot otherwise be met. No task sorts much more than ``range_bytes``.

    Null or negative sizes count as 0, and null ids and groups are treated as ordinary values. Duplicate rows
    get adjacent slots. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_column = unique_column_name(df, "key")
    range_column = unique_column_name(df, "part")
    keyed = df.withColumn(
        key_column,
        _sort_key(
            column(id_column if group is None else group), column(id_column), seed
        ),
    )
    row_size = F.greatest(column(size).cast("bigint"), lit(0))
    keys = checkpoint(
        keyed.select(col(key_column).alias("key"), row_size.alias("size"))
    )
    starts = find_splitters(
        keys, num_shards, tolerance, range_bytes, small_group_fraction
    )
    ranges_per_shard = len(starts) // num_shards
    slot_offsets = [
        start.rows - starts[i - i % ranges_per_shard].rows
        for i, start in enumerate(starts)
    ]

    partitioned = _with_range(
        keyed, key_column, [start.key for start in starts], range_column
    ).repartitionById(len(starts), range_column)
    row_number = F.row_number().over(
        Window.partitionBy(range_column).orderBy(key_column, column(id_column))
    )
    shard = floor(col(range_column) / ranges_per_shard).cast("int")
    slot = get(_array_literal(slot_offsets), col(range_column)) + row_number - 1
    return partitioned.withColumns({"shard": shard, "slot": slot}).drop(
        key_column, range_column
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot.

    All rows and columns are written unchanged, including nulls, long texts and duplicates. Empty shards get no
    ``shard=N`` directory, so empty input produces only the ``_SUCCESS`` marker.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame,
    num_shards: int,
    tolerance: float,
    range_bytes: int,
    small_group_fraction: float,
) -> list[Boundary]:
    """Return the start boundary of each range of ``(key, size)`` rows; all shards have the same number of ranges."""
    total_bytes, max_row_bytes, num_rows = (
        value or 0
        for value in keys.agg(F.sum("size"), F.max("size"), count("*")).first()
    )
    ranges_per_shard = math.ceil(
        max(total_bytes / range_bytes, get_shuffle_partitions(keys.sparkSession))
        / num_shards
    )
    if not total_bytes:
        return [_ORIGIN] * num_shards * ranges_per_shard
    # Boundaries within a shard only balance tasks, so they can be much less precise than those between shards.
    shard_bytes = total_bytes / num_shards
    range_tolerance = shard_bytes / ranges_per_shard / 4
    shard_targets = [
        total_bytes * shard // num_shards for shard in range(1, num_shards)
    ]
    shard_bounds = _refine_boundaries(
        keys,
        shard_targets,
        min(tolerance * shard_bytes, range_tolerance),
        max_row_bytes,
        small_group_fraction * shard_bytes,
    )

    shard_spans = list(
        pairwise(
            [_ORIGIN, *shard_bounds, Boundary(1 << _KEY_BITS, total_bytes, num_rows)]
        )
    )
    inner_splits = [
        (start, end, i)
        for start, end in shard_spans
        for i in range(1, ranges_per_shard)
    ]
    range_targets = [
        min(
            start.size + (end.size - start.size) * i // ranges_per_shard,
            total_bytes - 1,
        )
        for start, end, i in inner_splits
    ]
    range_bounds = zip(
        inner_splits,
        _refine_boundaries(keys, range_targets, range_tolerance, max_row_bytes),
    )
    return sorted(
        [
            _ORIGIN,
            *shard_bounds,
            *(min(max(bound, start), end) for (start, end, _), bound in range_bounds),
        ]
    )


def _refine_boundaries(
    keys: DataFrame,
    targets: list[int],
    tolerance_bytes: float,
    max_row_bytes: int,
    small_group_bytes: float = 0,
) -> list[Boundary]:
    """Refine histograms until there is a boundary close to each of the ascending byte offsets in ``targets``."""
    boundaries = [_ORIGIN] * len(targets)
    pending = dict(enumerate(boundaries))
    shift = _KEY_BITS
    while pending:
        intervals = set(pending.values())
        bits = max(_PROBE_BITS - len(intervals).bit_length(), 4)
        bucket_shift = max(shift - bits, _MEMBER_BITS if shift > _MEMBER_BITS else 0)
        histograms = _compute_histograms(keys, intervals, shift, bucket_shift)
        unresolved = {}
        for i, interval in pending.items():
            target, buckets, max_error = (
                targets[i],
                histograms[interval],
                tolerance_bytes,
            )
            bucket = buckets[
                bisect_right(buckets, target, key=lambda candidate: candidate.end.size)
            ]
            boundaries[i] = min(
                bucket.start, bucket.end, key=lambda edge: abs(edge.size - target)
            )
            if bucket.least >> _MEMBER_BITS == bucket.greatest >> _MEMBER_BITS:
                is_small_group = (
                    bucket_shift >= _MEMBER_BITS
                    and bucket.end.size - bucket.start.size <= small_group_bytes
                )
                max_error = (
                    math.inf
                    if is_small_group
                    else max(tolerance_bytes, max_row_bytes / 2)
                )
            if (
                abs(boundaries[i].size - target) > max_error
                and bucket.least < bucket.greatest
            ):
                unresolved[i] = bucket.start
        pending, shift = unresolved, bucket_shift
    return sorted(boundaries)


def _compute_histograms(
    keys: DataFrame, intervals: set[Boundary], shift: int, bucket_shift: int
) -> dict[Boundary, list[_HistogramBucket]]:
    """Build a cumulative histogram for each interval of ``2 ** shift`` keys, with buckets of ``2 ** bucket_shift``."""
    intervals_by_prefix = {interval.key >> shift: interval for interval in intervals}
    prefixes = keys.sparkSession.range(1).select(
        explode(_array_literal(list(intervals_by_prefix))).alias("prefix")
    )
    bucket_stats = (
        keys.join(
            broadcast(prefixes), shiftright("key", shift) == col("prefix"), "left_semi"
        )
        .groupBy(shiftright("key", bucket_shift))
        .agg(F.sum("size"), count("*"), F.min("key"), F.max("key"))
    )
    histograms = defaultdict(list)
    for bucket_id, size, num_rows, min_key, max_key in sorted(bucket_stats.collect()):
        interval = intervals_by_prefix[min_key >> shift]
        previous = histograms[interval][-1].end if histograms[interval] else interval
        start = Boundary(bucket_id << bucket_shift, previous.size, previous.rows)
        end = Boundary(
            (bucket_id + 1) << bucket_shift,
            previous.size + size,
            previous.rows + num_rows,
        )
        histograms[interval].append(_HistogramBucket(start, end, min_key, max_key))
    return histograms


def _sort_key(group: Column, member: Column, seed: int) -> Column:
    high_bits = shiftrightunsigned(xxhash64(lit(seed), group), 64 - _GROUP_BITS)
    low_bits = shiftrightunsigned(xxhash64(member, lit(seed)), 64 - _MEMBER_BITS)
    return shiftleft(high_bits, _MEMBER_BITS) + low_bits


def _with_range(
    df: DataFrame, key: str, starts: list[int], output_column: str
) -> DataFrame:
    """Add the index of the last range start at or below each key, using a binary search in generated code."""
    range_index = col(output_column)
    df = df.withColumn(output_column, lit(0))
    for stride in (
        1 << power for power in reversed(range((len(starts) - 1).bit_length()))
    ):
        in_upper_half = col(key) >= get(
            _array_literal(starts[stride :: 2 * stride]), range_index
        )
        df = df.withColumn(
            output_column, 2 * range_index + when(in_upper_half, 1).otherwise(0)
        )
    return df


def _array_literal(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")
