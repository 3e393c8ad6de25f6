"""Checksums of ID lists that may be too large to collect in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws, shiftright, sort_array

from tallyloom.frames import column

_RESULTS_PER_BATCH = 10_000


def compute_id_list_digests(
    df: DataFrame, key: str, id_column: str, range_bits: int = 16
) -> DataFrame:
    """Return the ``sha256`` of the comma-separated IDs, in ascending order, for each binary ``key``.

    Each range of ``2 ** range_bits`` IDs is sorted and serialized independently. SHA-256 cannot be
    parallelized, so a key's serialized ranges are then streamed through a single hash, one batch at a time.
    """
    grouped = df.groupBy(
        column(key).alias("key"),
        shiftright(column(id_column), range_bits).alias("range"),
    )
    serialized_df = grouped.agg(
        concat_ws(",", sort_array(collect_list(column(id_column))))
        .cast("binary")
        .alias("ids")
    )
    sorted_df = serialized_df.repartition("key").sortWithinPartitions("key", "range")
    return sorted_df.mapInArrow(_hash_ranges, "key binary, sha256 string").toDF(
        key, "sha256"
    )


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(ranges: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(ranges)[1])
        for _, ids in ranges:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
    )
    results = (
        {"key": key, "sha256": compute_digest(ranges)}
        for key, ranges in groupby(rows, itemgetter(0))
    )
    return map(
        pa.RecordBatch.from_pylist, map(list, batched(results, _RESULTS_PER_BATCH))
    )
