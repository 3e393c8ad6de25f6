"""A Parquet table with one row per key that supports batch upserts.

Plain Parquet cannot be updated in place without risking data loss. Each upsert therefore writes the affected buckets
to a new version directory, records them in a small manifest, and then commits the version with an empty marker file.
A Spark aggregation over the manifests selects each bucket's latest committed version. Partial writes are never
visible to readers, and upserts are idempotent: a batch that is already committed is skipped.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    lit,
    max_by,
    month,
    pmod,
    unix_date,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tallyloom.frames import small_table
from tallyloom.session import get_setting
from tallyloom.storage import checkpoint, glob, publish_text

log = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
_WRITE_STATS_SCHEMA = (
    "part bigint, bucket bigint, rows bigint, buckets bigint, version string"
)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``path``. Concurrent writers are not supported.

    ``merge`` reduces rows matching ``schema`` to one per ``key``, for example by keeping the latest
    record or summing counts. ``partition`` is an integer expression over the key with moderate
    cardinality, such as a month. Each partition is hash-bucketed by the key, or by its subset ``bucket_by``.
    The bucket count grows so that buckets average at most ``spark.tallyloom.bucketRows`` rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    partition: Column
    merge: Callable[[DataFrame], DataFrame]
    bucket_by: list[str] | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the schema. Any other columns in a batch are ignored."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        return self._rows(self._folders(self._current()))

    def has_batch(self, name: str) -> bool:
        """Return whether the named batch has been committed."""
        return bool(glob(self.spark, f"{self.path}/*@{name}/{_COMMITTED}"))

    def upsert(self, batch: DataFrame, name: str) -> None:
        """Merge a named batch into the table, skipping it if it is already committed."""
        if self.has_batch(name):
            log.info("Batch %s is already in %s", name, self.path)
            return
        changes = checkpoint(self.merge(batch.select(self.columns)))
        manifest = self._current()
        bucket_counts, resized = self._bucket_counts(changes, manifest)

        def get_bucket_count(part: Column) -> Column:
            return from_json(lit(json.dumps(bucket_counts)), "map<string, bigint>")[
                part.cast("string")
            ]

        bucket = pmod(
            xxhash64(*self.bucket_by or self.key), get_bucket_count(self.partition)
        )
        partition_cols = {"part": self.partition.cast("bigint"), "bucket": bucket}
        stale = manifest.where(col("part").isin(list(bucket_counts)))
        if any(
            count > 1 for part, count in bucket_counts.items() if part not in resized
        ):
            affected = (
                changes.withColumns(partition_cols)
                .select(*partition_cols)
                .distinct()
                .withColumn("is_touched", lit(True))
            )
            stale = stale.join(affected, list(partition_cols), "left").where(
                col("is_touched") | col("part").isin(resized)
            )
        stale_paths = self._folders(stale)
        merged = (
            self.merge(changes.unionByName(self._rows(stale_paths)))
            if stale_paths
            else changes
        )

        version_ids = (
            int(folder.split("/")[-1].partition("@")[0])
            for folder in glob(self.spark, f"{self.path}/*@*")
        )
        version = f"{max(version_ids, default=0) + 1:09d}@{name}"
        bucketed = (
            merged.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, *self.key)
        )
        bucketed.write.partitionBy(*partition_cols).parquet(f"{self.path}/{version}")
        row_counts = (
            self.spark.read.schema(bucketed.schema)
            .parquet(f"{self.path}/{version}")
            .groupBy(*partition_cols)
            .count()
        )
        write_stats = row_counts.select(
            *partition_cols, "count", get_bucket_count(col("part")), lit(version)
        )
        write_stats.toDF(*StructType.fromDDL(_WRITE_STATS_SCHEMA).names).write.parquet(
            f"{self.path}/written/{version}"
        )
        publish_text(self.spark, f"{self.path}/{version}/{_COMMITTED}", "")
        log.info(
            "Merged batch %s into %s, replacing %d buckets",
            name,
            self.path,
            len(stale_paths),
        )

    def superseded_folders(self) -> list[str]:
        """List the bucket directories outside the current snapshot, for a retention job to delete."""
        active_paths = set(self._folders(self._current()))
        all_paths = glob(self.spark, f"{self.path}/*@*/part=*/bucket=*")
        return [
            folder
            for folder in all_paths
            if "/".join(folder.split("/")[-3:]) not in active_paths
        ]

    def _current(self) -> DataFrame:
        """Return the latest committed version of each bucket. A partition's bucket count never decreases."""
        versions = [
            marker.split("/")[-2]
            for marker in glob(self.spark, f"{self.path}/*@*/{_COMMITTED}")
        ]
        if not versions:
            return small_table(self.spark, [], _WRITE_STATS_SCHEMA)
        write_stats = self.spark.read.schema(_WRITE_STATS_SCHEMA).parquet(
            *(f"{self.path}/written/{name}" for name in versions)
        )
        current_layout = write_stats.withColumn(
            "most", F.max("buckets").over(Window.partitionBy("part"))
        ).where("buckets = most")
        latest_aggs = F.max("version").alias("version"), max_by(
            "rows", "version"
        ).alias("rows")
        return current_layout.groupBy("part", "bucket", "buckets").agg(*latest_aggs)

    def _bucket_counts(
        self, changes: DataFrame, manifest: DataFrame
    ) -> tuple[dict[int, int], list[int]]:
        """Return bucket counts per changed partition, and the over-capacity partitions resized to fit 2x their rows."""
        incoming = changes.select(
            self.partition.alias("part"), lit(1).alias("rows"), lit(0).alias("buckets")
        )
        sizes = incoming.unionByName(manifest.select(incoming.columns)).groupBy("part")
        sizes = (
            sizes.agg(F.sum("rows"), F.max("buckets"), F.min("buckets").alias("least"))
            .where("least = 0")
            .collect()
        )
        capacity = get_setting(self.spark, "bucketRows")
        resized = {
            part: math.ceil(2 * rows / capacity)
            for part, rows, count, _ in sizes
            if rows > capacity * count
        }
        return {part: count for part, _, count, _ in sizes} | resized, list(resized)

    @staticmethod
    def _folders(buckets: DataFrame) -> list[str]:
        return [
            f"{row.version}/part={row.part}/bucket={row.bucket}"
            for row in buckets.collect()
        ]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


def month_partition(name: str) -> Column:
    """Return a partition expression for the month of a date or timestamp column, such as 202307."""
    return year(name) * 100 + month(name)


def week_partition(name: str) -> Column:
    """Return a partition expression for a date or timestamp column, in weeks since the Unix epoch."""
    return floor(unix_date(col(name).cast("date")) / 7)
