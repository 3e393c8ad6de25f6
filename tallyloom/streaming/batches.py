"""Utilities for idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.storage import checkpoint, glob


def process_available_batches(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each unprocessed micro-batch and its batch number, then stop.

    After a failure, the incomplete batch is replayed with the same rows and batch number.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", f"{folder}/progress").start().awaitTermination()


def append_batch(rows: DataFrame, path: str, partition: str, batch_no: int) -> None:
    """Idempotently append a batch to a partitioned table; a replayed batch overwrites its own partitions."""
    writer = rows.hint("rebalance", partition).withColumn("batch", lit(batch_no)).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=[partition, "batch"]
    )


@dataclass(frozen=True)
class DatePartitionedLog:
    """A log of rows from previous batches, partitioned by the date of the ``time`` column.

    Each batch reads only the date partitions it needs, so its cost does not grow with the history.
    """

    path: str
    time: str

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct event dates in ``rows``."""
        return [
            day
            for (day,) in rows.select(col(self.time).cast("date")).distinct().collect()
        ]

    def earlier(
        self, template_df: DataFrame, days: Iterable[date], batch_no: int
    ) -> DataFrame:
        """Read the rows logged for ``days`` by batches before ``batch_no``, using the schema of ``template_df``."""
        spark = template_df.sparkSession
        pattern = f"{self.path}/day={{{','.join(map(date.isoformat, days))}}}/batch=*"
        partition_paths = [
            path
            for path in glob(spark, pattern)
            if int(path.rpartition("=")[2]) < batch_no
        ]
        return (
            spark.read.schema(template_df.schema).parquet(*partition_paths)
            if partition_paths
            else template_df.limit(0)
        )

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append a batch's rows to the log."""
        append_batch(
            rows.withColumn("day", col(self.time).cast("date")),
            self.path,
            "day",
            batch_no,
        )

    def first_arrivals(self, batch_df: DataFrame, key: str, batch_no: int) -> DataFrame:
        """Deduplicate by ``key`` within and across batches and log the new keys. Assumes duplicates share a timestamp."""
        new_df = checkpoint(batch_df.dropDuplicates([key]))
        seen_keys = self.earlier(new_df.select(key), self.days_of(new_df), batch_no)
        if seen_keys.inputFiles():
            new_df = checkpoint(new_df.join(seen_keys, key, "left_anti"))
        self.append(new_df.select(key, self.time), batch_no)
        return new_df
