"""Tree aggregation of a DataFrame into one model-sized value, such as a covariance matrix or a gradient."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

T = TypeVar("T")

# Approximate maximum number of partial results merged by a single task or by the driver.
FAN_IN = 64


def reduce_batches(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], T], merge: Callable[[T, T], T]
) -> T | None:
    """Summarise each Arrow batch of ``df`` on the executors and merge the summaries with a tree reduction.

    Returns ``None`` for an empty DataFrame. ``df`` should be a scan or a checkpoint, since counting
    its partitions would otherwise rerun its shuffles.
    """

    def emit_partial(summaries: Iterable[T]) -> Iterator[pa.RecordBatch]:
        merged = _merge_summaries(summaries, merge)
        if merged is not None:
            yield pa.record_batch({"partial": [pickle.dumps(merged)]})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return emit_partial(summarise(batch) for batch in batches if batch.num_rows)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit_partial(
            pickle.loads(blob.as_py()) for batch in batches for blob in batch["partial"]
        )

    partials_df = df.mapInArrow(summarise_partition, "partial binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partition, "partial binary"
        )
    return _merge_summaries(
        (pickle.loads(row.partial) for row in partials_df.collect()), merge
    )


def _merge_summaries(summaries: Iterable[T], merge: Callable[[T, T], T]) -> T | None:
    remaining = iter(summaries)
    first = next(remaining, None)
    return None if first is None else reduce(merge, remaining, first)
