"""Helpers for extracting text from an input DataFrame and applying keep/drop decisions to it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from tallyloom.frames import ColumnLike, column, quoted
from tallyloom.operators.joins import fits_broadcast
from tallyloom.storage import checkpoint

CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already has a configured limit.

    Spark's default allows text batches of tens of megabytes, in buffers that both the JVM and Python retain.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_or_empty(text: ColumnLike) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(text).cast("string"), lit(""))


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text``, so other input columns cannot collide with an operator's internal columns."""
    return docs_df.select(
        column(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )


def select_id_and_valid_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Like :func:`select_id_and_text`, but replace invalid UTF-8 bytes with U+FFFD."""
    return select_id_and_text(docs_df, id_column, text_column).withColumn(
        "text", make_valid_utf8("text")
    )


def sample_by_id_hash(
    texts_df: DataFrame, ids_df: DataFrame, max_rows: int
) -> DataFrame:
    """Join ``texts_df`` to at most ``max_rows`` rows of the narrow ``ids_df``, sampled by the hash of ``id``."""
    hash_fraction = shiftrightunsigned(xxhash64("id"), 1) / 2.0**63
    candidates_df = ids_df.where(hash_fraction * ids_df.count() < 2 * max_rows + 100)
    return texts_df.join(
        broadcast(candidates_df.orderBy(hash_fraction, "id").limit(max_rows)), "id"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def prepare_for_text_join(decisions_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame with one row per ID and add a hint for joining it to the wide text table.

    A small DataFrame is broadcast to avoid shuffling the texts. Otherwise a shuffle hash join is
    used, so the texts are shuffled by ID but never sorted.
    """
    checkpointed_df = checkpoint(decisions_df)
    return checkpointed_df.hint(
        "broadcast" if fits_broadcast(checkpointed_df) else "shuffle_hash"
    )


def filter_kept_documents(
    docs_df: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of ``docs_df`` marked as ``kept`` in ``decisions_df``, which has one row per input row.

    Rows that share an ID are retained if any of them is kept, and are deduplicated by text. Rows with a null ID
    are always retained.
    """
    join_key = unique_column_name(docs_df, "id")
    kept_column = unique_column_name(docs_df, "kept")
    by_id_df = decisions_df.groupBy(column(id_column).alias("id")).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_df = by_id_df.where(~col("kept") | (col("n") > 1))
    affected_df = prepare_for_text_join(
        affected_df.select(col("id").alias(join_key), col("kept").alias(kept_column))
    )
    join_condition = column(id_column) == col(join_key)
    unaffected_df = docs_df.join(affected_df, join_condition, "left_anti")
    if affected_df.where(kept_column).isEmpty():
        return unaffected_df
    deduplicated_df = docs_df.join(
        affected_df.where(kept_column), join_condition, "left_semi"
    ).dropDuplicates([id_column, text_column])
    return unaffected_df.union(deduplicated_df.select(*map(quoted, docs_df.columns)))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text``, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
