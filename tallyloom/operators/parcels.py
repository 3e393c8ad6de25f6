"""Serialize batches of rows as compressed Arrow IPC blobs that Spark moves cheaply and only tasks deserialize."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def serialize_table(table: pa.Table | pa.RecordBatch) -> pa.Array:
    """Serialize a table as a compressed Arrow IPC stream in a single-element binary array."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return pa.array([sink.getvalue().to_pybytes()])


def deserialize_tables(
    batches: Iterable[pa.Table | pa.RecordBatch], column: str = "parcel"
) -> Iterator[pa.Table]:
    """Lazily deserialize each non-null blob in ``column`` into a table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for blob in batch[column].drop_null():
            yield pa.ipc.open_stream(blob.as_buffer(), options=options).read_all()


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. Only the last table may be smaller."""
    buffered, remaining = [], batch_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.Table.from_batches([*buffered, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffered = []
            remaining = batch_size
        buffered.append(batch)
        remaining -= batch.num_rows
    if remaining < batch_size:
        yield pa.Table.from_batches(buffered)
