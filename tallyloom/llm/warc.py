"""Indexed WARC archives: write pages once, then read any subset by byte range.

Each record is a separate gzip member, and a Parquet index stores its file, offset, length, URL and
digest. Readers filter the index with ordinary DataFrame operations. The selected ranges are sorted,
and nearby ranges are coalesced into one read. Tasks access the files through ``pyarrow.fs``, so the
folder may be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.frames import column
from tallyloom.llm.documents import prepare_for_text_join, text_or_empty
from tallyloom.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    build_record,
    format_record,
    parse_record,
)
from tallyloom.operators.joins import GROUP_ROWS, salted_join, with_group_aggregates
from tallyloom.storage import (
    get_arrow_file_system,
    checkpoint,
    require_path,
    get_task_accessible_uri,
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_RECORDS_PER_FILE = 100_000
_TASK_BYTES = 64 << 20
_RECORD_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _RECORD_METADATA_FIELDS
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(_RECORD_METADATA_FIELDS | {"payload": pa.binary()})


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per page under a new ``folder`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits. Files are renamed to a content-addressed name only when
    complete, so a task retry cannot invalidate another attempt's offsets. Fails fast if tasks cannot open
    the folder through ``pyarrow.fs``.

    Null HTML becomes an empty payload, and payloads are never split across records. A null or empty URL reads
    back as null. Duplicate rows produce identical records. A page with a null id is always a response.
    Empty input produces an empty index, and other columns are ignored.
    """
    captures = pages.select(
        column(id_column).cast("bigint").alias("id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    write = partial(
        _write_files,
        folder=_records_folder(pages, folder),
        date=date,
        file_bytes=file_bytes,
        level=level,
    )
    records = captures.join(
        prepare_for_text_join(_find_revisits(captures, min_revisit_bytes)), "id", "left"
    )
    index = records.select("id", "url", "payload", "refers_to").mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
    require_path(spark, f"{folder}/index", "archive index")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    gap_bytes: int = 64 << 10,
    read_bytes: int = 4 << 20,
) -> DataFrame:
    """Read and validate the records for the given index rows. A revisit's ``payload`` is null.

    Records at most ``gap_bytes`` apart share a request of up to ``read_bytes``. A corrupt record fails the job.
    """
    locations = index_df.select("file", "offset", "length")
    # Index rows are much smaller than the records they reference, so AQE must not size these partitions.
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TASK_BYTES,
    )
    offset_bucket = floor(col("offset") / read_bytes)
    locations = locations.repartition(
        num_partitions, "file", offset_bucket
    ).sortWithinPartitions("file", "offset")
    read = partial(
        _read_ranges,
        folder=_records_folder(locations, folder),
        gap_bytes=gap_bytes,
        read_bytes=read_bytes,
    )
    return locations.mapInArrow(read, from_arrow_schema(_RECORDS_SCHEMA))


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_records`, but resolve each revisit's payload from its response, even if not in ``index_df``."""
    is_revisit = col("record_type") == REVISIT
    revisits = checkpoint(
        read_records(index_df.where(is_revisit), folder).drop("payload")
    )
    join_keys = ["page_id", "payload_digest"]
    referenced_keys = revisits.select(
        col("refers_to").alias("page_id"), "payload_digest"
    ).distinct()
    responses = read_index(index_df.sparkSession, folder).where(
        col("record_type") == RESPONSE
    )
    originals = read_records(
        responses.join(referenced_keys, join_keys, "left_semi").dropDuplicates(
            join_keys
        ),
        folder,
    )
    payloads = originals.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    resolved = salted_join(
        revisits, payloads, ["refers_to", "payload_digest"], "page_id", "left"
    )
    return read_records(index_df.where(~is_revisit), folder).unionByName(resolved)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int, read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into requests; a range longer than ``read_bytes`` gets its own request."""
    request: list[tuple[int, int]] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > gap_bytes or end - request[0][0] > read_bytes
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``id`` of each page with a duplicate payload, and the original page's id as ``refers_to``.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks. Ids with
    multiple distinct payloads are excluded.
    """
    digests = captures.select(
        "id", sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes")
    )
    by_id = digests.where(col("id").isNotNull()).groupBy("id")
    by_id = by_id.agg(
        F.min("digest").alias("digest"),
        F.max("digest").alias("last"),
        F.min("bytes").alias("bytes"),
    )
    eligible = by_id.where((col("digest") == col("last")) & (col("bytes") >= min_bytes))
    eligible = checkpoint(eligible.select("id", unhex("digest").alias("digest")))
    grouped = with_group_aggregates(
        eligible, ["digest"], "id", having=col(GROUP_ROWS) > 1, refers_to=F.min("id")
    )
    return grouped.where(col("id") != col("refers_to")).select("id", "refers_to")


def _records_folder(df: DataFrame, folder: str) -> str:
    return get_task_accessible_uri(
        df.sparkSession, f"{folder}/records", "archive folder"
    )


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, chunk_size).columns
                )
            )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = get_arrow_file_system(folder)
    records = (build_record(*page) for page in _rows(batches))
    for first_record in records:
        fs.create_dir(root)
        temp_path, content_hash, entries = (
            f"{root}/.{uuid.uuid4().hex}.open",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                member = zlib.compress(format_record(record, date), level, _GZIP_WBITS)
                entries.append(
                    (record[: len(_RECORD_METADATA_FIELDS)], stream.tell(), len(member))
                )
                stream.write(member)
                content_hash.update(member)
                if stream.tell() >= file_bytes or len(entries) == _MAX_RECORDS_PER_FILE:
                    break
        name = f"{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()[:20]}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield _to_record_batch(
            [(*meta, name, offset, length) for meta, offset, length in entries],
            _INDEX_SCHEMA,
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, gap_bytes: int, read_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = get_arrow_file_system(folder)
    for name, locations in groupby(_rows(batches), itemgetter(0)):
        ranges = ((offset, offset + length) for _, offset, length in locations)
        with fs.open_input_file(f"{root}/{name}") as stream:
            for request in coalesce_ranges(ranges, gap_bytes, read_bytes):
                read_start, read_end = request[0][0], request[-1][1]
                data = memoryview(stream.read_at(read_end - read_start, read_start))
                members = (
                    data[start - read_start : end - read_start]
                    for start, end in request
                )
                yield _to_record_batch(
                    [
                        parse_record(zlib.decompress(member, _GZIP_WBITS))
                        for member in members
                    ],
                    _RECORDS_SCHEMA,
                )


def _to_record_batch(
    rows: list[tuple] | list[WarcRecord], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*rows)], schema)
