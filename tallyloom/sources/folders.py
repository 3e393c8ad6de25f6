"""Recursively list and read all files in a folder, including those that Spark's file listing skips.

Mounted folders are listed and read on the executors, so the driver holds no per-file state. Other folders are listed by
Spark, which ignores empty files and names starting with ``_`` or ``.``. If the file system reports more files, the rest
are listed and read through the session's file system, so no files are silently dropped on any storage Spark supports.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    url_decode,
    when,
)

from tallyloom.frames import small_table
from tallyloom.session import run_concurrently
from tallyloom.storage import (
    get_absolute_path,
    checkpoint,
    copy_file,
    count_files,
    get_qualified_uri,
    resolve_output_folder,
    require_path,
    walk_files,
)

MAX_NAMES_IN_MESSAGE = 50

_BYTES_PER_TASK = 32 * 1024 * 1024
_NAMES_PER_BATCH = 10_000
# Repartition the listing at this many levels of a mounted folder, to avoid skew when a few subfolders hold all the files.
_DISTRIBUTED_LISTING_LEVELS = 2
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
# Match paths that Spark treats as hidden, and the checksum files that Hadoop writes alongside local files.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:\.|_[^/=]*$|_(?!metadata|common_metadata)[^/=]*/)|\._COPYING_(?:/|$)"
)
_CHECKSUM_FILE_PATTERN = re.compile(r"(?:^|/)\.[^/]*\.crc$")


@dataclass(frozen=True)
class FolderTree:
    """A recursive listing of ``root``, with the total and maximum size of the files that Spark's readers can open.

    If ``mount`` (the folder's local path on every node) is set, ``listed`` contains all files. Otherwise,
    ``listed`` contains the files Spark discovered and ``others`` contains any that it skipped.
    """

    root: str
    listed: DataFrame
    others: DataFrame | None
    total_bytes: int
    largest_bytes: int
    mount: bytes | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        description: str,
        ignored: Sequence[str] = (),
    ) -> FolderTree:
        """List a folder, raising an error that mentions ``description`` if it does not exist.

        ``ignored`` names hidden top-level entries that hold no data.
        """
        require_path(spark, root, description)
        if spark.conf.get(_LISTING_TASKS, None) is None:
            # By default, Spark launches one listing task per subfolder, up to 10,000.
            spark.conf.set(
                _LISTING_TASKS,
                _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        scheme, _, path = get_qualified_uri(spark, root).partition(":")
        if scheme == "file" and os.path.isdir(path):
            listing_df = _list_mounted_files(spark, os.fsencode(path), ignored)
            total_bytes, max_bytes = (
                listing_df.where("is_listed")
                .agg(F.sum("length"), F.max("length"))
                .fillna(0)
                .first()
            )
            return cls(
                root, listing_df, None, total_bytes, max_bytes, os.fsencode(path)
            )

        listing_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
        sizes_df = listing_df.select("length").coalesce(
            spark.sparkContext.defaultParallelism
        )
        file_count, total_bytes, max_bytes = (
            sizes_df.agg(count("*"), F.sum("length"), F.max("length")).fillna(0).first()
        )
        file_count += sum(count_files(spark, f"{root}/{name}") for name in ignored)
        skipped_df = (
            _read_empty_and_hidden_files(spark, root, ignored)
            if file_count < count_files(spark, root)
            else None
        )
        return cls(root, listing_df, skipped_df, total_bytes, max_bytes)

    def files(self, path_filter: Callable[[Column], Column] = isnotnull) -> DataFrame:
        """Return the relative ``path``, ``length`` and ``content`` of each file matching ``path_filter``.

        Other files are not opened. ``is_listed`` indicates whether Spark's readers can also open the file.
        """
        spark = self.listed.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, self.total_bytes // _BYTES_PER_TASK
        )
        if self.mount is not None:
            matched_df = self.listed.where(path_filter(col("path"))).repartition(
                num_partitions, "name"
            )
            return matched_df.select(
                "path",
                "length",
                _read_file_content(self.mount).cast("string").alias("content"),
                "is_listed",
            )

        path = relative_file_path(spark, self.root)
        is_listed = lit(True).alias("is_listed")
        files_df = self.listed.where(path_filter(path)).select(
            path.alias("path"), "length", "content", is_listed
        )
        # Spark packs only about 30 files into a partition, however small they are, so coalesce based on total bytes.
        files_df = files_df.coalesce(num_partitions)
        if self.others is not None:
            files_df = files_df.unionByName(self.others.where(path_filter(col("path"))))
        return files_df.withColumn("content", col("content").cast("string"))


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``. Only valid in a file scan."""
    file_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    prefix = re.escape(get_absolute_path(spark, root).rstrip("/"))
    return regexp_replace(file_uri, rf"\A[^/]*(?://[^/]*)?{prefix}/", "")


def split_path(path: Column, encoded_names: bool = False) -> Column:
    """Split a path into its components.

    Use ``encoded_names`` for exports whose original names are not valid file names. These are URL-encoded,
    ``=/`` continues an overlong name in a subfolder, and any other ``=`` is padding.
    """
    if encoded_names:
        return transform(
            split(regexp_replace(path, "(?<=[^/=])=/|=", ""), "/"),
            lambda name: url_decode(name),
        )
    return split(path, "/")


def parse_folder_number(name: Column) -> Column:
    """Parse a folder name as an integer, or return null. Only the canonical form is accepted, so names never collide."""
    return when(name.try_cast("bigint").cast("string") == name, name.try_cast("bigint"))


def summarize_names(names_df: DataFrame) -> str:
    """Format the first few distinct values of a single-column DataFrame, and the distinct count, for a message."""
    distinct_df = names_df.distinct()
    sample_names = [
        name
        for (name,) in distinct_df.orderBy(*names_df.columns).take(MAX_NAMES_IN_MESSAGE)
    ]
    return f"{sample_names} ({distinct_df.count()} in all)"


def raise_on_invalid_files(invalid_df: DataFrame, reason: str) -> None:
    """Raise a ``ValueError`` listing the file paths if ``invalid_df`` is not empty."""
    if not invalid_df.isEmpty():
        raise ValueError(
            f"These files {reason}: {summarize_names(invalid_df.select('path'))}."
        )


def _list_mounted_files(
    spark: SparkSession, root: bytes, ignored: Sequence[str]
) -> DataFrame:
    """List each file's ``path``, ``name`` (the path as bytes), ``length`` and ``is_listed`` without opening it."""
    ignored_names = set(map(os.fsencode, ignored))

    def iter_entries(folder: bytes) -> Iterator[bytes]:
        """Yield the relative paths of a folder's entries. Folder paths end in a slash; the root path is empty."""
        with os.scandir(os.path.join(root, folder)) as entries:
            for entry in entries:
                if (name := folder + entry.name) not in ignored_names and (
                    entry.is_dir() or entry.is_file()
                ):
                    yield name + b"/" if entry.is_dir() else name

    def expand_folders(names: Iterator[bytes], depth: float) -> Iterator[bytes]:
        for name in names:
            yield from (
                expand_folders(iter_entries(name), depth - 1)
                if depth and name[-1:] in (b"", b"/")
                else [name]
            )

    def iter_names(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        return (name for batch in batches for name in batch["name"].to_pylist())

    def list_next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"name": list(chunk)})
            for chunk in batched(
                expand_folders(iter_names(batches), 1), _NAMES_PER_BATCH
            )
        )

    def get_file_metadata(name: bytes) -> dict:
        path = name.decode(errors="replace")
        length = os.path.getsize(os.path.join(root, name))
        return {
            "name": name,
            "path": path,
            "length": length,
            "is_listed": length > 0 and not _HIDDEN_PATH_PATTERN.search(path),
        }

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = map(get_file_metadata, expand_folders(iter_names(batches), math.inf))
        data_files = (
            file for file in files if not _CHECKSUM_FILE_PATTERN.search(file["path"])
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(data_files, _NAMES_PER_BATCH)
        )

    # An RDD has no size estimate. With a one-row table, Spark would treat everything derived from it as small enough to broadcast.
    names_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(b"",)], 1), "name binary"
    )
    for _ in range(_DISTRIBUTED_LISTING_LEVELS):
        names_df = names_df.mapInArrow(list_next_level, "name binary").repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
    return checkpoint(
        names_df.mapInArrow(
            list_recursively,
            "name binary, path string, length bigint, is_listed boolean",
        )
    )


def _read_file_content(root: bytes) -> Column:
    """Return a column with the binary content of each ``name`` file under the mounted folder ``root``."""

    def read_file(name: bytes) -> bytes:
        with open(os.path.join(root, name), "rb", buffering=0) as file:
            return file.read()

    @arrow_udf("binary")
    def read_files_udf(names: pa.Array) -> pa.Array:
        return pa.array(map(read_file, names.to_pylist()), pa.binary())

    return read_files_udf("name")


def _read_empty_and_hidden_files(
    spark: SparkSession, root: str, ignored: Sequence[str]
) -> DataFrame:
    """Read empty and hidden files. Hidden files are staged as numbered copies in shared storage so Spark can read them."""
    candidates = (
        file
        for file in walk_files(spark, root, ignored)
        if not file[1] or _HIDDEN_PATH_PATTERN.search(file[0])
    )
    skipped_files = [
        (str(index), *file)
        for index, file in enumerate(candidates)
        if not _CHECKSUM_FILE_PATTERN.search(file[0])
    ]
    staging_dir = resolve_output_folder(spark, None, "hidden_files")
    copy_actions = [
        partial(copy_file, spark, f"{root}/{path}", f"{staging_dir}/{name}")
        for name, path, size in skipped_files
        if size
    ]
    contents_df = small_table(spark, [], "copy string, content binary")
    if copy_actions:
        run_concurrently(spark, copy_actions)
        contents_df = spark.read.load(staging_dir, "binaryFile").selectExpr(
            "_metadata.file_name as copy", "content"
        )
    files_df = small_table(
        spark, skipped_files, "copy string, path string, length bigint"
    ).join(contents_df, "copy", "left")
    return checkpoint(
        files_df.selectExpr(
            "path", "length", "coalesce(content, X'') as content", "false as is_listed"
        )
    )
