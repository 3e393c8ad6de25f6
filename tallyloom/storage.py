"""Shared storage utilities: reliable checkpoints, run output folders and path resolution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors can reach."
                )
            folder = tempfile.mkdtemp(prefix="tallyloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for this run under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/runs/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but also clean up the shuffle dependencies of ``rows`` immediately.

    Otherwise, Spark keeps the shuffle files on executor disks until the driver runs garbage collection.
    """
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system Spark supports."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(
    spark: SparkSession, path: str, description: str, hint: str = ""
) -> None:
    """Raise a descriptive ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The {description} was not found at {path}. {hint}".strip()
        )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files under ``path``, including hidden and empty files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def walk_files(
    spark: SparkSession, root: str, ignored_paths: Sequence[str] = ()
) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of each file under ``root``, hidden or not, listing one folder at a time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    pending_folders = [(hadoop_path, "")]
    while pending_folders:
        folder, prefix = pending_folders.pop()
        for entry in fs.listStatus(folder):
            hadoop_path = entry.getPath()
            size = entry.getLen()
            if (path := prefix + hadoop_path.getName()) in ignored_paths:
                continue
            if entry.isDirectory():
                pending_folders.append((hadoop_path, f"{path}/"))
            else:
                yield path, size


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file between any file systems Spark supports."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    streams = source_fs.open(source_path), target_fs.create(target_path)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        *streams, spark._jsc.hadoopConfiguration()
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host resolved by the session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :func:`get_qualified_uri`, for use inside tasks."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def get_task_accessible_uri(spark: SparkSession, path: str, description: str) -> str:
    """Return the qualified URI of a folder that Python tasks open directly, raising if PyArrow cannot resolve it."""
    uri = get_qualified_uri(spark, path)
    try:
        get_arrow_file_system(uri)
    except (OSError, ArrowException) as error:
        raise ValueError(
            f"Tasks cannot open the {description} at {uri} through pyarrow.fs; choose another."
        ) from error
    return uri


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, such as a marker file or model metadata."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
