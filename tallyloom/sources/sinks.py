"""Writers for result tables, reports and CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyloom.operators.cleaning import nans_to_nulls
from tallyloom.session import run_concurrently
from tallyloom.storage import glob

log = logging.getLogger(__name__)

# Use standard quoting and preserve whitespace so that any text survives a round trip.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable on read, so cap the file size.
_CSV_ROWS_PER_FILE = 1_000_000


def _create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than previous Spark output."""
    spark = rows.sparkSession
    if set(glob(spark, f"{path}/[^_.]*")) - set(glob(spark, f"{path}/part-*")):
        raise FileExistsError(
            f"{path} holds files that no earlier run wrote; choose another output folder."
        )
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    _create_overwrite_writer(rows, path).parquet(path)
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_reports(
    spark: SparkSession, folder: str, **reports: DataFrame | Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write the named reports under ``folder`` concurrently and return the persisted tables.

    Pass a callable for any report whose construction triggers Spark jobs, so those jobs also run concurrently.
    """

    def write_report(name: str) -> DataFrame:
        report = reports[name]
        return write_table(
            report if isinstance(report, DataFrame) else report(), f"{folder}/{name}"
        )

    return dict(
        zip(
            reports,
            run_concurrently(spark, (partial(write_report, name) for name in reports)),
        )
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite the JSON Lines folder at ``path``."""
    _create_overwrite_writer(rows, path).json(path)
    log.info("Wrote %s", path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Nulls, NaNs and empty strings are written as empty fields."""
    writer = _create_overwrite_writer(nans_to_nulls(rows), path).options(**_CSV_DIALECT)
    writer.option("maxRecordsPerFile", _CSV_ROWS_PER_FILE).csv(path, emptyValue="")
    log.info("Wrote %s", path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export written by :func:`write_csv`, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
