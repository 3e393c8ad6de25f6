"""Load a multiline CSV file that is too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.quoted_csv import read_quoted_csv


def csv_multiline_load(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "pages.csv",
    schema: str | None = None,
    separator: str = ",",
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Load a large CSV file in parallel, preserving quoted line breaks and numbering records in file order.

    Each row contains ``row_no``, the record's ``first_line`` and the file's columns. Column types are inferred
    unless ``schema`` is provided. A file that ends inside a quoted field is rejected. A malformed record fails
    the job unless ``quarantine_dir`` is set, in which case it is written there with its rejection reason.
    """
    records = read_quoted_csv(
        spark, f"{data_dir}/{file_name}", separator, schema, quarantine_dir
    )
    return records.select("row_no", "first_line", "fields.*")
