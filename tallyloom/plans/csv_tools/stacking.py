"""Union all CSV files in a folder by column name, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tallyloom.frames import with_columns_computed_once
from tallyloom.functions.numeric import parse_decimal
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import latest_per_key, collect_ordered_list
from tallyloom.operators.running import with_row_number
from tallyloom.plans.happiness.loading import WORKSPACE_LAYOUT, extract_year_from_name
from tallyloom.sources.delimited import file_lines, is_accepted, is_csv_name
from tallyloom.sources.delivery import Delivery
from tallyloom.sources.folders import summarize_names
from tallyloom.sources.sinks import write_reports, write_table
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint, resolve_output_folder

_FOLDER_KEY = ["workspace_id", "folder"]
_FILE_KEY = [*_FOLDER_KEY, "file_name"]


def read_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest delivery of each file, keyed by workspace, folder and file name."""
    return latest_per_key(
        read_table(spark, data_dir, "csv_files"), _FILE_KEY, ["delivered_at", "file_id"]
    )


def csv_folder_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    folder: str | None = None,
    encoded_names: bool = False,
) -> DataFrame:
    """Union each folder's CSV files by column name, retaining all files and columns.

    ``files_dir`` may be a flat folder with any name or a directory tree. ``folder`` filters by ``name`` or
    ``workspace_id/name``. Writes each folder's shape, the files that produced no rows and the rejected
    lines. If there is only one folder, it is also written in wide format as ``stacked_table``.
    """
    if files_dir:
        dir_name = files_dir.rstrip("/").rpartition("/")[2]
        delivery = Delivery.from_folder(
            spark, files_dir, loose_folder=dir_name, encoded_names=encoded_names
        )
    else:
        delivery = Delivery.from_table(checkpoint(read_latest_files(spark, data_dir)))
    selected_files = csv_files = delivery.catalog.where(is_csv_name(col("file_name")))
    if folder:
        selected_files = csv_files.where(
            lit(folder).isin(col("folder"), concat_ws("/", *_FOLDER_KEY))
        )
    if (folder or files_dir) and selected_files.isEmpty():
        available_folders = summarize_names(
            csv_files.select(concat_ws("/", *_FOLDER_KEY).alias("name"))
        )
        raise FileNotFoundError(
            f"The folder {folder or files_dir} is missing or has no CSV file; these do: {available_folders}."
        )

    lines = file_lines(delivery.pieces(selected_files))
    normalised_names = WORKSPACE_LAYOUT.harmonised(col("names")).alias("names")
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    lines = lines.select(
        *_FILE_KEY,
        "piece",
        "line_no",
        normalised_names,
        "fields",
        "reason",
        rejected_line,
        is_accepted().alias("kept"),
    )
    lines = checkpoint(lines)
    file_stats = checkpoint(
        lines.groupBy(*_FILE_KEY, "names").agg(count_if("kept").alias("n_rows"))
    )
    file_stats = (
        selected_files.select(_FILE_KEY)
        .join(file_stats, _FILE_KEY, "left")
        .fillna({"n_rows": 0})
    )

    output_path = resolve_output_folder(spark, output_dir, "csv_folder_stack")
    folder_shapes = write_reports(
        spark,
        output_path,
        folder_shapes=_summarise_folders(file_stats),
        files_without_rows=file_stats.where("n_rows = 0").select(_FILE_KEY),
        rejected_lines=lines.where(col("reason").isNotNull()).select(
            *_FILE_KEY, "line", "reason"
        ),
    )["folder_shapes"]
    stacked_rows = _stack_lines(lines.where("kept"), folder_shapes)
    if len(shape_rows := folder_shapes.take(2)) == 1 and shape_rows[0].column_names:
        write_table(
            to_wide_table(stacked_rows, shape_rows[0].column_names),
            f"{output_path}/stacked_table",
        )
    return stacked_rows


def to_wide_table(stacked_rows: DataFrame, column_names: list[str]) -> DataFrame:
    """Convert one folder's rows to a wide table ordered by ``row_no``. All-numeric columns become doubles."""
    numeric_checks = (
        expr(f"count(numbers[{i}]) = count(cells[{i}])")
        for i in range(len(column_names))
    )
    numeric_flags = stacked_rows.agg(*numeric_checks).first()
    columns = (
        col("numbers" if is_numeric else "cells")[i]
        for i, is_numeric in enumerate(numeric_flags)
    )
    return stacked_rows.orderBy("row_no").select(*columns).toDF(*column_names)


def _summarise_folders(file_stats: DataFrame) -> DataFrame:
    """Return each folder's file, row and column counts, and its ``column_names`` in first-seen order."""
    headers = file_stats.select(
        *_FILE_KEY, posexplode("names").alias("position", "name")
    )
    first_seen = headers.groupBy(*_FOLDER_KEY, "name").agg(
        F.min(struct("file_name", "position")).alias("rank")
    )
    folder_columns = first_seen.groupBy(_FOLDER_KEY).agg(
        collect_ordered_list("name").alias("column_names")
    )
    folder_counts = file_stats.groupBy(_FOLDER_KEY).agg(
        count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )
    column_names = coalesce("column_names", array())
    return folder_counts.join(folder_columns, _FOLDER_KEY, "left").withColumns(
        {"column_names": column_names, "n_columns": array_size(column_names)}
    )


def _stack_lines(lines: DataFrame, folder_shapes: DataFrame) -> DataFrame:
    numbered_lines = checkpoint(
        with_row_number(lines, ["file_name", "piece", "line_no"], _FOLDER_KEY)
    )
    joined_lines = lookup_join(
        numbered_lines,
        folder_shapes.select(*_FOLDER_KEY, "column_names"),
        _FOLDER_KEY,
        "position",
    )
    populated_columns = expr(
        "zip_with(names, fields, (name, cell) -> if(cell != '', name, null))"
    )
    joined_lines = with_columns_computed_once(joined_lines, filled=populated_columns)
    cells = expr(
        "transform(column_names, name -> get(fields, int(array_position(filled, name)) - 1))"
    )
    return with_columns_computed_once(joined_lines, cells=cells).select(
        *_FOLDER_KEY,
        (col("position") - 1).alias("row_no"),
        "file_name",
        extract_year_from_name(col("file_name")).alias("file_year"),
        "column_names",
        "cells",
        transform("cells", lambda cell: parse_decimal(cell, ".,")).alias("numbers"),
    )
