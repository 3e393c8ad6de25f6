"""Load happiness files with differing headers and CSV dialects into one table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.session import run_concurrently
from tallyloom.sources.delimited import (
    Layout,
    is_csv_name,
    parse_lines,
    split_off_rejects,
)
from tallyloom.sources.delivery import Delivery, open_delivery
from tallyloom.sources.sinks import write_csv, write_reports, write_table
from tallyloom.storage import exists, resolve_output_folder

YEARS = range(2015, 2025)
SCORE = "happiness_score"
REGION = "regional_indicator"
FACTORS = [
    "gdp_per_capita",
    "social_support",
    "life_expectancy",
    "freedom",
    "generosity",
    "corruption",
]
MERGED_FILE_NAME = "merged_happiness.csv"

YEARLY_LAYOUT = Layout(
    f"country string, {REGION} string, ranking int, "
    + ", ".join(f"{name} double" for name in [SCORE, *FACTORS]),
    # Map the column aliases used in some years to their canonical names.
    synonyms={
        "ladder_score": SCORE,
        "logged_gdp_per_capita": "gdp_per_capita",
        "country_name": "country",
    },
    first_filled=True,
    decimal_marks=".,",
)
WORKSPACE_LAYOUT = replace(
    YEARLY_LAYOUT,
    schema=f"year int, country string, {REGION} string, {SCORE} double, gdp_per_capita double,"
    " social_support double",
    synonyms={**YEARLY_LAYOUT.synonyms, "region": REGION},
)
# Default year for files whose names contain no digits.
UNDATED_YEAR = 2020


def extract_year_from_name(name: Column) -> Column:
    """Parse all digits in a file name as one integer: null on overflow, ``UNDATED_YEAR`` if there are none."""
    digits = regexp_replace(name, "[^0-9]", "")
    return when(digits == "", UNDATED_YEAR).otherwise(digits.try_cast("int"))


def parse_yearly_files(delivery: Delivery) -> tuple[DataFrame, DataFrame]:
    """Parse the ``happiness_YYYY.csv`` files and return the valid rows and rejected lines."""
    year = regexp_extract("file_name", r"\Ahappiness_([0-9]{4})\.csv\z", 1).try_cast(
        "int"
    )
    yearly_files = delivery.catalog.withColumn("year", year).where(
        col("year").between(YEARS[0], YEARS[-1])
    )
    valid_rows, rejected_lines = split_off_rejects(
        parse_lines(delivery.pieces(yearly_files), YEARLY_LAYOUT, ";")
    )
    return (
        valid_rows.select("file_id", "workspace_id", "year", *YEARLY_LAYOUT.columns),
        rejected_lines,
    )


def happiness_yearly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Merge ten years of semicolon-delimited files with decimal commas into one table.

    Writes the merged CSV and quarantines rejected lines. Both outputs are overwritten on each run, so
    retries are idempotent. A ``files_dir`` with no valid rows never overwrites an existing merged CSV.
    """
    output_path = resolve_output_folder(spark, output_dir, "happiness_yearly_load")
    valid_rows, rejected_lines = parse_yearly_files(
        open_delivery(spark, data_dir, files_dir, "yearly")
    )
    if (
        files_dir
        and exists(spark, f"{output_path}/{MERGED_FILE_NAME}")
        and valid_rows.isEmpty()
    ):
        raise ValueError(
            f"No happiness_YYYY.csv below {files_dir} holds a row; {MERGED_FILE_NAME} is left as it is."
        )
    write_tasks = [
        partial(write_csv, valid_rows, f"{output_path}/{MERGED_FILE_NAME}"),
        partial(write_table, rejected_lines, f"{output_path}/rejected_lines"),
    ]
    run_concurrently(spark, write_tasks)
    return valid_rows


def happiness_fallback_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load each workspace from its merged file, falling back to its yearly folder, then its resource files.

    Files outside any folder are treated as yearly files, except for the merged file. A row's ``year`` takes
    precedence over the year in the file name. Writes the rejected lines, and the workspaces that produced
    no rows along with their selected source.
    """
    delivery = open_delivery(spark, data_dir, files_dir)
    name, source = col("file_name"), col("source")
    folder = coalesce(
        "folder", when(name == MERGED_FILE_NAME, "outputs").otherwise("yearly")
    )
    source_priority = (
        when((folder == "outputs") & (name == MERGED_FILE_NAME), 0)
        .when(folder == "yearly", 1)
        .when(
            (folder == "resources") & name.rlike("(?i)happiness") & is_csv_name(name), 2
        )
    )
    source_names = lit(["merged", "yearly", "resources"])
    workspace_sources = delivery.catalog.groupBy("workspace_id").agg(
        get(source_names, F.min(source_priority)).alias("source")
    )
    candidate_files = delivery.catalog.where(is_csv_name(name)).withColumn(
        "source", get(source_names, source_priority)
    )
    selected_files = lookup_join(
        candidate_files, workspace_sources, ["workspace_id", "source"], "file_id"
    )
    separator = when(source == "yearly", ";").otherwise(",")
    valid_rows, rejected_lines = split_off_rejects(
        parse_lines(delivery.pieces(selected_files), WORKSPACE_LAYOUT, separator)
    )
    loaded_workspaces = valid_rows.select("workspace_id").distinct()
    write_reports(
        spark,
        resolve_output_folder(spark, output_dir, "happiness_fallback_load"),
        rejected_lines=rejected_lines,
        workspaces_without_data=workspace_sources.join(
            loaded_workspaces, "workspace_id", "left_anti"
        ),
    )

    rows_with_year = valid_rows.withColumn(
        "year", coalesce("year", when(source != "merged", extract_year_from_name(name)))
    )
    return rows_with_year.select(
        "workspace_id", "source", "file_id", *WORKSPACE_LAYOUT.columns
    )
