"""Cleaning, export and upsert jobs for the country panel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, upper

from tallyloom.functions.text import strip_to_null, strip
from tallyloom.operators.cleaning import drop_columns, nans_to_nulls, replace_values
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.happiness.loading import FACTORS, REGION, SCORE
from tallyloom.sources.arrivals import iter_unmerged_batches
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.sinks import read_csv_export, write_csv, write_table
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.storage import resolve_output_folder

RENAMED_REGIONS = {"Velmoria": "Inner Velmoria"}
PANEL_KEY = ["country", "year"]


def panel_names_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim country names, add upper- and lowercase variants, and rename regions by exact match."""
    panel_df = replace_values(
        read_table(spark, data_dir, "happiness_panel"), REGION, RENAMED_REGIONS
    )
    country = strip("country")
    return panel_df.select(
        "row_id",
        country.alias("country_clean"),
        upper(country).alias("country_upper"),
        lower(country).alias("country_lower"),
        col(REGION).alias("region"),
    )


def panel_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel to CSV and read the export back as a DataFrame."""
    panel_df = drop_columns(
        read_table(spark, data_dir, "happiness_panel"), ["published_at"]
    )
    path = f"{resolve_output_folder(spark, output_dir, 'panel_csv_export')}/panel.csv"
    write_csv(panel_df, path)
    return read_csv_export(spark, path, panel_df.schema)


def open_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores the latest published row for each country and year."""
    deduplicate = partial(
        latest_per_key, key=PANEL_KEY, version=["published_at", "row_id"]
    )
    return KeyedTable(
        spark, path, SCHEMAS["happiness_panel"], PANEL_KEY, col("year"), deduplicate
    )


def panel_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert revised and late-arriving rows into the panel table in batches.

    Rows missing a country or year are quarantined. A rerun resumes where the previous run stopped
    and processes only new rows.
    """
    output_path = resolve_output_folder(spark, output_dir, "panel_revision_upsert")
    panel_df = read_table(spark, data_dir, "happiness_panel")
    has_key = strip_to_null("country").isNotNull() & col("year").isNotNull()
    table = open_panel_table(spark, f"{output_path}/panel")
    for batch_name, batch_df in iter_unmerged_batches(
        table, panel_df, "row_id", batches
    ):
        write_table(
            batch_df.where(~has_key),
            f"{output_path}/rows_without_key/batch={batch_name}",
        )
        table.upsert(
            nans_to_nulls(
                batch_df.where(has_key).withColumn("country", strip("country"))
            ),
            batch_name,
        )
    return table.read().select(
        *PANEL_KEY, "row_id", "published_at", REGION, "ranking", SCORE, *FACTORS
    )
