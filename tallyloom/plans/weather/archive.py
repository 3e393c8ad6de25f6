"""Parse stored weather API responses into typed daily readings and upsert them into an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyloom.frames import repartition_if_small
from tallyloom.operators.ranking import latest_per_key
from tallyloom.sources.arrivals import iter_unmerged_batches
from tallyloom.sources.columnar_json import parse_daily_series
from tallyloom.sources.keyed_table import KeyedTable, month_partition
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint, resolve_output_folder

MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
]
COORDINATES = ["latitude", "longitude"]
ARCHIVE_KEY = ["location_id", "day"]
ARCHIVE_SCHEMA = f"""
    location_id bigint, day date, payload_id bigint, fetched_at timestamp_ntz, position int,
    {", ".join(f"{name} double" for name in MEASURES)}"""

_VERSION = ["fetched_at", "payload_id", "position"]


def read_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored weather API responses."""
    return read_table(spark, data_dir, "weather_payloads")


def unfold_replies(replies: DataFrame) -> DataFrame:
    """Explode each response into one row per day, setting ``reason`` on invalid rows."""
    return parse_daily_series(repartition_if_small(replies), MEASURES, COORDINATES)


def load_readings(replies: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid readings, writing failed responses and rows without a date to ``quarantine_path``."""
    return _quarantine_invalid_rows(
        checkpoint(unfold_replies(replies)), quarantine_path
    )


def load_latest_readings(replies: DataFrame, quarantine_path: str) -> DataFrame:
    """Combine :func:`load_readings` and :func:`latest_readings` without materialising superseded readings."""
    # Give each invalid row a unique key so it survives the deduplication shuffle and no response is parsed twice.
    invalid_row_key = when(col("reason").isNotNull(), struct("payload_id", "position"))
    latest_df = latest_per_key(
        unfold_replies(replies).withColumn("own", invalid_row_key),
        [*ARCHIVE_KEY, "own"],
        _VERSION,
    )
    return _quarantine_invalid_rows(checkpoint(latest_df.drop("own")), quarantine_path)


def _quarantine_invalid_rows(rows: DataFrame, quarantine_path: str) -> DataFrame:
    is_invalid = col("reason").isNotNull()
    invalid_df = rows.where(is_invalid).select(
        "payload_id", "location_id", "position", "reason"
    )
    write_table(invalid_df, quarantine_path)
    return rows.where(~is_invalid).drop("reason")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each location and day, without merging values across versions."""
    return latest_per_key(readings, ARCHIVE_KEY, _VERSION)


def get_archive_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of :func:`latest_readings`, partitioned by month and bucketed by location."""
    return KeyedTable(
        spark,
        path,
        ARCHIVE_SCHEMA,
        ARCHIVE_KEY,
        month_partition("day"),
        latest_readings,
        ["location_id"],
    )


def weather_days_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each response's parallel JSON arrays into one typed row per day, quarantining invalid rows."""
    output_path = resolve_output_folder(spark, output_dir, "weather_days_load")
    readings_df = load_readings(
        read_weather_responses(spark, data_dir), f"{output_path}/set_aside"
    )
    return readings_df.select(
        "payload_id", "position", "location_id", "city", *COORDINATES, "day", *MEASURES
    )


def weather_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert overlapping and late-arriving responses into the daily archive in batches.

    A rerun resumes where the previous run stopped and parses only new responses.
    """
    output_path = resolve_output_folder(spark, output_dir, "weather_archive_merge")
    archive = get_archive_table(spark, f"{output_path}/archive")
    for batch_name, batch_df in iter_unmerged_batches(
        archive, read_weather_responses(spark, data_dir), "payload_id", batches
    ):
        archive.upsert(
            load_readings(batch_df, f"{output_path}/set_aside/batch={batch_name}"),
            batch_name,
        )
    return archive.read().drop("position")
