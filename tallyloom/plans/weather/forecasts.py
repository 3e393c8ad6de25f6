"""Label, summarise and evaluate weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, datediff, inline, lit, trunc

from tallyloom.frames import split_by_group_size, repartition_if_small
from tallyloom.functions.arrays import to_double_array
from tallyloom.functions.dates import format_timestamp
from tallyloom.functions.numeric import snap_to_zero, celsius_to_fahrenheit
from tallyloom.operators.cleaning import Rule, rule_label, stack_columns, union_by_name
from tallyloom.operators.metrics import regression_metrics
from tallyloom.operators.profile import (
    DESCRIBE_STATS,
    approximate_describe,
    class_balance,
    describe_columns,
)
from tallyloom.plans.weather.archive import (
    ARCHIVE_KEY,
    MEASURES,
    latest_readings,
    read_weather_responses,
    unfold_replies,
)
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint, resolve_output_folder

# A day is good for running when it is mild, frost-free, nearly dry and not too windy.
GOOD_RUNNING_DAY_RULES = (
    Rule("temperature_2m_max", ">=", 7),
    Rule("temperature_2m_max", "<=", 26),
    Rule("temperature_2m_min", ">=", 0),
    Rule("precipitation_sum", "<", 3),
    Rule("wind_speed_10m_max", "<", 30),
)


def load_distinct_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forecasts, deduplicated by ``forecast_id``."""
    splits = split_by_group_size(
        read_table(spark, data_dir, "weather_forecasts"), ["forecast_id"]
    )
    return union_by_name(
        split_df.dropDuplicates(["forecast_id"]) for split_df in splits
    )


def running_day_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label forecasts using the running-day rules, adding the high in Fahrenheit and a formatted issue time.

    Writes the labelled days and the count and proportion of each class.
    """
    forecasts_df = rule_label(
        load_distinct_forecasts(spark, data_dir),
        GOOD_RUNNING_DAY_RULES,
        "good_for_running",
    )
    labelled_df = forecasts_df.select(
        "forecast_id",
        "location_id",
        "forecast_date",
        "good_for_running",
        celsius_to_fahrenheit("temperature_2m_max").alias("max_fahrenheit"),
        format_timestamp("issued_at").alias("issued_text"),
    )
    output_path = resolve_output_folder(spark, output_dir, "running_day_labels")
    saved_df = write_table(labelled_df, f"{output_path}/labelled_days")
    write_table(
        class_balance(saved_df, "good_for_running"), f"{output_path}/class_balance"
    )
    return saved_df


def measure_summary_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean, median, standard deviation and mode, excluding missing values."""
    forecasts_df = read_table(spark, data_dir, "weather_forecasts")
    return describe_columns(forecasts_df, MEASURES, label="measure").selectExpr(
        "measure", "n", "n_missing as n_dropped", "mean", "median", "std", "mode"
    )


def location_weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each forecast measure per location, with exact quartiles."""
    forecasts_df = checkpoint(
        load_distinct_forecasts(spark, data_dir).select("location_id", *MEASURES)
    )
    return describe_columns(forecasts_df, MEASURES, ["location_id"], "measure").select(
        "location_id",
        "measure",
        "n",
        *(snap_to_zero(stat).alias(stat) for stat in DESCRIBE_STATS),
    )


def approx_forecast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures per month in one pass, with approximate quartiles and location counts."""
    forecasts_df = repartition_if_small(
        read_table(spark, data_dir, "weather_forecasts")
    )
    monthly_df = forecasts_df.withColumn("month", trunc("forecast_date", "month"))
    unpivoted_df = stack_columns(
        monthly_df, MEASURES, ["month", "location_id"], "measure"
    )
    profile_df = approximate_describe(
        unpivoted_df, "value", ["month", "measure"], distinct="location_id"
    )
    return profile_df.withColumnRenamed("n_distinct", "n_locations")


def load_forecasts_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to readings, adding ``lead_days``, the ``observed`` measures and their rule-based ``label``."""
    readings_df = latest_readings(
        unfold_replies(read_weather_responses(spark, data_dir)).where(
            col("reason").isNull()
        )
    )
    observed_df = rule_label(readings_df, GOOD_RUNNING_DAY_RULES).select(
        *ARCHIVE_KEY, to_double_array(MEASURES).alias("observed"), "label"
    )
    lead_days = datediff("forecast_date", col("issued_at").cast("date"))
    forecasts_df = load_distinct_forecasts(spark, data_dir).withColumns(
        {"day": col("forecast_date"), "lead_days": lead_days}
    )
    return forecasts_df.join(observed_df, ARCHIVE_KEY)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast RMSE and R2 against observed weather for each lead time and measure."""
    zipped_measures = arrays_zip(
        lit(MEASURES).alias("measure"),
        "observed",
        to_double_array(MEASURES).alias("predicted"),
    )
    eval_df = load_forecasts_with_outcomes(spark, data_dir).select(
        "lead_days", inline(zipped_measures)
    )
    return regression_metrics(
        eval_df, "observed", "predicted", ["lead_days", "measure"]
    ).drop("mse")
