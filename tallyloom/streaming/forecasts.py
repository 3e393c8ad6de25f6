"""Streaming job that scores incoming weather forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.weather.running_model import (
    load_running_model,
    train_running_model,
    add_predictions,
)
from tallyloom.sources.keyed_table import KeyedTable, month_partition
from tallyloom.sources.tables import stream_table
from tallyloom.storage import resolve_output_folder
from tallyloom.streaming.batches import process_available_batches

VERDICT_KEY = ["location_id", "forecast_date"]
VERDICT_SCHEMA = """
    location_id bigint, forecast_date date, forecast_id bigint, issued_at timestamp_ntz,
    probability double, verdict string"""


def stream_forecast_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming forecasts with the saved model and upsert the latest verdict per location and forecast date.

    If ``model_dir`` is not provided, a model is trained and saved first.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_forecast_verdicts")
    model_dir = model_dir or train_running_model(spark, data_dir, folder).model_dir
    model = load_running_model(spark, model_dir)
    keep_latest = partial(
        latest_per_key, key=VERDICT_KEY, version=["issued_at", "forecast_id"]
    )
    table = KeyedTable(
        spark,
        f"{folder}/verdicts",
        VERDICT_SCHEMA,
        VERDICT_KEY,
        month_partition("forecast_date"),
        keep_latest,
    )
    scored_df = add_predictions(
        stream_table(spark, data_dir, "weather_forecasts"), model
    ).where("scorable")
    process_available_batches(
        scored_df.select(table.columns),
        folder,
        lambda batch_df, batch_no: table.upsert(batch_df, str(batch_no)),
    )
    return table.read()
