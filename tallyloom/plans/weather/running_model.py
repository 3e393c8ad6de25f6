"""Train the running-weather classifier and use it to score forecasts in a separate run."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, get, lit

from tallyloom.frames import small_table
from tallyloom.functions.numeric import all_finite
from tallyloom.models.examples import LabelledDataset
from tallyloom.models.persistence import SavedModel
from tallyloom.models.selection import SearchResult, search_penalty
from tallyloom.operators.cleaning import assemble_features, rule_label
from tallyloom.operators.metrics import classification_report, outcome_counts
from tallyloom.operators.profile import class_balance, describe_columns
from tallyloom.operators.roc import roc_curve, counts_by_threshold
from tallyloom.plans.weather.archive import (
    ARCHIVE_KEY,
    COORDINATES,
    MEASURES,
    load_latest_readings,
    read_weather_responses,
)
from tallyloom.plans.weather.forecasts import (
    GOOD_RUNNING_DAY_RULES,
    load_distinct_forecasts,
)
from tallyloom.sources.sinks import write_reports
from tallyloom.storage import resolve_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The model saved at ``model_dir``, with its training data and hyperparameter search results."""

    model_dir: str
    saved: SavedModel
    days: DataFrame
    examples: LabelledDataset
    search: SearchResult


def train_running_model(
    spark: SparkSession, data_dir: str, folder: str
) -> TrainingResult:
    """Tune regularization by cross-validated AUC, refit the best model and save it under ``folder``."""
    readings_df = load_latest_readings(
        read_weather_responses(spark, data_dir), f"{folder}/set_aside"
    )
    days_df = rule_label(
        readings_df.where(all_finite(MEASURES)), GOOD_RUNNING_DAY_RULES
    )
    labelled_df = assemble_features(days_df, MEASURES).select(
        *ARCHIVE_KEY, "features", "label"
    )
    dataset = LabelledDataset.split(labelled_df, ARCHIVE_KEY)
    search_result, model = search_penalty(dataset)
    saved_model = SavedModel.of(
        spark,
        model,
        MEASURES,
        best_c=float(search_result.standings[0].candidate),
        test_auc=search_result.test_auc,
        locations=_summarize_location_coverage(days_df),
        label_rules=[str(rule) for rule in GOOD_RUNNING_DAY_RULES],
    )
    saved_model = replace(
        saved_model,
        tables={
            "locations": days_df.select("location_id", "city", *COORDINATES).distinct()
        },
    )
    saved_model.save(spark, f"{folder}/model")
    return TrainingResult(
        f"{folder}/model", saved_model, days_df, dataset, search_result
    )


def _summarize_location_coverage(days_df: DataFrame) -> dict:
    """Return the number of distinct locations and the range of each coordinate."""
    ranges = (
        array(F.min(name), F.max(name)).alias(f"{name}_range") for name in COORDINATES
    )
    return (
        days_df.agg(count_distinct("location_id").alias("count"), *ranges)
        .first()
        .asDict()
    )


def weather_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, tune, evaluate and save the running-weather classifier from raw weather API responses.

    Returns the hyperparameter search results. Also writes summary statistics, the class balance,
    and the classification report and ROC curve for the holdout set.
    """
    folder = resolve_output_folder(spark, output_dir, "weather_model_training")
    result = train_running_model(spark, data_dir, folder)
    holdout_df = result.saved.model.transform(result.examples.scored_rows())
    reports = write_reports(
        spark,
        folder,
        holdout_roc=lambda: roc_curve(
            counts_by_threshold(holdout_df, "label", "probability")
        ),
        measure_summary=lambda: describe_columns(
            result.days, MEASURES, label="measure"
        ),
        class_balance=lambda: class_balance(result.days, "label"),
        holdout_report=lambda: classification_report(
            outcome_counts(holdout_df, "label", "predicted")
        ),
    )

    n_good = sum(row.n for row in reports["class_balance"].where("label = 1").collect())
    return result.search.table(result.examples).selectExpr(
        "double(candidate) as c",
        "n_train",
        "n_test",
        f"{n_good}L as n_good",
        "cv_auc_mean",
        "cv_auc_std",
        "rank = 1 as is_best",
        "test_auc",
    )


def load_running_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Validate and load the saved model, logging its features and test AUC."""
    saved_model = SavedModel.load(spark, model_dir)
    log.info(
        "Model features: %(features)s; test AUC: %(test_auc)s", saved_model.metadata
    )
    return saved_model


def add_predictions(forecasts_df: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Add ``scorable``, the ``probability`` of a good day and the ``verdict`` 'good' or 'skip'."""
    verdict = get(lit(["skip", "good"]), "predicted")
    return (
        saved_model.score(forecasts_df).withColumn("verdict", verdict).drop("predicted")
    )


def weather_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify each forecast as 'good' or 'skip' with the saved model, and write the predictions.

    The model is always loaded from the files at ``model_dir``. If ``model_dir`` is not provided, a
    model is trained and saved first.
    """
    folder = resolve_output_folder(spark, output_dir, "weather_forecast_scoring")
    model_dir = model_dir or train_running_model(spark, data_dir, folder).model_dir
    saved_model = load_running_model(spark, model_dir)
    predictions_df = add_predictions(
        load_distinct_forecasts(spark, data_dir), saved_model
    ).select(
        "forecast_id",
        "location_id",
        "forecast_date",
        "scorable",
        "probability",
        "verdict",
    )
    metadata_rows = [
        (model_dir, saved_model.metadata["features"], saved_model.metadata["test_auc"])
    ]
    metadata_df = small_table(
        spark, metadata_rows, "path string, features array<string>, test_auc double"
    )
    return write_reports(
        spark, folder, verdicts=predictions_df, model_used=metadata_df
    )["verdicts"]
