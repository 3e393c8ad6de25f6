"""Holdout ROC curves and operating points for the logistic regression and k-NN spam models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tallyloom.frames import small_table
from tallyloom.models.cross_validation import (
    LogisticCandidate,
    FeaturePreprocessing,
    knn_predictions,
    logistic_predictions,
)
from tallyloom.models.examples import HOLDOUT_FOLD, MAX_TRAINING_ROWS, LabelledDataset
from tallyloom.operators.cleaning import union_by_name
from tallyloom.operators.joins import GROUP_ROWS, salted_join
from tallyloom.operators.roc import (
    area_under_curve,
    best_f1_threshold,
    point_nearest_threshold,
    first_point_at_tpr,
    roc_curve,
    counts_by_threshold,
)
from tallyloom.plans.spam.emails import KEY, Emails
from tallyloom.plans.spam.training import NEIGHBOURS
from tallyloom.session import run_concurrently
from tallyloom.sources.sinks import write_table
from tallyloom.storage import checkpoint, resolve_output_folder

_GROUP_COLUMNS = ["model"]
_SCORE_SCHEMA = f"model string, {KEY} bigint, label int, probability double"


def _holdout_scores(
    dataset: LabelledDataset, logistic_preprocessing: FeaturePreprocessing
) -> DataFrame:
    scoring_tasks = [
        lambda: logistic_predictions(
            dataset,
            {"logistic": LogisticCandidate(view=logistic_preprocessing)},
            [HOLDOUT_FOLD],
        )[0],
        lambda: knn_predictions(
            dataset, KEY, {"knn": FeaturePreprocessing()}, [HOLDOUT_FOLD], NEIGHBOURS
        ),
    ]
    scores_df = union_by_name(
        run_concurrently(dataset.rows.sparkSession, scoring_tasks)
    )
    return checkpoint(
        scores_df.select(col("candidate").alias("model"), KEY, "label", "probability")
    )


def spam_operating_points(
    spark: SparkSession,
    data_dir: str,
    target_tpr: float = 0.8,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare logistic regression and k-NN on the holdout by AUC, false positive rate and best threshold.

    ``fpr_at_target`` is the false positive rate once spam recall reaches ``target_tpr``, and ``threshold``
    is the decision threshold with the best F1. Training data is capped at about ``max_training_rows`` emails.
    """
    scores_df = _holdout_scores(
        Emails.read(spark, data_dir).examples().bounded(max_training_rows),
        FeaturePreprocessing(),
    )
    counts_by_model = counts_by_threshold(
        scores_df, "label", "probability", _GROUP_COLUMNS
    ).groupBy(_GROUP_COLUMNS)
    summary_df = counts_by_model.agg(
        area_under_curve().alias("auc"),
        first_point_at_tpr(target_tpr)["fpr"].alias("fpr_at_target"),
    )
    return summary_df.join(
        best_f1_threshold(scores_df, "label", "probability", _GROUP_COLUMNS),
        _GROUP_COLUMNS,
        "left",
    )


def spam_model_roc_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each holdout email's ROC point for logistic regression (unscaled features) and k-NN (scaled).

    Also writes both ROC curves. k-NN uses an exact search for the five nearest neighbours over the full
    training set, regardless of size. Returns no rows unless the training data contains both classes.
    """
    labelled_df = Emails.read(spark, data_dir).labelled_vectors()
    if labelled_df.groupBy("label").count().where("count > 1").count() == 2:
        scores_df = _holdout_scores(
            LabelledDataset.split(labelled_df, [KEY], fewest_folds=1),
            FeaturePreprocessing(scaled=False),
        )
    else:
        scores_df = small_table(spark, [], _SCORE_SCHEMA)
    counts_df = checkpoint(
        counts_by_threshold(scores_df, "label", "probability", _GROUP_COLUMNS)
    )
    output_path = resolve_output_folder(spark, output_dir, "spam_model_roc_points")
    write_table(
        roc_curve(counts_df, _GROUP_COLUMNS).orderBy(*_GROUP_COLUMNS, "point_no"),
        f"{output_path}/roc_points",
    )

    best_f1_df = best_f1_threshold(
        scores_df, "label", "probability", _GROUP_COLUMNS
    ).select(*_GROUP_COLUMNS, col("threshold").alias("best"))
    model_metrics = counts_df.join(broadcast(best_f1_df), _GROUP_COLUMNS).groupBy(
        _GROUP_COLUMNS
    )
    model_metrics = model_metrics.agg(
        point_nearest_threshold("best")["threshold"].alias("nearest"),
        area_under_curve().alias("auc"),
    )
    points_df = counts_df.withColumns(
        {"probability": col("threshold"), GROUP_ROWS: expr("negatives + positives")}
    )
    joined_df = salted_join(
        scores_df, points_df, [*_GROUP_COLUMNS, "probability"], KEY, counts=points_df
    ).join(broadcast(model_metrics), _GROUP_COLUMNS)
    return joined_df.selectExpr(
        *scores_df.columns,
        "fpr",
        "tpr",
        "is_corner as on_curve",
        "threshold = nearest as nearest_best_f1",
        "auc",
    )
