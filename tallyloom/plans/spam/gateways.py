"""Evaluate the spam scores logged by external mail gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyloom.frames import broadcast_if_small
from tallyloom.operators.roc import (
    area_under_curve,
    best_f1_threshold,
    point_nearest_threshold,
    first_point_at_tpr,
    roc_curve,
    counts_by_threshold,
)
from tallyloom.sources.tables import read_table

_GROUP_COLUMNS = ["gateway"]


def _read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "email_labels").where(col("gateway").isNotNull())


def _gateway_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_threshold(
        _read_logged_scores(spark, data_dir), "label", "gateway_score", _GROUP_COLUMNS
    )


def gateway_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each gateway's spam scores."""
    return roc_curve(_gateway_threshold_counts(spark, data_dir), _GROUP_COLUMNS)


def gateway_auc_summary(
    spark: SparkSession, data_dir: str, target_tpr: float = 0.8
) -> DataFrame:
    """Compare gateways by exact AUC and by false positive rate once spam recall reaches ``target_tpr``."""
    summary_df = (
        _gateway_threshold_counts(spark, data_dir)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.sum("positives").alias("n_spam"),
            F.sum("negatives").alias("n_ham"),
            area_under_curve().alias("auc"),
            first_point_at_tpr(target_tpr).alias("point"),
        )
    )
    return summary_df.select(*_GROUP_COLUMNS, "n_spam", "n_ham", "auc", "point.*")


def gateway_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gateway's decision threshold with the best F1, and the ROC point nearest to it."""
    best_f1_df = best_f1_threshold(
        _read_logged_scores(spark, data_dir), "label", "gateway_score", _GROUP_COLUMNS
    )
    thresholds_df = best_f1_df.select(
        *_GROUP_COLUMNS, struct("threshold", "f1", "tpr", "fpr").alias("best")
    )
    nearest_points_df = (
        _gateway_threshold_counts(spark, data_dir)
        .join(broadcast_if_small(thresholds_df), _GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS, "best")
        .agg(point_nearest_threshold(col("best.threshold")).alias("roc"))
    )
    roc_cols = (
        col(f"roc.{name}").alias(f"roc_{name}") for name in ("threshold", "tpr", "fpr")
    )
    return nearest_points_df.select(*_GROUP_COLUMNS, "best.*", *roc_cols)
