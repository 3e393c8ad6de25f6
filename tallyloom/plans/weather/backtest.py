"""Backtest the running-day model's recommendations against observed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyloom.functions.arrays import is_finite_vector
from tallyloom.operators.cleaning import rule_label
from tallyloom.operators.roc import roc_auc
from tallyloom.plans.weather.archive import MEASURES
from tallyloom.plans.weather.forecasts import (
    GOOD_RUNNING_DAY_RULES,
    load_distinct_forecasts,
    load_forecasts_with_outcomes,
)
from tallyloom.plans.weather.running_model import (
    load_running_model,
    train_running_model,
    add_predictions,
)
from tallyloom.sources.sinks import write_table
from tallyloom.storage import checkpoint, resolve_output_folder


def running_verdict_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cautious_above: float = 0.65,
) -> DataFrame:
    """Count false positives and false negatives per lead time for the rule baseline and the saved model.

    Evaluates the model at its default threshold and at ``cautious_above``. Also writes the forecasts that
    the model recommends but the rule rejects. If ``model_dir`` is omitted, a model is trained and saved first.
    """
    output_path = resolve_output_folder(spark, output_dir, "running_verdict_backtest")
    model = load_running_model(
        spark, model_dir or train_running_model(spark, data_dir, output_path).model_dir
    )
    policies = {
        "rule": col("meets_rule") == 1,
        "model": col("verdict") == "good",
        "cautious": col("probability") > cautious_above,
    }

    def score_forecasts(forecasts_df: DataFrame) -> DataFrame:
        return rule_label(
            add_predictions(forecasts_df, model).where("scorable"),
            GOOD_RUNNING_DAY_RULES,
            "meets_rule",
        )

    violations_df = score_forecasts(load_distinct_forecasts(spark, data_dir)).where(
        policies["model"] & ~policies["rule"]
    )
    report_cols = [
        "forecast_id",
        "location_id",
        "forecast_date",
        *MEASURES,
        "probability",
    ]
    write_table(
        violations_df.select(report_cols), f"{output_path}/recommended_against_rule"
    )

    eval_df = score_forecasts(
        load_forecasts_with_outcomes(spark, data_dir).where(
            is_finite_vector("observed", len(MEASURES))
        )
    )
    eval_df = checkpoint(
        eval_df.select("lead_days", "label", "meets_rule", "verdict", "probability")
    )
    is_good_day = col("label") == 1
    error_aggs = (
        count_if(condition).alias(f"{policy_name}_{error_type}")
        for policy_name, is_recommended in policies.items()
        for error_type, condition in (
            ("false_good", is_recommended & ~is_good_day),
            ("missed", is_good_day & ~is_recommended),
        )
    )
    counts_df = eval_df.groupBy("lead_days").agg(
        count("*").alias("n"), count_if(is_good_day).alias("n_good"), *error_aggs
    )
    return counts_df.join(
        roc_auc(eval_df, "label", "probability", ["lead_days"]), "lead_days", "left"
    )
