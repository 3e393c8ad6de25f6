"""Predict final grades with least-squares regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.frames import small_table
from tallyloom.functions.numeric import snap_to_zero
from tallyloom.models.linear import LinearModel, fit_least_squares, simple_regression
from tallyloom.operators.charts import box_stats, histogram
from tallyloom.operators.cleaning import (
    assemble_features,
    drop_missing,
    encode_binary,
    filter_rows,
    stack_columns,
)
from tallyloom.operators.metrics import predicted_vs_actual, regression_metrics
from tallyloom.operators.profile import table_profile
from tallyloom.operators.splits import train_test_split
from tallyloom.plans.grades.exploration import (
    GRADE_STEPS,
    SAT_THE_EXAM,
    enrolled_students,
    grade_filter_audit,
    grade_target_correlations,
    students,
)
from tallyloom.sources.sinks import write_reports
from tallyloom.storage import checkpoint, resolve_output_folder

# Maps each binary categorical column to the value encoded as 1.
POSITIVE_VALUES = {
    "sex": "M",
    "schoolsup": "yes",
    "internet": "yes",
    "higher": "yes",
    "activities": "yes",
}
# Features of the full model, in feature-vector order.
FULL_FEATURES = tuple(
    "failures medu fedu studytime higher schoolsup internet sex freetime activities traveltime".split()
)
FEATURE_SETS = {
    "baseline": ("failures",),
    "full": FULL_FEATURES,
    "with_g1": (*FULL_FEATURES, "g1"),
}


def prepare_students(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter to students who took the exam, encode binary columns and drop rows with missing features."""
    return drop_missing(
        encode_binary(filter_rows(df, [SAT_THE_EXAM]), POSITIVE_VALUES), features
    )


def grade_feature_vectors(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Select, clean and encode student columns into ordered feature vectors.

    Raises an error for unknown column names.
    """
    vectors = assemble_features(
        prepare_students(students(spark, data_dir), features), features
    )
    return vectors.selectExpr("student_id", "features", "double(g3) as target")


def student_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to a reproducible random 80/20 train/test split with exact sizes."""
    split_students = train_test_split(
        students(spark, data_dir).select("student_id"), ["student_id"]
    )
    return split_students.select("student_id", "side", "n_train", "n_test")


def school_failure_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress final grade on past failures per school, and predict the grade at one and three failures."""
    exam_takers = filter_rows(enrolled_students(spark, data_dir), [SAT_THE_EXAM])
    slope = col("slope")
    intercept = col("intercept")
    estimates = {"slope": slope, "intercept": intercept}
    estimates |= {
        f"predicted_at_{failures}": intercept + failures * slope for failures in (1, 3)
    }
    regressions = simple_regression(exam_takers, "failures", "g3", ["school_id"])
    return regressions.withColumns(
        {name: snap_to_zero(estimate) for name, estimate in estimates.items()}
    )


def _fit_and_predict(
    all_students: DataFrame,
) -> tuple[Mapping[str, LinearModel], DataFrame]:
    """Return the fitted models and the train and test rows with one prediction column per model."""
    features = FEATURE_SETS["with_g1"]
    prepared_students = prepare_students(all_students, features).select(
        "student_id", *features, "g3"
    )
    split_students = checkpoint(train_test_split(prepared_students, ["student_id"]))
    models = fit_least_squares(
        split_students.where("side = 'train'"), FEATURE_SETS, "g3"
    )
    if not models:
        return models, split_students.limit(0).withColumns(
            dict.fromkeys(FEATURE_SETS, lit(0.0))
        )
    return models, split_students.withColumns(
        {name: model.prediction() for name, model in models.items()}
    )


def _holdout_errors(predictions: DataFrame) -> DataFrame:
    holdout = predictions.where("side = 'test'")
    grade_pairs = holdout.select(
        "student_id", col("g3").alias("actual"), col("full").alias("predicted")
    )
    return predicted_vs_actual(grade_pairs, "actual", "predicted")


def grade_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full model's prediction with the actual grade for each student in the holdout set."""
    _, predictions = _fit_and_predict(students(spark, data_dir))
    return _holdout_errors(predictions)


def grade_regression_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare baseline, full and first-period-grade regressions of the final grade on the same holdout set.

    Also writes exploratory reports: the table profile, the effect of excluding students who missed
    the exam, correlations, chart data and the full model's holdout errors.
    """
    all_students = students(spark, data_dir)
    exam_takers = filter_rows(all_students, [SAT_THE_EXAM])
    models, predictions = _fit_and_predict(all_students)
    write_reports(
        spark,
        resolve_output_folder(spark, output_dir, "grade_regression_study"),
        table_profile=lambda: table_profile(all_students),
        missed_exams=lambda: grade_filter_audit(spark, data_dir),
        correlations=lambda: grade_target_correlations(spark, data_dir),
        grade_histogram=lambda: histogram(
            all_students, "g3", GRADE_STEPS, (0, GRADE_STEPS)
        ),
        grade_boxes_by_failures=lambda: box_stats(exam_takers, "g3", ["failures"]),
        grade_boxes_by_medu=lambda: box_stats(exam_takers, "g3", ["medu"]),
        predicted_vs_actual=lambda: _holdout_errors(predictions),
    )

    unpivoted_predictions = stack_columns(
        predictions, list(FEATURE_SETS), ["side", "g3"], "model"
    )
    model_metrics = (
        regression_metrics(unpivoted_predictions, "g3", "value", ["model", "side"])
        .groupBy("model")
        .pivot("side", ["train", "test"])
        .agg(*(F.max(metric).alias(metric) for metric in ("n", "r2", "rmse")))
        .selectExpr(
            "model",
            "train_n as n_train",
            "test_n as n_test",
            "train_r2",
            "test_r2",
            "test_rmse",
        )
    )
    coefficient_rows = (
        (name, *term)
        for name, model in models.items()
        for term in [*model.coefficients.items(), ("intercept", model.intercept)]
    )
    return small_table(
        spark, coefficient_rows, "model string, term string, coefficient double"
    ).join(model_metrics, "model")
