"""Exact ROC curves, AUC and decision thresholds for DataFrames of labels and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyloom.frames import ColumnLike, column, require_columns
from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators.running import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from tallyloom.storage import checkpoint


def _label_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str], level: Column
) -> DataFrame:
    require_columns(df, [label, score, *by])
    valid_rows = df.where(column(label).isin(0, 1) & finite_or_null(score).isNotNull())
    return valid_rows.groupBy(*by, level).agg(
        count_if(column(label) == 0).alias("negatives"),
        count_if(column(label) == 1).alias("positives"),
    )


def counts_by_threshold(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return label counts per group and distinct score, used to compute the ROC curve and AUC.

    Only rows with a label of 0 or 1 and a finite score are used. ``negatives`` and ``positives`` count
    the rows at the ``threshold``, ``false_positives`` and ``true_positives`` those at or above it, and
    ``n_negative`` and ``n_positive`` the whole group. ``is_corner`` is false for an intermediate point
    between two identical steps, which can be dropped without changing the curve.
    """
    counts = checkpoint(
        _label_counts(df, label, score, by, finite_or_null(score).alias("threshold"))
    )
    cumulative_counts = with_running_aggregates(
        counts,
        by,
        [-col("threshold")],
        false_positives=RunningAggregate("sum", "negatives"),
        true_positives=RunningAggregate("sum", "positives"),
        n_negative=RunningAggregate("sum", "negatives", "whole"),
        n_positive=RunningAggregate("sum", "positives", "whole"),
        _next=RunningAggregate(
            "max", struct("threshold", "negatives", "positives"), "after"
        ),
    )
    is_first = expr("false_positives + true_positives = negatives + positives")
    same_as_next = expr(
        "_next.negatives <=> negatives and _next.positives <=> positives"
    )
    return cumulative_counts.withColumns(
        {
            "fpr": try_divide("false_positives", "n_negative"),
            "tpr": try_divide("true_positives", "n_positive"),
            "is_corner": expr("n_negative > 0 and n_positive > 0")
            & (is_first | ~same_as_next),
        }
    ).drop("_next")


def roc_curve(
    counts: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Return each group's ROC points from :func:`counts_by_threshold`, numbered from 0 at the origin.

    Groups missing either class are omitted.
    """
    metric_cols = ["threshold", "false_positives", "true_positives", "fpr", "tpr"]
    filtered = counts.where(
        "is_corner" if drop_intermediate else "n_negative > 0 and n_positive > 0"
    )
    points = with_row_number(
        checkpoint(filtered.select(*by, *metric_cols)),
        [-col("threshold")],
        by,
        "point_no",
    )
    point = struct("point_no", *metric_cols)
    origin = expr(
        "struct(0L as point_no, double(null) as threshold, 0L as false_positives,"
        " 0L as true_positives, 0D as fpr, 0D as tpr)"
    )
    points_with_origin = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points.select(*by, inline(points_with_origin))


def area_under_curve() -> Column:
    """Aggregate :func:`counts_by_threshold` to the exact AUC, counting tied pairs as 0.5.

    Pair counts use decimals to avoid overflow and rounding. The result is null if either class is missing.
    """
    doubled_u_statistic = (
        "sum(cast(negatives as decimal(18, 0)) * (2 * true_positives - positives))"
    )
    return expr(
        f"try_divide(double({doubled_u_statistic}), 2D * sum(negatives) * sum(positives))"
    )


def _roc_point() -> Column:
    return struct("threshold", "fpr", "tpr")


def first_point_at_tpr(tpr: float) -> Column:
    """Aggregate :func:`counts_by_threshold` to the first ROC point with at least the given ``tpr``."""
    return F.max(when(col("is_corner") & (col("tpr") >= tpr), _roc_point()))


def point_nearest_threshold(threshold: ColumnLike) -> Column:
    """Aggregate :func:`counts_by_threshold` to the ROC point nearest to ``threshold``.

    Ties are broken by highest threshold.
    """
    distance = F.abs(col("threshold") - column(threshold))
    candidate = struct(distance, -col("threshold"), _roc_point().alias("point"))
    return F.min(when(col("is_corner"), candidate))["point"]


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc`` for each group."""
    return (
        counts_by_threshold(df, label, score, by)
        .groupBy(*by)
        .agg(area_under_curve().alias("auc"))
    )


def best_f1_threshold(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    n_thresholds: int = 1000,
) -> DataFrame:
    """Return the lowest threshold on a uniform grid from 0 to 1 that maximizes ``f1``, with its TPR and FPR.

    Each score is binned at the highest threshold it meets, so the running sums cover at
    most ``n_thresholds`` rows per group. Groups missing either class are omitted.
    """
    max_bin = n_thresholds - 1
    clipped = greatest(least(column(score).cast("double"), lit(1.0)), lit(-1.0))
    nearest_bin = floor(clipped * max_bin + 0.5)
    score_bin = greatest(
        when(clipped >= nearest_bin / max_bin, nearest_bin).otherwise(nearest_bin - 1),
        lit(-1),
    )
    bin_counts = _label_counts(df, label, score, by, score_bin.alias("level"))

    desc_window = Window.partitionBy(*by).orderBy(desc("level"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp, fp = (F.sum(name).over(desc_window) for name in ("positives", "negatives"))
    n_positive, n_negative = (
        F.sum(name).over(full_window) for name in ("positives", "negatives")
    )
    # All thresholds above the next non-empty bin, up to this one, select the same rows, so use the lowest.
    lowest_bin = lead("level", default=-1).over(desc_window) + 1
    selects_rows = (col("level") >= 0).cast("int")
    metrics = bin_counts.select(
        *by,
        (lowest_bin / max_bin).alias("threshold"),
        try_divide(2 * tp * selects_rows, tp + fp + n_positive).alias("f1"),
        try_divide(tp * selects_rows, n_positive).alias("tpr"),
        try_divide(fp * selects_rows, n_negative).alias("fpr"),
    ).dropna(subset=["tpr", "fpr"])
    candidate = struct("threshold", "f1", "tpr", "fpr")
    sort_key = struct(-col("f1"), "threshold", -col("fpr"))
    best = metrics.groupBy(*by).agg(min_by(candidate, sort_key).alias("best"))
    return best.where(col("best").isNotNull()).select(*by, "best.*")
