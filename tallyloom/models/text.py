"""Text classifiers trained on labelled rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    nullif,
    transform,
    when,
)

from tallyloom.frames import column, require_columns, with_columns_computed_once
from tallyloom.functions.text import terms
from tallyloom.operators.joins import GROUP_ROWS, salted_join
from tallyloom.operators.splits import FOLDS, SEED, train_test_split
from tallyloom.storage import checkpoint

# Log-likelihoods are quantised to multiples of this step so that sums do not depend on aggregation order.
_LOG_QUANTIZATION_STEP = 2.0**-32
_NO_FOLD = -1


def classify_texts(
    df: DataFrame,
    key: str,
    text_col: str,
    label_col: str,
    classes: Sequence,
    seed: int = SEED,
    out_of_fold: bool = False,
) -> DataFrame:
    """Train a classifier to predict ``label_col`` from ``text_col`` and add class ``probabilities`` to every row.

    ``side`` is 'new' for rows whose label is not in ``classes``, 'test' for 20% of each class, and
    'train' for the rest, which are the only rows used for fitting. The model is naive Bayes on term
    presence. Term counts stay in a DataFrame that is joined to the texts, so the full vocabulary is used.

    With ``out_of_fold``, training rows get a ``fold`` and are scored by a model trained on the other
    folds, so their probabilities are free of label leakage, like those of new rows.
    """
    require_columns(df, [key, text_col, label_col])
    class_id = nullif(array_position(lit(list(classes)), column(label_col)), lit(0)) - 1
    split_df = train_test_split(
        checkpoint(df.withColumn("_class", class_id)), [key], "_class", seed=seed
    )
    side = when(col("_class").isNull(), "new").otherwise(col("side"))
    # Each model is identified by its held-out fold and scores the rows of that fold.
    model_id = (
        when((side == "train") & lit(out_of_fold), col("fold"))
        .otherwise(_NO_FOLD)
        .alias("_model")
    )
    distinct_terms = array_distinct(terms(text_col)).alias("_terms")
    tokenized_df = checkpoint(
        split_df.select(
            *df.columns, "_class", side.alias("side"), model_id, distinct_terms
        )
    )

    train_df = tokenized_df.where("side = 'train'")
    class_ids = range(len(classes))
    model_ids = range(_NO_FOLD, FOLDS if out_of_fold else 0)
    weights = _term_log_likelihoods(train_df, class_ids, model_ids)
    occurrences = tokenized_df.select(
        column(key), "_model", explode("_terms").alias("_term")
    )
    sums = array(
        *(F.sum(f"_weight{i}") * _LOG_QUANTIZATION_STEP for i in class_ids)
    ).alias("_sums")
    weighted_terms = salted_join(
        occurrences, weights, ["_term", "_model"], key, counts=weights
    )
    log_likelihoods = weighted_terms.groupBy(column(key)).agg(sums)

    class_counts = train_df.groupBy("_model", "_class").count().collect()
    log_priors = _lookup_by_model(
        [
            _log_priors(class_counts, class_ids, held_out_fold)
            for held_out_fold in model_ids
        ]
    )
    scores = array(
        *(coalesce(col("_sums")[i], lit(0.0)) + log_priors[i] for i in class_ids)
    )
    odds = transform(scores, lambda score: exp(score - array_max(scores)))
    total_odds = sum(col("_odds")[i] for i in class_ids)
    scored_df = with_columns_computed_once(
        tokenized_df.join(log_likelihoods, key, "left"), _odds=odds
    )
    fold_cols = [nullif("_model", lit(_NO_FOLD)).alias("fold")] if out_of_fold else []
    probabilities = transform(
        "_odds", lambda class_odds: class_odds / total_odds
    ).alias("probabilities")
    return scored_df.select(*df.columns, "side", *fold_cols, probabilities)


def _term_log_likelihoods(
    train_df: DataFrame, class_ids: range, model_ids: range
) -> DataFrame:
    """Compute each term's Laplace-smoothed class log-likelihoods and its document frequency, per model."""
    occurrences = train_df.select(
        "_class", col("_model").alias("_fold"), explode("_terms").alias("_term")
    )
    fold_counts = occurrences.groupBy("_term", "_fold", "_class").count()
    train_counts = fold_counts.withColumn("_model", explode(lit(list(model_ids))))
    train_counts = train_counts.where(
        (col("_model") == _NO_FOLD) | (col("_model") != col("_fold"))
    )
    class_aggs = (
        F.sum(when(col("_class") == i, col("count")).otherwise(0)).alias(f"n{i}")
        for i in class_ids
    )
    counts = checkpoint(
        train_counts.groupBy("_term", "_model").agg(
            F.sum("count").alias(GROUP_ROWS), *class_aggs
        )
    )

    smoothed_totals = array(*(F.sum(col(f"n{i}") + 1) for i in class_ids))
    totals_by_model = dict(counts.groupBy("_model").agg(smoothed_totals).collect())
    totals = _lookup_by_model(
        [totals_by_model.get(model_id, [1] * len(class_ids)) for model_id in model_ids]
    )
    weights = {
        f"_weight{i}": floor(
            log((col(f"n{i}") + 1) / totals[i]) / _LOG_QUANTIZATION_STEP
        )
        for i in class_ids
    }
    return counts.withColumns(weights).select("_term", "_model", GROUP_ROWS, *weights)


def _log_priors(
    class_counts: list[tuple], class_ids: range, held_out_fold: int
) -> list[float]:
    """Return unnormalised log priors; a class unseen in training gets ``-inf`` unless the training set is empty."""
    train_counts = [
        (class_id, n)
        for fold, class_id, n in class_counts
        if held_out_fold == _NO_FOLD or fold != held_out_fold
    ]
    counts = [
        sum(n for class_id, n in train_counts if class_id == i) for i in class_ids
    ]
    return [
        math.log(count + 1) if count or not train_counts else -math.inf
        for count in counts
    ]


def _lookup_by_model(values: list[list[float]]) -> Column:
    """Look up the entry of ``values`` for each row's ``_model``."""
    return array(*map(lit, values))[col("_model") - _NO_FOLD]
