"""Out-of-fold predictions for logistic regression, tree-based and k-NN classifiers.

Each function fits every candidate, including preprocessing, for every requested fold and returns the row
key, ``candidate``, ``fold``, ``label``, ``probability`` and ``predicted``. Any metric can then be computed per
candidate and fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, posexplode

from tallyloom.functions.arrays import from_matrix, to_matrix
from tallyloom.models.examples import HOLDOUT_FOLD, LabelledDataset
from tallyloom.models.knn import Space, knn_classify
from tallyloom.models.logistic import LogisticProblem, fit_logistic
from tallyloom.models.moments import Moments
from tallyloom.models.projection import Projection, fit_preprocessing
from tallyloom.models.stages import ScaledLogisticModel, logistic, with_prediction
from tallyloom.operators.cleaning import union_by_name
from tallyloom.session import run_concurrently
from tallyloom.storage import checkpoint

_PREDICTION_COLUMNS = ["candidate", "fold", "label", "probability", "predicted"]


@dataclass(frozen=True)
class FeaturePreprocessing:
    """Preprocessing options: raw features, z-scores, or z-scores followed by PCA if ``variance_share`` is set."""

    scaled: bool = True
    variance_share: float | None = None

    def projection(self, train_moments: Moments) -> Projection:
        """Fit the preprocessing projection from the training set's moments."""
        if self.scaled:
            return fit_preprocessing(train_moments, self.variance_share)
        # Centring improves numerical stability without changing distances or fitted probabilities.
        return Projection(train_moments.mean, np.ones_like(train_moments.mean))


@dataclass(frozen=True)
class LogisticCandidate:
    """Logistic regression with inverse regularisation strength ``c``."""

    c: float = 1.0
    view: FeaturePreprocessing = FeaturePreprocessing()


def logistic_predictions(
    dataset: LabelledDataset,
    candidates: Mapping[str, LogisticCandidate],
    folds: Sequence[int],
) -> tuple[DataFrame, dict[tuple[str, int], ScaledLogisticModel]]:
    """Return out-of-fold predictions and a model per candidate and fold, fitted in shared passes over the data."""
    configs = {candidate.view for candidate in candidates.values()}
    projections = {
        (cfg, fold): cfg.projection(dataset.training_moments(fold))
        for cfg in configs
        for fold in folds
    }
    problems = {
        (name, fold): LogisticProblem(
            projections[params.view, fold], params.c, skipped_folds=(HOLDOUT_FOLD, fold)
        )
        for (name, params), fold in product(candidates.items(), folds)
    }
    models = {
        key: ScaledLogisticModel.of(problems[key].projection, weights=weights)
        for key, weights in fit_logistic(dataset.rows, problems).items()
    }
    weights_by_fold = {
        fold: np.array([models[name, fold].raw_weights() for name in candidates])
        for fold in folds
    }
    scored = (
        dataset.rows.where(col("fold").isin(*folds))
        .select(
            *dataset.key,
            "fold",
            "label",
            posexplode(_log_odds(weights_by_fold)).alias("at", "log_odds"),
        )
        .withColumn("candidate", get(lit(list(candidates)), "at"))
    )
    return (
        with_prediction(scored, logistic(col("log_odds"))).select(
            *dataset.key, *_PREDICTION_COLUMNS
        ),
        models,
    )


def _log_odds(weights_by_fold: Mapping[int, np.ndarray]) -> Column:
    """Compute a row's log-odds under each model for its fold. Weight rows hold coefficients, then the intercept."""

    def compute_log_odds(features: pa.Array, fold: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        folds = fold.to_numpy()
        log_odds = np.empty((len(vectors), len(weights_by_fold[folds[0]])))
        for fold_id, weights in weights_by_fold.items():
            in_fold = folds == fold_id
            log_odds[in_fold] = (
                np.einsum("rf,mf->rm", vectors[in_fold], weights[:, :-1])
                + weights[:, -1]
            )
        return from_matrix(log_odds)

    return arrow_udf(compute_log_odds, "array<double>")("features", "fold")


def tree_predictions(
    dataset: LabelledDataset, candidates: Mapping[str, Estimator], folds: Sequence[int]
) -> DataFrame:
    """Fit tree and forest candidates concurrently and return their out-of-fold predictions."""

    def fit_and_predict(name: str, fold: int) -> DataFrame:
        model = candidates[name].copy().fit(dataset.training_rows(fold))
        scored = model.transform(dataset.scored_rows(fold)).withColumn(
            "candidate", lit(name)
        )
        return checkpoint(scored.select(*dataset.key, *_PREDICTION_COLUMNS))

    jobs = (
        partial(fit_and_predict, name, fold)
        for name, fold in product(candidates, folds)
    )
    return union_by_name(run_concurrently(dataset.rows.sparkSession, jobs))


def knn_predictions(
    dataset: LabelledDataset,
    key: str,
    candidates: Mapping[str, FeaturePreprocessing],
    folds: Sequence[int],
    k: int,
) -> DataFrame:
    """Return out-of-fold predictions for binary k-NN classifiers using a single neighbour search.

    Each candidate and fold pair has its own feature space, defined by its fitted preprocessing.
    """
    space_keys = list(product(candidates, folds))
    spaces = [
        Space(fold, candidates[name].projection(dataset.training_moments(fold)))
        for name, fold in space_keys
    ]
    df = dataset.rows.withColumn("sampled", dataset.is_sampled())
    df = df.selectExpr(
        f"bigint({key}) as id", "fold", "label", "features as vector", "sampled"
    )
    query_df = df.where(col("fold").isin(*folds))
    train_df = df.where(col("sampled") & (col("fold") != HOLDOUT_FOLD))
    labels = df.drop("vector")
    votes = knn_classify(query_df, train_df, labels, [k], "rounded_euclidean", spaces)
    predictions = votes.join(labels, "id").withColumns(
        {
            "candidate": get(lit([name for name, _ in space_keys]), "space"),
            "probability": expr("if(predicted = 1, vote_share, 1 - vote_share)"),
        }
    )
    return predictions.select(col("id").alias(key), *_PREDICTION_COLUMNS)
