"""L2-regularised logistic regression for dense features, fitting many models in shared passes.

A grid search or a one-vs-rest regularisation path needs dozens of models, and MLlib would scan the
table up to a hundred times for each. Newton's method converges in about ten scans, and a single scan
can aggregate the gradient and Hessian of every model.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyloom.functions.arrays import to_matrix
from tallyloom.models.projection import Projection
from tallyloom.operators.partials import reduce_batches

K = TypeVar("K", bound=Hashable)

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the step after one this small is negligible.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise ``c`` times the total log loss plus half the squared L2 norm of the coefficients.

    The model transforms features with ``projection``, classifies the ``positive`` label against the
    rest, and excludes rows in ``skipped_folds``. The intercept is not regularised.
    """

    projection: Projection
    c: float = 1.0
    positive: int = 1
    skipped_folds: tuple[int, ...] = ()


@dataclass
class _OptimizerState:
    """One model's accepted weights (intercept last) and the trial weights to evaluate in the next pass."""

    c: float
    weights: np.ndarray
    trial: np.ndarray
    objective: float = math.inf
    done: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        penalty_mask = np.append(np.ones(len(self.trial) - 1), 0.0)
        objective = self.c * loss + penalty_mask @ np.square(self.trial) / 2
        if objective > self.objective * (1 + 1e-9):
            self.trial = (self.weights + self.trial) / 2
            return
        objective_gradient = self.c * gradient + penalty_mask * self.trial
        step = np.linalg.solve(
            self.c * hessian + np.diag(penalty_mask + 1e-12), objective_gradient
        )
        self.weights, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.done = np.abs(step).max() < _STEP_TOLERANCE or objective < 1e-9


def fit_logistic(
    df: DataFrame, problems: Mapping[K, LogisticProblem]
) -> dict[K, np.ndarray]:
    """Fit every problem on a materialised ``df``, returning each model's coefficients followed by its intercept."""
    fold = col("fold") if "fold" in df.columns else lit(0)
    df = df.select("features", "label", coalesce(fold, lit(0)).alias("fold"))
    states = {
        key: _OptimizerState(problem.c, *np.zeros((2, problem.projection.width + 1)))
        for key, problem in problems.items()
    }
    for _ in range(MAX_ITERATIONS):
        trials = {
            key: (problems[key], state.trial)
            for key, state in states.items()
            if not state.done
        }
        if not trials:
            break
        totals = reduce_batches(
            df, partial(_loss_terms, trials=trials), _merge_loss_terms
        )
        if totals is None:
            raise ValueError("There are no rows to learn from.")
        for key, terms in totals.items():
            states[key].advance(*terms)
    if unconverged := [key for key, state in states.items() if not state.done]:
        raise RuntimeError(
            f"Logistic regression did not converge in {MAX_ITERATIONS} passes for {unconverged}."
        )
    return {key: state.trial for key, state in states.items()}


def _loss_terms(batch: pa.RecordBatch, trials: Mapping) -> dict:
    """Compute each model's log loss, gradient and Hessian over a batch."""
    features = to_matrix(batch["features"])
    labels = batch["label"].to_numpy()
    folds = batch["fold"].to_numpy()
    design_cache, terms = {}, {}
    for key, (problem, weights) in trials.items():
        cache_key = (id(problem.projection), problem.skipped_folds)
        if cache_key not in design_cache:
            train_mask = ~np.isin(folds, problem.skipped_folds)
            projected = problem.projection.apply(features[train_mask])
            design_cache[cache_key] = (
                np.column_stack([projected, np.ones(len(projected))]),
                labels[train_mask],
            )
        design_matrix, train_labels = design_cache[cache_key]
        signs = np.where(train_labels == problem.positive, 1.0, -1.0)
        margins = signs * (design_matrix @ weights)
        odds = np.exp(-np.minimum(np.abs(margins), 300))
        error_prob = np.where(margins > 0, odds, 1.0) / (1 + odds)
        weighted_design = design_matrix * (np.sqrt(odds) / (1 + odds))[:, None]
        loss = (np.log1p(odds) - np.minimum(margins, 0)).sum()
        terms[key] = (
            loss,
            -(signs * error_prob) @ design_matrix,
            weighted_design.T @ weighted_design,
        )
    return terms


def _merge_loss_terms(left: dict, right: dict) -> dict:
    return {
        key: tuple(a + b for a, b in zip(terms, right[key]))
        for key, terms in left.items()
    }
