"""Model selection by cross-validated score."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tallyloom.frames import small_table
from tallyloom.models.cross_validation import LogisticCandidate, logistic_predictions
from tallyloom.models.exact_trees import TreeTable
from tallyloom.models.examples import HOLDOUT_FOLD, LabelledDataset
from tallyloom.operators.roc import roc_auc
from tallyloom.storage import checkpoint

# Default search grid for the inverse regularisation strength of a logistic model.
INVERSE_STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


@dataclass(frozen=True)
class CandidateScore:
    """The mean and population standard deviation of a candidate's fold scores, or ``None`` if it has none."""

    candidate: str
    mean: float | None
    std: float | None


@dataclass(frozen=True)
class SearchResult:
    """Candidate scores, best first, and the holdout AUC of the best candidate fitted on all training rows."""

    standings: list[CandidateScore]
    test_auc: float | None

    def table(self, dataset: LabelledDataset) -> DataFrame:
        """Return one row per ``candidate`` with its ``rank``; only the best candidate has a ``test_auc``."""
        ranked_rows = (
            (*astuple(score), rank, self.test_auc if rank == 1 else None)
            for rank, score in enumerate(self.standings, start=1)
        )
        schema = "candidate string, cv_auc_mean double, cv_auc_std double, rank int, test_auc double"
        return dataset.with_sizes(
            small_table(dataset.rows.sparkSession, ranked_rows, schema)
        )


def rank_candidates(
    scores: DataFrame, metric: str, candidates: Sequence[str]
) -> list[CandidateScore]:
    """Rank candidates by descending mean ``metric``, given one row per candidate and fold.

    The holdout fold is excluded. Ties preserve the order of ``candidates``.
    """
    cv_rows = (
        scores.where(col("fold") != HOLDOUT_FOLD).dropna(subset=[metric]).collect()
    )
    candidate_scores = []
    for name in candidates:
        values = [row[metric] for row in cv_rows if row.candidate == name]
        stats = (
            (statistics.fmean(values), statistics.pstdev(values))
            if values
            else (None, None)
        )
        candidate_scores.append(CandidateScore(name, *stats))
    return sorted(candidate_scores, key=lambda score: -(score.mean or 0.0))


def _build_search_result(
    predictions: DataFrame, candidates: Sequence[str]
) -> SearchResult:
    auc_df = checkpoint(
        roc_auc(predictions, "label", "probability", ["candidate", "fold"])
    )
    ranking = rank_candidates(auc_df, "auc", candidates)
    holdout_df = auc_df.where(
        (col("candidate") == ranking[0].candidate) & (col("fold") == HOLDOUT_FOLD)
    )
    return SearchResult(ranking, holdout_df.first().auc)


def search_penalty(
    dataset: LabelledDataset, inverse_strengths: Sequence[float] = INVERSE_STRENGTHS
) -> tuple[SearchResult, Model]:
    """Tune ``c`` for logistic regression on scaled features by cross-validated AUC; ties go to the smaller ``c``.

    Also returns the best model, refitted on all training rows.
    """
    candidates = {str(c): LogisticCandidate(c) for c in sorted(inverse_strengths)}
    predictions, models = logistic_predictions(dataset, candidates, dataset.folds)
    result = _build_search_result(predictions, list(candidates))
    return result, models[result.standings[0].candidate, HOLDOUT_FOLD]


def search_depth(
    dataset: LabelledDataset, max_depths: Mapping[str, int | None]
) -> SearchResult:
    """Tune a tree's maximum depth by cross-validated AUC; ties go to the candidate listed first.

    The trees for all folds are trained together. If the dataset has a row limit, the cross-validation trees
    train on the sample, but the tree evaluated on the holdout always trains on all training rows.
    """
    tree, fold = col("tree"), col("fold")
    replicated_df = dataset.rows.where(fold != HOLDOUT_FOLD).withColumn(
        "tree", explode(lit(dataset.folds))
    )
    trees = TreeTable.grow(
        replicated_df.where(
            (tree == HOLDOUT_FOLD) | ((tree != fold) & dataset.is_sampled())
        )
    )
    predictions = trees.predict_by_depth(
        dataset.rows.withColumn("tree", fold), max_depths, dataset.key
    )
    return _build_search_result(
        checkpoint(predictions.select("candidate", "fold", "label", "probability")),
        list(max_depths),
    )
