"""A checkpointed labelled dataset shared by the holdout set and all cross-validation folds.

Every row has a ``fold``: 0, 1, ... for training rows and :data:`HOLDOUT_FOLD` for test rows. Each fold's
model is trained on the other training folds and evaluated on that fold, so the holdout is treated as
one more fold and no model is evaluated on its own training data.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyloom.models.moments import Moments, moments_by
from tallyloom.operators.splits import SEED, train_test_split
from tallyloom.storage import checkpoint

HOLDOUT_FOLD = -1
# Default approximate row limit for tree and k-NN models, which grow with the size of the training set.
MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class LabelledDataset:
    """A DataFrame with ``features``, ``label``, ``side`` and ``fold`` columns, plus per-fold moments."""

    rows: DataFrame
    key: list[str]
    moments: dict[int, Moments]
    sampled_share: float = 1.0

    @classmethod
    def split(
        cls, df: DataFrame, key: list[str], seed: int = SEED, fewest_folds: int = 2
    ) -> LabelledDataset:
        """Hold out 20% of each class, rounded up, and split the rest into five stratified folds.

        ``df`` is read twice, so checkpoint it first if it is expensive to compute.
        """
        split_df = train_test_split(df, key, "label", seed=seed).drop(
            "n_train", "n_test"
        )
        rows = checkpoint(split_df.fillna({"fold": HOLDOUT_FOLD}))
        dataset = cls(rows, key, moments_by(rows, "fold"))
        if len(dataset.folds[1:]) < fewest_folds:
            raise ValueError(
                f"Only {dataset.n_train} usable rows are left for training; that is too few."
            )
        return dataset

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(
            summary.n for fold, summary in self.moments.items() if fold != HOLDOUT_FOLD
        )

    @property
    def n_test(self) -> int:
        """The number of held-out rows."""
        return self.moments[HOLDOUT_FOLD].n

    @property
    def folds(self) -> list[int]:
        """The holdout fold id, followed by the ids of non-empty training folds."""
        return sorted(self.moments)

    def bounded(self, max_training_rows: int) -> LabelledDataset:
        """Return a copy that deterministically samples :meth:`training_rows` to at most about ``max_training_rows``.

        All rows are still scored, and scaling is still fitted on all training rows.
        """
        return replace(self, sampled_share=min(max_training_rows / self.n_train, 1.0))

    def is_sampled(self) -> Column:
        """Return a predicate that selects rows in the sample configured by :meth:`bounded`."""
        return pmod(xxhash64(*self.key), lit(2**52)) < self.sampled_share * 2**52

    def training_rows(self, fold: int = HOLDOUT_FOLD) -> DataFrame:
        """Return the training rows for the given fold's model."""
        return self.rows.where(
            ~col("fold").isin(HOLDOUT_FOLD, fold) & self.is_sampled()
        )

    def training_moments(self, fold: int = HOLDOUT_FOLD) -> Moments:
        """Return the moments of :meth:`training_rows` before sampling, without another pass over the data."""
        return reduce(
            operator.add,
            (
                stats
                for fold_id, stats in self.moments.items()
                if fold_id not in (HOLDOUT_FOLD, fold)
            ),
        )

    def scored_rows(self, fold: int = HOLDOUT_FOLD) -> DataFrame:
        """Return the evaluation rows for the given fold's model."""
        return self.rows.where(col("fold") == fold)

    def with_sizes(self, results: DataFrame) -> DataFrame:
        """Insert ``n_train`` and ``n_test`` after the first column of ``results``."""
        first_col, *other_cols = results.columns
        return results.selectExpr(
            first_col,
            f"{self.n_train}L as n_train",
            f"{self.n_test}L as n_test",
            *other_cols,
        )
