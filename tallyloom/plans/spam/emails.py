"""Email loading and feature preparation shared by the spam jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.frames import repartition_if_small, with_columns_computed_once
from tallyloom.functions.arrays import is_finite_vector, to_double_array
from tallyloom.models.examples import LabelledDataset
from tallyloom.operators.cleaning import numeric_columns
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint

KEY = "email_id"


@dataclass(frozen=True)
class Emails:
    """The email ``features`` table (one column per feature) and the separately ingested ``labels`` table."""

    features: DataFrame
    labels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Emails:
        """Read the feature and label tables."""
        return cls(
            read_table(spark, data_dir, "email_features"),
            read_table(spark, data_dir, "email_labels"),
        )

    @property
    def verdicts(self) -> DataFrame:
        """The IDs and labels of emails with a valid label: 1 for spam or 0 for ham."""
        return self.labels.where(col("label").isin(0, 1)).select(KEY, "label")

    def labelled_vectors(self) -> DataFrame:
        """Join complete feature vectors to valid labels and checkpoint the result for reuse."""
        return checkpoint(
            repartition_if_small(feature_vectors(self.features)).join(
                self.verdicts, KEY
            )
        )

    def examples(self) -> LabelledDataset:
        """Split the labelled vectors into a holdout set and five folds."""
        return LabelledDataset.split(self.labelled_vectors(), [KEY])


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return numeric_columns(features_df, exclude=[KEY])


def feature_vectors(features_df: DataFrame) -> DataFrame:
    """Assemble the feature columns into a ``features`` array, keeping emails whose values are all finite."""
    feature_cols = feature_names(features_df)
    vectors_df = with_columns_computed_once(
        features_df, features=to_double_array(feature_cols)
    ).select(KEY, "features")
    return vectors_df.where(is_finite_vector("features", len(feature_cols)))
