"""Toxicity classification based on compression distance.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each window of a text
is compressed with both, and counts as evidence when its margin (the bytes saved by the toxic dictionary)
reaches a threshold. That threshold and the mapping from evidence to probability are calibrated on
out-of-fold examples.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, make_valid_utf8, pmod

from tallyloom.frames import column, repartition_if_small
from tallyloom.functions.arrays import from_matrix
from tallyloom.llm.compression import DictionaryPair
from tallyloom.llm.dictionary_training import train_dictionaries
from tallyloom.llm.documents import (
    sample_by_id_hash,
    select_id_and_valid_text,
    split_text_batches,
    text_or_empty,
)
from tallyloom.llm.minhash import Banding
from tallyloom.llm.words import RaggedArray, shingle_sets
from tallyloom.storage import checkpoint, publish_text, read_text, require_path

TOXICITY_THRESHOLD = 0.7

_MODEL_FILE = "toxicity.json"
_NUM_FOLDS = 5
_WINDOW_THRESHOLDS = (1, 2, 3, 4, 6, 8)
_SHORTEST_PASSAGE, _PASSAGE_WINDOWS = 2, 640
_NUM_FEATURES = 4
_MIN_TOXIC_EXAMPLES = 100
_L2_PENALTY = 0.1
_COPY_BANDING = Banding(bands=8, rows=2)
_COPY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a text's window margins to a probability.

    Evidence is the sum of margins of at least ``window_threshold`` in the text's highest-scoring passage,
    so non-toxic text cannot dilute it. The features are log evidence and passage length, since in a
    short text weak evidence is more informative and its absence less so.
    """

    window_threshold: int
    weights: tuple[float, ...]
    log_loss: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit a calibration on the features for each candidate threshold and return the one with the lowest loss."""
        candidates = (
            cls(threshold, *_fit_logistic(features[:, i], labels))
            for i, threshold in enumerate(_WINDOW_THRESHOLDS)
        )
        return min(candidates, key=attrgetter("log_loss"))

    def probability(self, margins: RaggedArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _compute_features(margins, self.window_threshold) @ self.weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and the calibration for their margins."""

    dictionaries: DictionaryPair
    calibration: Calibration

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory, so later runs can score without the labels."""
        contents = {
            name: content.hex() for name, content in asdict(self.dictionaries).items()
        }
        payload = {"dictionaries": contents, "calibration": asdict(self.calibration)}
        publish_text(spark, f"{folder}/{_MODEL_FILE}", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        require_path(
            spark,
            f"{folder}/{_MODEL_FILE}",
            "toxicity model",
            "Train and save one first.",
        )
        payload = json.loads(read_text(spark, f"{folder}/{_MODEL_FILE}"))
        contents = {
            name: bytes.fromhex(content)
            for name, content in payload["dictionaries"].items()
        }
        calibration = payload["calibration"] | {
            "weights": tuple(payload["calibration"]["weights"])
        }
        return cls(DictionaryPair(**contents), Calibration(**calibration))

    def score(self, text: Column) -> Column:
        """Return a column with the probability that ``text`` is toxic."""

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            chunks = split_text_batches([pa.record_batch({"text": texts})])
            margins = (self.dictionaries.margins(chunk["text"]) for chunk in chunks)
            return pa.array(
                np.concatenate(list(map(self.calibration.probability, margins)))
            )

        return predict_probability(make_valid_utf8(text_or_empty(text)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and an id with both is treated as toxic. Exact and near duplicates are
    removed so that a heavily duplicated page cannot make all its words look toxic. Warns if there are fewer than 100
    toxic examples or nothing distinguishes them, since the model will then miss many or all toxic texts. With no
    training examples, every text scores 0.5.
    """
    texts = select_id_and_valid_text(docs, id_column, text_column)
    doc_labels = labels.select(
        column(id_column).cast("bigint"), column(label_column).cast("int")
    ).toDF("id", "label")
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample = sample_by_id_hash(
        texts, checkpoint(doc_labels.join(texts, "id", "left_semi")), max_examples
    )
    sample = checkpoint(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    examples = _deduplicate_examples(sample).withColumn(
        "fold", pmod(F.hash("id"), lit(_NUM_FOLDS))
    )

    models = (
        ToxicityModel(
            full_dictionaries,
            Calibration.fit(
                *_compute_out_of_fold_features(examples, fold_dictionaries)
            ),
        )
        for *fold_dictionaries, full_dictionaries in train_dictionaries(
            examples, _NUM_FOLDS
        )
    )
    best_model = min(models, key=attrgetter("calibration.log_loss"))
    num_toxic = examples.where("label = 1").count()
    if num_toxic < _MIN_TOXIC_EXAMPLES or not best_model.dictionaries.toxic:
        missed = "many" if best_model.dictionaries.toxic else "all"
        warnings.warn(
            f"Too few toxic examples ({num_toxic}): the model will miss {missed} toxic texts.",
            stacklevel=2,
        )
    return best_model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return each row's id, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text, which is never truncated. Null or empty texts are scored as having
    no evidence. Duplicate rows and rows with a null id are scored normally. Empty input returns
    no rows, and other columns are ignored.
    """
    scored = repartition_if_small(docs).select(
        column(id_column), model.score(column(text_column)).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.where(model.score(column(text_column)) < threshold)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep only the examples that have the smallest id in all of their MinHash buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            keys = _COPY_BANDING.keys(shingle_sets(chunk["text"], _COPY_SHINGLE_WORDS))
            yield pa.record_batch(
                {
                    "id": np.repeat(chunk["id"], _COPY_BANDING.bands),
                    "bucket": keys.ravel(),
                }
            )

    bucket_min_ids = (
        sample.mapInArrow(assign_buckets, "id bigint, bucket bigint")
        .groupBy("bucket")
        .agg(F.min("id").alias("id"))
    )
    canonical_ids = (
        bucket_min_ids.groupBy("id").count().where(col("count") == _COPY_BANDING.bands)
    )
    return sample.join(
        broadcast(checkpoint(canonical_ids.select("id"))), "id", "left_semi"
    )


def _compute_out_of_fold_features(
    examples: DataFrame, fold_dictionaries: list[DictionaryPair]
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-threshold features and the label for each example, using dictionaries trained without its fold."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                for chunk in split_text_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    margins = dictionaries.margins(chunk["text"])
                    features = np.hstack(
                        [
                            _compute_features(margins, threshold)
                            for threshold in _WINDOW_THRESHOLDS
                        ]
                    )
                    yield chunk.select(["id", "label"]).append_column(
                        "features", from_matrix(features)
                    )

    feature_table = (
        examples.mapInArrow(
            extract_features, "id bigint, label int, features array<double>"
        )
        .toArrow()
        .sort_by("id")
    )
    features = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(-1, len(_WINDOW_THRESHOLDS), _NUM_FEATURES)
    )
    return features, feature_table["label"].to_numpy()


def _compute_features(margins: RaggedArray, threshold: int) -> np.ndarray:
    """Return an intercept, the log evidence of the highest-scoring passage and two length features for each text."""
    prefix_sums = np.r_[
        0, np.cumsum(np.where(margins.values >= threshold, margins.values, 0))
    ]
    passage_ends = np.minimum(
        np.arange(len(margins.values)) + _PASSAGE_WINDOWS,
        margins.bounds[1:][margins.owners],
    )
    max_evidence = np.zeros(len(margins), np.int64)
    np.maximum.at(
        max_evidence, margins.owners, prefix_sums[passage_ends] - prefix_sums[:-1]
    )
    num_windows = np.clip(margins.sizes, _SHORTEST_PASSAGE, _PASSAGE_WINDOWS)
    return np.column_stack(
        [
            np.ones(len(margins)),
            np.log1p(max_evidence),
            np.log(num_windows),
            _SHORTEST_PASSAGE / num_windows,
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit L2-regularized logistic regression by Newton's method with step halving, and return the weights and loss."""
    # Centre the features so near-constant ones get almost no weight and the intercept captures the base rate.
    means = np.r_[0, features[:, 1:].sum(axis=0) / max(len(features), 1)]
    features = features - means

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - _L2_PENALTY * weights
        )
        while compute_loss(weights + step) >= compute_loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return (weights[0] - means @ weights, *weights[1:]), compute_loss(
                    weights
                )
        weights = weights + step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
