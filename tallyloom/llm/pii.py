"""PII detection and redaction using gradient-boosted trees over candidate spans.

Deterministic rules detect unambiguous PII (:mod:`.pii_rules`). Candidate generators produce many more, overlapping
spans (:mod:`.pii_candidates`): local phone numbers, obfuscated addresses, account numbers, credentials. Boosted
trees score the candidates on format and context features, a calibrated per-kind threshold filters them, and
overlaps are resolved in favour of the highest score. Only spans are shuffled, never texts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyloom.frames import column, repartition_if_small
from tallyloom.llm.documents import (
    select_id_and_valid_text,
    split_text_batches,
    text_or_empty,
    unique_column_name,
)
from tallyloom.llm.pii_candidates import (
    CANDIDATE_KINDS,
    features,
    prefilter_lines,
    generate_candidate_spans,
)
from tallyloom.llm.pii_rules import RULE_BASED_KINDS, Span, find_rule_based_spans
from tallyloom.storage import checkpoint, publish_text, read_text, require_path

PII_KINDS = (*RULE_BASED_KINDS, *CANDIDATE_KINDS)

_TREES, _THRESHOLDS = "trees", "thresholds.json"
_ROWS_PER_BATCH = 4096
_EXAMPLES_PER_TASK = 10_000
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_FEATURES_TYPE = pa.list_(pa.float32())
_CANDIDATES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        **_SPAN_FIELDS,
        "features": _FEATURES_TYPE,
    }
)
_EXAMPLES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "features": _FEATURES_TYPE,
        "label": pa.int32(),
        "held_out": pa.bool_(),
    }
)
_SELECTED_SPANS_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "score": pa.float64()}))


@dataclass(frozen=True)
class SpanModel:
    """A gradient-boosted classifier for candidate spans, with a minimum score for each kind.

    A model without thresholds needs no trees and detects only rule-based spans.
    """

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The thresholds file is written last and acts as the completion marker."""
        if self.thresholds:
            self.trees.save(f"{folder}/{_TREES}")
        publish_text(spark, f"{folder}/{_THRESHOLDS}", json.dumps(self.thresholds))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SpanModel:
        """Load a model written by :meth:`save`."""
        require_path(
            spark,
            f"{folder}/{_THRESHOLDS}",
            "personal-data model",
            "Train and save one first.",
        )
        thresholds = json.loads(read_text(spark, f"{folder}/{_THRESHOLDS}"))
        return cls(
            GBTClassificationModel.load(f"{folder}/{_TREES}") if thresholds else None,
            thresholds,
        )


def train_span_model(
    annotated: DataFrame,
    target_precision: float = 0.98,
    num_trees: int = 16,
    max_depth: int = 6,
) -> SpanModel:
    """Train on rows of ``text`` and ``spans`` (start, end, kind), such as those from ``generate_synthetic_examples``.

    A candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts is held out for
    validation, and each kind gets the lowest threshold, at least 0.5, that reaches ``target_precision`` on that set.
    A kind that never reaches it is never selected. Null texts and span lists are treated as empty, duplicate rows are
    kept, and other columns are ignored. With no training candidates, as in an empty table, no kind is selected.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_text_batches(batches):
            for row in chunk.to_pylist():
                true_spans = {
                    Span(span["start"], span["end"], span["kind"])
                    for span in row["spans"] or ()
                    if span
                }
                for span, feature_values in _extract_spans(row["text"]):
                    if feature_values:
                        yield span.kind, feature_values, int(span in true_spans), row[
                            "held_out"
                        ]

    texts = checkpoint(annotated.select(text_or_empty("text").alias("text"), "spans"))
    texts = texts.repartition(math.ceil((texts.count() + 1) / _EXAMPLES_PER_TASK))
    texts = texts.withColumn("held_out", pmod(xxhash64("text"), lit(4)) == 0)
    examples = _flat_map_and_checkpoint(texts, label_candidates, _EXAMPLES_SCHEMA)
    if examples.where(~col("held_out")).isEmpty():
        return SpanModel(None, {})
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=3,
        seed=0,
    )
    gbt_model = classifier.fit(
        examples.where(~col("held_out")).withColumn(
            "features", array_to_vector("features")
        )
    )
    validation_scores = _score_candidates(examples.where("held_out"), gbt_model).where(
        "score >= 0.5"
    )
    score_bins = validation_scores.groupBy(
        "kind", (floor(col("score") * 1000) / 1000).alias("score")
    )
    score_bins = (
        score_bins.agg(F.sum("label").alias("right"), count("*").alias("selected"))
        .toArrow()
        .to_pandas()
    )
    thresholds = {}
    for kind, curve in score_bins.sort_values("score", ascending=False).groupby("kind"):
        meets_precision = (
            curve["right"].cumsum() >= target_precision * curve["selected"].cumsum()
        ).to_numpy()
        if meets_precision.any():
            thresholds[kind] = (
                0.5
                if meets_precision[-1]
                else float(curve["score"][meets_precision].min())
            )
    return SpanModel(gbt_model, thresholds)


def detect_pii(
    docs: DataFrame,
    model: SpanModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``text_hash`` and detected ``spans`` (start, end, kind, score).

    Spans are sorted by start, then in ``PII_KINDS`` order. Offsets are in code points, with the end exclusive.
    Rule-based spans are always kept and score 1. A selected candidate overlaps a rule-based span only by
    containing it, and never overlaps another selected candidate. Overlapping candidates are resolved by highest
    score, with ties broken by longest span, earliest start, and then kind name.

    A null or empty text has no spans, and long texts are not truncated. Rows with the same id (including null)
    and the same text are deduplicated. An empty table returns no rows, and other columns are ignored.
    """

    def extract_span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_text_batches(batches):
            for doc_id, text, text_hash in zip(
                *(values.to_pylist() for values in chunk.columns)
            ):
                # Emit a placeholder row so that documents without PII still appear in the result.
                yield doc_id, text_hash, None, None, None, None
                yield from (
                    (doc_id, text_hash, *span, feature_values)
                    for span, feature_values in _extract_spans(text)
                )

    texts = select_id_and_valid_text(
        repartition_if_small(docs), id_column, text_column
    ).withColumn("text_hash", xxhash64("text"))
    extracted = _flat_map_and_checkpoint(texts, extract_span_rows, _CANDIDATES_SCHEMA)
    is_candidate = col("features").isNotNull()
    threshold_cases = (
        when(col("kind") == kind, min_score)
        for kind, min_score in model.thresholds.items()
    )
    threshold = coalesce(*threshold_cases, lit(math.inf))
    spans = extracted.where(~is_candidate).withColumn("score", lit(1.0))
    if model.thresholds:
        spans = spans.unionByName(
            _score_candidates(extracted.where(is_candidate), model.trees).where(
                col("score") >= threshold
            )
        )
    span = when(col("kind").isNotNull(), struct(*_SPAN_FIELDS, "score"))
    spans_by_doc = spans.groupBy("id", "text_hash").agg(
        collect_list(span).alias("spans")
    )

    @arrow_udf(from_arrow_type(_SELECTED_SPANS_TYPE))
    def resolve_overlaps_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_overlaps, span_lists.to_pylist()), _SELECTED_SPANS_TYPE
        )

    return spans_by_doc.select(
        col("id").alias(id_column),
        "text_hash",
        resolve_overlaps_udf("spans").alias("spans"),
    )


def redact(
    docs: DataFrame,
    detections: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with ``[KIND]``, preserving all rows and other columns.

    Overlapping spans merge into one placeholder with the first span's kind. Null texts and texts without spans
    are left unchanged.
    """

    @arrow_udf("string")
    def mask_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    key_column, hash_column, spans_column = (
        unique_column_name(docs, name) for name in ("id", "text_hash", "spans")
    )
    spans_by_doc = detections.select(column(id_column), "text_hash", "spans").toDF(
        key_column, hash_column, spans_column
    )
    text = make_valid_utf8(text_or_empty(text_column))
    join_condition = column(id_column).eqNullSafe(col(key_column)) & (
        xxhash64(text) == col(hash_column)
    )
    joined = docs.join(
        spans_by_doc.where(size(spans_column) > 0).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    redacted_text = mask_spans_udf(
        when(col(spans_column).isNotNull(), text), spans_column
    )
    return joined.withColumn(
        text_column, coalesce(redacted_text, column(text_column))
    ).drop(key_column, hash_column, spans_column)


def _extract_spans(text: str) -> Iterator[tuple[Span, list[float] | None]]:
    """Yield ``(span, None)`` for rule-based spans and ``(span, features)`` for candidates.

    Candidates that start or end inside a rule-based span, or have the same offsets as one, are skipped.
    """
    for offset, line in prefilter_lines(text):
        rule_spans = list(find_rule_based_spans(line))
        rule_offsets = {span[:2] for span in rule_spans}
        inside_rule_span = np.zeros(len(line) + 1, bool)
        for start, end, kind in rule_spans:
            inside_rule_span[start + 1 : end] = True
            yield Span(offset + start, offset + end, kind), None
        for span in generate_candidate_spans(line):
            if not (
                inside_rule_span[span.start]
                or inside_rule_span[span.end]
                or span[:2] in rule_offsets
            ):
                yield Span(offset + span.start, offset + span.end, span.kind), features(
                    line, span
                )


def _score_candidates(
    candidates: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    vectors = candidates.withColumn("vector", array_to_vector("features"))
    predictions = gbt_model.transform(vectors, {gbt_model.featuresCol: "vector"})
    return predictions.select(
        *candidates.columns, vector_to_array("probability")[1].alias("score")
    )


def _resolve_overlaps(spans: list[dict]) -> list[dict]:
    covered = bytearray(max((span["end"] for span in spans), default=0))
    selected = []
    for span in sorted(spans, key=_span_priority_key):
        if span["kind"] in RULE_BASED_KINDS:
            selected.append(span)
        elif covered.find(1, span["start"], span["end"]) < 0:
            covered[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
            selected.append(span)
    return sorted(
        selected, key=lambda span: (span["start"], PII_KINDS.index(span["kind"]))
    )


def _span_priority_key(span: dict) -> tuple:
    return -span["score"], span["start"] - span["end"], span["start"], span["kind"]


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _flat_map_and_checkpoint(
    texts: DataFrame,
    generate_rows: Callable[[Iterator], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch([list(values) for values in zip(*rows)], schema)

    return checkpoint(texts.mapInArrow(map_batches, from_arrow_schema(schema)))
