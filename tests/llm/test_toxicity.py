"""Test toxicity scoring on held-out labels and injected toxic words. The insults are synthetic."""

import math
import zlib
from dataclasses import replace
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from tallyloom.frames import small_table
from tallyloom.llm.compression import compressed_lengths
from tallyloom.llm.queries import train_production_toxicity_model, toxicity_scores
from tallyloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    collect_sorted_rows,
)

INSULTS = ["blorf", "snarglé", "grunk", "vexwit"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
HEAVILY_DUPLICATED_TEXT = (
    "harmless words that one toxic page with many copies happens to hold"
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        " ".join([random_text(i, 40), *rng.sample(INSULTS, 2 * (i % 5 == 0))])
        for i in range(500)
    ]
    texts += [
        f"{HEAVILY_DUPLICATED_TEXT} blorf {random_text(1, 60)} copy{i}"
        for i in range(250)
    ]
    labels = [(i, int(i % 5 == 0 or i >= 500)) for i in range(len(texts))]
    labels += [(1, None), (None, 1), (2, 7), (9_999, 1)]
    docs = documents(
        spark,
        [(i, text, None) for i, text in enumerate(texts)]
        + [(3, None, None), (None, "x", None)],
    )
    with pytest.warns(UserWarning, match="will miss many"):
        return train_toxicity(
            docs, small_table(spark, labels, LABEL_SCHEMA), max_examples=600
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = brute_force.read(medium_data, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    scores = toxicity_scores(spark, str(tmp_path)).toPandas()
    assert (
        len(scores) == len(brute_force.read(medium_data, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(labels)
    assert sorted(held_out.doc_id) == sorted(labels.doc_id[is_held_out])
    assert brute_force.auc(held_out.toxic == 1, held_out.score) >= 0.97
    assert (
        held_out.predicted[held_out.toxic == 1].mean() >= 0.85
        and held_out.predicted[held_out.toxic == 0].mean() <= 0.01
    )


def test_detects_insults_in_any_position_or_case_without_overfitting_to_duplicates(
    spark, model
):
    toxic_texts = [f"{LONG_TEXT} you blorf, you grunk", "“SNARGLÉ”… Vexwit!"]
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (20, HEAVILY_DUPLICATED_TEXT, None),
            *((30, text, None) for text in toxic_texts),
        ],
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(
        row.predicted == (row.doc_id == 30) for row in scores
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.where(~col("doc_id").eqNullSafe(30))
    )


def test_saved_model_reproduces_scores_without_labels(spark, model, tmp_path):
    model_dir = str(tmp_path / "model")
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (30, "you blorf, you grunk", None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(FileNotFoundError, match="toxicity model"):
        toxicity_scores(spark, str(tmp_path), model_dir)
    model.save(spark, model_dir)
    assert ToxicityModel.load(spark, model_dir) == model
    reloaded_scores = toxicity_scores(spark, str(tmp_path), model_dir).drop("held_out")
    assert collect_sorted_rows(reloaded_scores) == collect_sorted_rows(
        score_toxicity(docs, model)
    )


def test_empty_inputs(spark, table, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()
    with pytest.warns(UserWarning, match="Too few toxic examples"):
        untrained_model = train_toxicity(documents(spark, []), table([], LABEL_SCHEMA))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "blorf", None)]), untrained_model)
    ) == [(1, 0.5, 0)]


def test_warns_and_flags_nothing_when_toxic_examples_do_not_overlap(spark, table):
    docs = documents(spark, [(i, random_text(i, 10), None) for i in range(40)])
    with pytest.warns(
        UserWarning, match=r"Too few toxic examples \(4\): the model will miss all"
    ):
        degenerate_model = train_toxicity(
            docs, table([(i, int(i < 4)) for i in range(40)], LABEL_SCHEMA)
        )
    assert (
        degenerate_model.dictionaries.toxic == b""
        and score_toxicity(docs, degenerate_model).where("predicted = 1").isEmpty()
    )


def test_learns_toxic_phrase_of_benign_words(spark, table):
    endings = [
        "shrivel away",
        "flowers shrivel",
        "walked away",
        "away flowers shrivel",
        "shrivel slowly away",
    ]
    docs = documents(
        spark, [(i, f"{random_text(i, 30)} {endings[i % 5]}", None) for i in range(600)]
    )
    phrase_model = train_toxicity(
        docs, table([(i, int(i % 5 == 0)) for i in range(500)], LABEL_SCHEMA)
    )
    assert all(
        row.predicted == (row.doc_id % 5 == 0)
        for row in score_toxicity(docs, phrase_model).collect()
    )


@pytest.fixture(scope="module")
def learned(spark, medium_data):
    """Return the trained production model and the labelled held-out documents."""
    docs = brute_force.read(medium_data, "documents").merge(
        brute_force.read(medium_data, "labels")
    )
    return (
        train_production_toxicity_model(spark, medium_data),
        docs[[zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.doc_id]],
    )


def test_both_dictionaries_are_needed(learned):
    model, held_out = learned

    def positive_rates(**overrides):
        margins = replace(model.dictionaries, **overrides).margins(
            pa.array(held_out.text.tolist())
        )
        return (
            held_out.assign(flagged=model.calibration.probability(margins) >= 0.7)
            .groupby("toxic")
            .flagged.mean()
        )

    assert positive_rates()[1] >= 0.86 and positive_rates()[0] <= 0.005
    assert positive_rates(toxic=b"")[1] == 0
    assert positive_rates(ordinary=b"")[0] >= 0.25


def test_scores_match_sequential_window_compression(spark, learned):
    model, held_out = learned
    dictionaries = model.dictionaries
    calibration = model.calibration

    def reference_score(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        windows = [
            "  ".join(["", *window, ""]).encode()
            for window in (pairwise(words) if words[1:] else zip(words))
        ]
        margins = compressed_lengths(
            windows, dictionaries.ordinary
        ) - compressed_lengths(windows, dictionaries.toxic)
        thresholded = [
            int(margin) * (margin >= calibration.window_threshold)
            for margin in margins.tolist()
        ]
        max_margin_sum = max(
            (
                sum(thresholded[i : i + 640])
                for i, margin in enumerate(thresholded)
                if margin
            ),
            default=0,
        )
        length = min(max(len(windows), 2), 640)
        features = (1, math.log1p(max_margin_sum), math.log(length), 2 / length)
        return 1 / (1 + math.exp(-math.sumprod(features, calibration.weights)))

    texts = [
        *held_out.text[:300],
        *(text for _, text, _ in EDGE_CASE_DOCUMENTS),
        "Word",
    ]
    actual = score_toxicity(
        documents(spark, [(i, text, None) for i, text in enumerate(texts)]), model
    )
    assert [row.score for row in actual.orderBy("doc_id").collect()] == pytest.approx(
        list(map(reference_score, texts))
    )
