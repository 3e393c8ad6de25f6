"""Test model jobs against single-machine reference implementations and held-out accuracy."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tallyloom.models import logistic
from tallyloom.models.clustering import kmeans_clusters
from tallyloom.models.examples import MAX_TRAINING_ROWS
from tallyloom.models.linear import fit_least_squares
from tallyloom.models.text import classify_texts
from tallyloom.operators.cleaning import assemble_features
from tallyloom.plans import digits, grades, happiness, spam
from tallyloom.plans.grades.modelling import FEATURE_SETS, POSITIVE_VALUES
from tallyloom.plans.spam.emails import Emails
from tests import brute_force
from tests.comparison import collect_sorted_tuples


@pytest.fixture(params=["tiny_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_grade_regressions_match_numpy_least_squares(spark, data_dir, tmp_path):
    students = (
        brute_force.read(data_dir, "student_grades")
        .set_index("student_id")
        .sort_index()
    )
    students = students.assign(
        **{
            name: 1.0 * (students[name] == value)
            for name, value in POSITIVE_VALUES.items()
        }
    )
    students = (
        students[students.g3 > 0]
        .dropna(subset=list(FEATURE_SETS["with_g1"]))
        .assign(intercept=1.0)
    )
    is_test = students.index.isin(brute_force.held_out(students.index))
    train = students[~is_test]
    test = students[is_test]

    study = grades.grade_regression_study(spark, data_dir, str(tmp_path)).toPandas()
    residuals = {}
    for model, rows in study.groupby("model"):
        assert sorted(rows.term) == sorted([*FEATURE_SETS[model], "intercept"])
        weights = np.linalg.lstsq(train[rows.term], train.g3)[0]
        errors = residuals[model] = test.g3 - test[rows.term] @ weights
        np.testing.assert_allclose(rows.coefficient, weights, atol=1e-9)
        train_r2 = 1 - np.var(train.g3 - train[rows.term] @ weights) / np.var(train.g3)
        mse = np.square(errors).mean()
        expected_metrics = [
            len(train),
            len(test),
            train_r2,
            1 - mse / np.var(test.g3),
            math.sqrt(mse),
        ]
        assert rows.iloc[0, 3:].tolist() == pytest.approx(expected_metrics)
    assert residuals.keys() == FEATURE_SETS.keys()
    assert len(pd.read_parquet(tmp_path / "predicted_vs_actual")) == len(test)

    plot_data = (
        grades.grade_predicted_vs_actual(spark, data_dir)
        .toPandas()
        .sort_values("student_id")
    )
    np.testing.assert_allclose(plot_data.residual, residuals["full"], atol=1e-9)
    assert plot_data.direction.tolist() == [
        "under" if error > 0 else "over" for error in residuals["full"]
    ]
    assert set(plot_data.axis_max) == {
        max(plot_data.actual.max(), plot_data.predicted.max()) + 1
    }


def test_least_squares_handles_collinear_features(table):
    df = table(
        [(x, 2 * x, 5, 3 * x + 1) for x in range(6)], "a int, b int, c int, y int"
    )
    model = fit_least_squares(df, {"all": ["a", "b", "c"]}, "y")["all"]
    errors = [error for (error,) in df.select(model.prediction() - df.y).collect()]
    assert errors == pytest.approx([0] * 6, abs=1e-9)


def test_kmeans_converges_with_cost_close_to_reference(spark, small_data):
    result = happiness.panel_kmeans_clusters(spark, small_data).toPandas()
    points = result[["gdp_per_capita", "happiness_score"]]
    centroids = result.groupby("cluster")[["centre_gdp", "centre_score"]].first()
    distances = brute_force.pairwise_distances(centroids.to_numpy(), points.to_numpy())
    assert (
        centroids.centre_gdp.is_monotonic_increasing
        and (distances.argmin(axis=0) == result.cluster).all()
    )
    assert (
        result.cluster_size == result.groupby("cluster").row_id.transform("size")
    ).all()
    np.testing.assert_allclose(
        points.groupby(result.cluster).mean(), centroids, atol=0.01
    )

    costs = []
    for seed in range(10):
        trial_centroids = points.sample(3, random_state=seed)
        for _ in range(60):
            trial_distances = brute_force.pairwise_distances(
                trial_centroids.to_numpy(), points.to_numpy()
            )
            trial_centroids = points.groupby(trial_distances.argmin(axis=0)).mean()
        costs.append(np.square(trial_distances.min(axis=0)).sum())
    assert np.square(distances.min(axis=0)).sum() <= 1.05 * min(costs)


def test_kmeans_handles_duplicate_points(table):
    df = table([(0.0,)] * 50 + [(1.0,), (9.0,), (None,), (math.inf,)], "x double")
    assert collect_sorted_tuples(
        kmeans_clusters(df, ["x"], 3).distinct(), "cluster", "cluster_size"
    ) == [(0, 50), (1, 1), (2, 1)]
    assert kmeans_clusters(df, ["x"], 4).isEmpty()


def test_operating_points_match_reference_model(spark, tiny_data):
    examples = Emails.read(spark, tiny_data).examples().rows.toPandas()
    features = np.stack(examples.features.tolist())
    labels = examples.label.to_numpy()
    is_train = examples.side == "train"
    scaled = brute_force.standardize(features, features[is_train])
    scores = (
        scaled[~is_train]
        @ brute_force.fit_logistic_regression(scaled[is_train], labels[is_train], 1.0)[
            :-1
        ]
    )
    result = spam.spam_operating_points(spark, tiny_data).toPandas().set_index("model")
    assert set(result.index) == {"logistic", "knn"} and result.notna().all(axis=None)
    assert result.auc.logistic == pytest.approx(
        brute_force.auc(labels[~is_train], scores)
    )


def test_holdout_roc_points_match_reference_models(spark, data_dir, tmp_path):
    features, labels = brute_force.load_complete_emails(data_dir)
    is_test = labels.index.isin(
        set().union(
            *(brute_force.held_out(group.index) for _, group in labels.groupby(labels))
        )
    )
    centred = (features - features.mean()).loc[labels.index].to_numpy()
    y_train = labels.to_numpy()[~is_test]
    weights = brute_force.fit_logistic_regression(centred[~is_test], y_train, 1.0)
    scaled = brute_force.standardize(centred, centred[~is_test])
    nearest = (
        brute_force.pairwise_distances(scaled[is_test], scaled[~is_test])
        .round(9)
        .argsort(kind="stable")[:, :5]
    )
    log_odds = centred[is_test] @ weights[:-1] + weights[-1]
    expected = {
        "logistic": brute_force.sigmoid(log_odds),
        "knn": y_train[nearest].mean(axis=1),
    }

    result = (
        spam.spam_model_roc_points(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("email_id")
    )
    curves = pd.read_parquet(tmp_path / "roc_points")
    for model, probabilities in expected.items():
        model_rows = result[result.model == model]
        curve = curves[curves.model == model]
        scores = model_rows.probability.to_numpy()
        is_spam = model_rows.label.to_numpy() == 1
        np.testing.assert_allclose(scores, probabilities, atol=1e-7)
        for rate, class_mask in {"tpr": is_spam, "fpr": ~is_spam}.items():
            np.testing.assert_allclose(
                model_rows[rate],
                np.less_equal.outer(scores, scores[class_mask]).mean(axis=1),
            )
        np.testing.assert_allclose(
            [*model_rows.auc, np.trapezoid(curve.tpr, curve.fpr)],
            brute_force.auc(is_spam, scores),
        )
        assert set(scores[model_rows.on_curve]) == set(curve.threshold.iloc[1:])
        assert curve.tpr.iloc[0] == curve.fpr.iloc[0] == 0
        flagged = np.less_equal.outer(np.arange(1_000) / 999, scores)
        best_threshold = (
            np.argmax(
                (flagged & is_spam).sum(axis=1) / (flagged.sum(axis=1) + is_spam.sum())
            )
            / 999
        )
        assert set(scores[model_rows.nearest_best_f1]) == {
            min(
                scores[model_rows.on_curve],
                key=lambda score: (abs(score - best_threshold), -score),
            )
        }


def write_emails(folder, features, labels):
    ids = pd.RangeIndex(len(labels), name="email_id")
    pd.DataFrame(features, ids).add_prefix("feature_").reset_index().to_parquet(
        folder / "email_features.parquet"
    )
    email_labels = pd.DataFrame(
        {"label": labels.astype(np.int32), "gateway": "only", "gateway_score": 0.5}, ids
    )
    email_labels.reset_index().to_parquet(folder / "email_labels.parquet")
    return str(folder)


def test_knn_roc_uses_full_training_set_above_row_limit(spark, tmp_path):
    # Generate synthetic emails.
    rng = np.random.default_rng(0)
    features = rng.random((80_000, 3))
    labels = rng.integers(0, 2, 80_000)
    ids = np.arange(80_000)
    is_test = np.isin(
        ids,
        [key for label in (0, 1) for key in brute_force.held_out(ids[labels == label])],
    )
    assert (~is_test).sum() > MAX_TRAINING_ROWS
    scaled = brute_force.standardize(features, features[~is_test])
    nearest = (
        brute_force.pairwise_distances(scaled[is_test][::80], scaled[~is_test])
        .round(9)
        .argsort(kind="stable")[:, :5]
    )

    result_df = spam.spam_model_roc_points(
        spark, write_emails(tmp_path, features, labels)
    )
    knn_predictions = (
        result_df.where("model = 'knn'").toPandas().sort_values("email_id")
    )
    assert knn_predictions.email_id.tolist() == ids[is_test].tolist()
    np.testing.assert_allclose(
        knn_predictions.probability.iloc[::80],
        labels[~is_test][nearest].mean(axis=1),
        atol=1e-9,
    )


def test_text_classifier_learns_from_single_occurrence_terms(table):
    rows = [(i, f"word{i % 200}", i % 2 if i < 200 else None) for i in range(400)]
    scored = classify_texts(
        table(rows, "id int, text string, label int"), "id", "text", "label", [0, 1]
    ).collect()
    vocabulary = {row.text for row in scored if row.side == "train"}
    for row in scored:
        assert row.probabilities[row.id % 2] == pytest.approx(
            2 / 3 if row.text in vocabulary else 0.5
        )
