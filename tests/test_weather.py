"""Test the running-weather model from stored API responses to batch and streaming scoring, and approximate profiling."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tallyloom import streaming
from tallyloom.jobs import load_check_sql
from tallyloom.models.persistence import SavedModel
from tallyloom.plans import weather
from tallyloom.plans.weather import archive
from tallyloom.plans.weather.archive import MEASURES
from tests import brute_force
from tests.awkward_tables import make_edge_case_tables, write_rows
from tests.comparison import run_duckdb_query


@pytest.fixture(scope="module")
def trained(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    return (
        weather.weather_model_training(spark, small_data, str(output_dir)).toPandas(),
        output_dir,
    )


def is_good_running_day(days):
    is_mild = days.temperature_2m_max.between(7, 26) & (days.temperature_2m_min >= 0)
    return is_mild & (days.precipitation_sum < 3) & (days.wind_speed_10m_max < 30)


def test_training_matches_reference_model_and_saves_artifacts(
    spark, trained, small_data
):
    results, output_dir = trained
    days = pd.DataFrame(
        run_duckdb_query(load_check_sql("weather_archive_merge"), small_data)
    ).dropna()
    keys = days.location_id.astype(str) + ":" + days.day.astype(str)
    is_good = is_good_running_day(days).to_numpy()
    is_test = keys.isin(
        brute_force.held_out(keys[is_good]) | brute_force.held_out(keys[~is_good])
    ).to_numpy()
    (best,) = results[results.is_best].itertuples()
    assert (best.n_train, best.n_test, best.n_good) == (
        (~is_test).sum(),
        is_test.sum(),
        is_good.sum(),
    )
    assert (
        best.cv_auc_mean == results.cv_auc_mean.max() >= 0.85
        and results.test_auc.count() == 1
    )

    scaled = brute_force.standardize(
        days[MEASURES].to_numpy(), days[MEASURES].to_numpy()[~is_test]
    )
    weights = brute_force.fit_logistic_regression(
        scaled[~is_test], is_good[~is_test], best.c
    )
    assert best.test_auc == pytest.approx(
        brute_force.auc(is_good[is_test], scaled[is_test] @ weights[:-1]), abs=1e-5
    )

    metadata = json.loads((output_dir / "model" / "metadata.json").read_text())
    assert (metadata["features"], metadata["best_c"], metadata["test_auc"]) == (
        MEASURES,
        best.c,
        best.test_auc,
    )
    assert (
        metadata["locations"]["count"] == days.location_id.nunique()
        and len(metadata["label_rules"]) == 5
    )
    locations = (
        SavedModel.load(spark, str(output_dir / "model")).tables["locations"].toPandas()
    )
    assert (
        set(locations.location_id) == set(days.location_id)
        and locations.latitude.notna().any()
    )
    assert pd.read_parquet(output_dir / "class_balance").sort_values(
        "label"
    ).n.tolist() == [(~is_good).sum(), is_good.sum()]
    curve = pd.read_parquet(output_dir / "holdout_roc").sort_values("point_no")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(best.test_auc, abs=1e-5)
    assert "failed request" in set(pd.read_parquet(output_dir / "set_aside").reason)


def test_scoring_requires_only_saved_model(spark, trained, small_data, tmp_path):
    predictions = weather.weather_forecast_scoring(
        spark, small_data, str(tmp_path), str(trained[1] / "model")
    ).toPandas()
    (model_info,) = pd.read_parquet(tmp_path / "model_used").itertuples()
    assert (list(model_info.features), model_info.test_auc) == (
        MEASURES,
        trained[0].test_auc.max(),
    )
    forecasts = brute_force.read(small_data, "weather_forecasts").drop_duplicates(
        "forecast_id"
    )
    joined = predictions.merge(forecasts, on="forecast_id", validate="1:1")
    assert (
        len(joined) == len(forecasts)
        and (joined.scorable == np.isfinite(joined[MEASURES]).all(axis=1)).all()
    )
    assert joined[~joined.scorable][["probability", "verdict"]].isna().all(axis=None)
    scored = joined[joined.scorable]
    assert (scored.verdict == np.where(scored.probability > 0.5, "good", "skip")).all()
    assert brute_force.auc(is_good_running_day(scored), scored.probability) >= 0.85


def test_backtest_counts_errors_per_policy(spark, trained, small_data, tmp_path):
    model_dir = str(trained[1] / "model")
    scores = (
        weather.weather_forecast_scoring(spark, small_data, model_dir=model_dir)
        .where("scorable")
        .toPandas()
    )
    forecasts = scores.merge(
        brute_force.read(small_data, "weather_forecasts").drop_duplicates("forecast_id")
    )
    days = pd.DataFrame(
        run_duckdb_query(load_check_sql("weather_archive_merge"), small_data)
    ).dropna()
    days = days.assign(forecast_date=days.day, good=is_good_running_day(days))
    joined = forecasts.merge(days[["location_id", "forecast_date", "good"]])
    expected = []
    for lead_days, group in joined.groupby(
        (pd.to_datetime(joined.forecast_date) - joined.issued_at.dt.normalize()).dt.days
    ):
        policies = (
            is_good_running_day(group),
            group.probability > 0.5,
            group.probability > 0.65,
        )
        errors = [
            is_error.sum()
            for predicted in policies
            for is_error in (predicted & ~group.good, group.good & ~predicted)
        ]
        expected.append(
            [
                lead_days,
                len(group),
                group.good.sum(),
                *errors,
                brute_force.auc(group.good, group.probability),
            ]
        )

    actual = weather.running_verdict_backtest(
        spark, small_data, str(tmp_path), model_dir
    ).toPandas()
    np.testing.assert_allclose(actual.sort_values("lead_days"), expected)
    rule_violation_ids = forecasts.forecast_id[
        (forecasts.verdict == "good") & ~is_good_running_day(forecasts)
    ]
    assert sorted(
        pd.read_parquet(tmp_path / "recommended_against_rule").forecast_id
    ) == sorted(rule_violation_ids)


@pytest.mark.parametrize(
    "job",
    [
        weather.weather_forecast_scoring,
        weather.running_verdict_backtest,
        streaming.stream_forecast_verdicts,
    ],
)
def test_scoring_raises_when_model_is_missing(spark, tiny_data, tmp_path, job):
    with pytest.raises(
        FileNotFoundError, match="saved model.*Run the training job first"
    ):
        job(spark, tiny_data, model_dir=str(tmp_path))
    (tmp_path / "stages").mkdir()
    with pytest.raises(FileNotFoundError, match="model metadata"):
        job(spark, tiny_data, model_dir=str(tmp_path))


def test_streaming_predictions_match_latest_batch_predictions(
    spark, trained, awkward_data, tmp_path
):
    model_dir = str(trained[1] / "model")
    forecasts = make_edge_case_tables()["weather_forecasts"]
    for run in range(2):
        write_rows(
            tmp_path / "weather_forecasts.parquet" / f"{run}.parquet",
            "weather_forecasts",
            forecasts[run::2],
        )
        streamed_df = streaming.stream_forecast_verdicts(
            spark, str(tmp_path), str(tmp_path / "out"), model_dir
        )

    issue_times = brute_force.read(awkward_data, "weather_forecasts")[
        ["forecast_id", "issued_at"]
    ]
    scored = (
        weather.weather_forecast_scoring(spark, awkward_data, model_dir=model_dir)
        .where("scorable")
        .toPandas()
    )
    ordered = scored.merge(issue_times).sort_values(["issued_at", "forecast_id"])
    latest = ordered.drop_duplicates(["location_id", "forecast_date"], keep="last")[
        streamed_df.columns
    ]
    frames = (
        frame.sort_values("forecast_id", ignore_index=True)
        for frame in (streamed_df.toPandas(), latest)
    )
    pd.testing.assert_frame_equal(*frames, check_dtype=False)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_approximate_profile_is_within_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    forecasts = brute_force.read(data_dir, "weather_forecasts")
    forecasts["month"] = [day.replace(day=1) for day in forecasts.forecast_date]
    unpivoted = forecasts.melt(["month", "location_id"], MEASURES, "measure")
    groups = unpivoted[unpivoted.value.abs() < math.inf].groupby(["month", "measure"])
    profile = weather.approx_forecast_profile(spark, data_dir).collect()
    assert len(profile) == groups.ngroups
    for row in profile:
        group = groups.get_group((row.month, row.measure))
        assert (row.n, row["min"], row["max"]) == (
            len(group),
            group.value.min(),
            group.value.max(),
        )
        assert row.n_locations == pytest.approx(
            group.location_id.nunique(), rel=0.05, abs=2
        )
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (group.value < row[name]).sum() <= (p + 0.01) * row.n + 1
            assert (group.value <= row[name]).sum() >= (p - 0.01) * row.n - 1


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_load_latest_readings_matches_two_step_output_and_quarantine(
    request, spark, tmp_path, data
):
    responses_df = archive.read_weather_responses(spark, request.getfixturevalue(data))
    two_step_df = archive.latest_readings(
        archive.load_readings(responses_df, str(tmp_path / "steps"))
    )
    one_step_df = archive.load_latest_readings(responses_df, str(tmp_path / "once"))
    quarantined_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name in ("once", "steps")
    ]
    for actual_df, expected_df in [(one_step_df, two_step_df), quarantined_dfs]:
        assert (
            sorted(map(repr, actual_df.collect()))
            == sorted(map(repr, expected_df.collect()))
            != []
        )
