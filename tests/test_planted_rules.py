"""Test that training jobs recover a known labelling rule from small tables and exclude invalid rows.

The emails, chat messages, reviews and weather API responses are synthetic.
"""

import json
import math
from random import Random

import pytest
from tallyloom.plans import assistant, spam, weather
from tallyloom.plans.weather.archive import MEASURES
from tests.awkward_tables import NBSP, DST_GAP_TIME, write_tables
from tests.comparison import collect_sorted_tuples


def make_chat_message(message_id, content, flagged, role="user"):
    return (
        message_id,
        1,
        1,
        "coach",
        message_id,
        DST_GAP_TIME,
        role,
        content,
        flagged,
        None,
        None,
    )


def make_review(call_id, text, label):
    return call_id, 1, DST_GAP_TIME, "sentiment", 0, text, None, None, label, None


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write tables with 60 valid examples each, labelled by a single feature or word, plus a few edge cases."""
    rng = Random(0)
    filler = [
        " ".join(rng.sample("one two three four five six".split(), 3))
        for _ in range(60)
    ]
    is_bad = [i < 20 for i in range(60)]
    sentiments = ["positive"] * 20 + ["negative"] * 20 + ["mixed"] * 20
    days = [f"2023-{month:02}-{day:02}" for month in (3, 4) for day in range(1, 31)]
    readings = [
        [15.0] * 61,
        [5.0] * 61,
        [9.0 * bad + rng.random() for bad in is_bad] + [None],
        [10.0] * 61,
    ]
    body = json.dumps(
        {"daily": {"time": [*days, "2023-05-01"], **dict(zip(MEASURES, readings))}}
    )
    tables = {
        "email_features": [
            *(
                (i, 9.0 * bad + rng.choice([0, 0.5]), 0.0, 0.1, rng.random())
                for i, bad in enumerate(is_bad)
            ),
            *(
                (60 + i, value, 0.0, 0.1, 0.5)
                for i, value in enumerate([None, math.nan, math.inf, 1.0, 1.0, 1.0])
            ),
        ],
        "email_labels": [
            (i, label, None, None)
            for i, label in enumerate([*map(int, is_bad), 1, 1, 0, 2, None])
        ],
        "chat_messages": [
            *[
                make_chat_message(i, "nasty " * bad + filler[i], bad)
                for i, bad in enumerate(is_bad)
            ]
            * 2,
            *(
                make_chat_message(60 + i, text, None)
                for i, text in enumerate(["nasty", f"{NBSP}NASTY\n", "?!", NBSP, None])
            ),
            make_chat_message(70, "nasty", True, role="assistant"),
        ],
        "model_calls": [
            *[
                make_review(i, f"{sentiment} {filler[i]}", sentiment)
                for i, sentiment in enumerate(sentiments)
            ]
            * 2,
            *(
                make_review(60 + i, text, "Mixed")
                for i, text in enumerate([" NEGATIVE ", NBSP, None])
            ),
        ],
        "weather_payloads": [
            (i, 1, None, DST_GAP_TIME, 200, text)
            for i, text in enumerate([body, body, "{"])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_separable_scores_produce_no_false_positives(spark, planted):
    assert (
        collect_sorted_tuples(
            spam.spam_operating_points(spark, planted), "auc", "fpr_at_target", "f1"
        )
        == [(1, 0, 1)] * 2
    )
