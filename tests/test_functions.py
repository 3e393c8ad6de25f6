"""Tests for column expressions. The malformed JSON and edge-case strings are synthetic."""

import json
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyloom.frames import small_table
from tallyloom.functions.arrays import (
    dot,
    is_nonzero_vector,
    is_finite_vector,
    l2_normalize,
)
from tallyloom.functions.dates import parse_iso_date
from tallyloom.functions.numeric import (
    celsius_to_fahrenheit,
    linear_combination,
    parse_decimal,
    parse_integer,
)
from tallyloom.functions.strict_json import is_json, parse_json
from tallyloom.functions.text import keyword_tokens, snippet, strip, terms
from tests.awkward_tables import BOM, NBSP
from tests.comparison import records


def evaluate(spark, expression, values, data_type="string"):
    df = small_table(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row["result"]
        for row in records(df.orderBy("place").select(expression.alias("result")))
    ]


@pytest.mark.parametrize(
    ("build", "cases"),
    [
        (
            strip,
            {
                f"\n{NBSP}a  b\t\N{IDEOGRAPHIC SPACE}": "a  b",
                " ": "",
                BOM: BOM,
                None: None,
            },
        ),
        (lambda text: snippet(text, 5), {"  a\r\nbcdef": "a\r bc", "🙂" * 6: "🙂" * 5}),
        (
            keyword_tokens,
            {
                "The the, TEA tea! - of": ["the", "tea", ""],
                "of the": [],
                "-": [""],
                None: [],
            },
        ),
        (terms, {"Café_7:30 🙂 café": ["café", "7", "30", "café"], None: []}),
        (
            parse_integer,
            {" +7 ": 7, "7.0": None, "2147483648": None, "٣": None, "": None},
        ),
        (
            lambda text: parse_decimal(text, ".,"),
            {"7,5": 7.5, "-1.25": -1.25, "1d": None, "nan": None, "7,": None},
        ),
        (parse_decimal, {"7,5": None, "7.5\n": 7.5}),
        (
            parse_iso_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-1-01": None},
        ),
    ],
)
def test_text_expressions(spark, build, cases):
    assert evaluate(spark, build("value"), cases) == list(cases.values())


def test_numeric_expressions(spark):
    celsius = [0.0, 100.0, -40.0, math.inf]
    assert evaluate(spark, celsius_to_fahrenheit("value"), celsius, "double") == [
        32,
        212,
        -40,
        None,
    ]
    assert evaluate(spark, linear_combination({"value": 200}, 5), [2], "int") == [405]


def test_array_expressions(spark):
    arrays = [
        [3.0, -4.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [None, math.inf],
        None,
    ]
    assert (
        evaluate(spark, is_finite_vector("value", 2), arrays, "array<double>")
        == [True] * 2 + [False] * 5
    )
    assert (
        evaluate(spark, is_nonzero_vector("value", 2), arrays, "array<double>")
        == [True] + [False] * 6
    )
    assert evaluate(spark, l2_normalize("value"), arrays[:1], "array<double>") == [
        [0.6, -0.8]
    ]
    assert evaluate(spark, dot("value", [2, -1e-3]), arrays[:1], "array<double>") == [
        6.004
    ]


def python_accepts(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a"',
    '"',
    "\\",
    "1",
    "-0.5e3",
    "01",
    "null",
    "NaN",
    "'",
    " ",
    '{"a":1}',
]


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_is_json_matches_python_parser(spark, rng):
    texts = [
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6))) for _ in range(1500)
    ]
    assert evaluate(spark, is_json("value"), texts) == [
        python_accepts(text) for text in texts
    ]


def test_parse_json_nulls_only_values_with_mismatched_types(spark):
    texts = [
        '{"name": 7, "size": "7", "items": [1, {"n": 2}, "{\\"n\\": 3}", {"n": "4"}]}',
        '{"name": "x", "name": "~\\té", "size": 1e1, "items": {"n": 1}}',
        '[{"name": "x"}]',
    ]
    parsed = parse_json(
        col("value"), "name string, size double, items array<struct<n: bigint>>"
    )
    assert evaluate(spark, parsed, texts) == [
        {"name": None, "size": None, "items": [None, {"n": 2}, None, {"n": None}]},
        {"name": "~\té", "size": 10.0, "items": None},
        None,
    ]
