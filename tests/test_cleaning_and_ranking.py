"""Tests for column selection, renaming, type coercion, sorting and running aggregates."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyloom.frames import small_table
from tallyloom.operators import cleaning
from tallyloom.operators.cleaning import Rule
from tallyloom.operators.ranking import head_rows, sort_rows
from tallyloom.operators.running import (
    SLICE_KEY,
    RunningAggregate,
    split_into_slices,
    with_running_aggregates,
)
from tallyloom.operators.splits import train_test_split
from tallyloom.operators.state_machine import with_state
from tests.comparison import collect_sorted_tuples


def test_normalizes_headers_and_coerces_numeric_strings(table):
    raw = table(
        [("A", "7,5", None, "n/a"), ("B", None, " 1e1 ", ".5")],
        "` Country ` string, `Ladder score` string, `Happiness Score` string, `G.D.P` string",
    )
    renamed = cleaning.rename_synonyms(
        cleaning.normalize_columns(raw), {"ladder_score": "happiness_score", "x": "y"}
    )
    clean = cleaning.coerce_numeric(renamed, protected=["country"])
    assert clean.columns == ["country", "happiness_score", "g.d.p"]
    assert clean.collect() == [("A", 7.5, None), ("B", 10.0, 0.5)]
    assert cleaning.select_numeric(clean, exclude=["happiness_score"]).columns == [
        "g.d.p"
    ]
    assert cleaning.drop_missing(clean, ["g.d.p"]).count() == 1


def test_rejects_conflicting_and_unknown_column_names(table):
    df = table([], "`a b` int, a_b int")
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_columns(df)
    for operator in (
        cleaning.select_columns,
        cleaning.drop_columns,
        cleaning.assemble_features,
    ):
        with pytest.raises(ValueError, match=r"Unknown columns \['c'\].*a_b"):
            operator(df, ["c"])


def test_missing_values_do_not_satisfy_rules(table):
    df = table(
        [(85.0, True), (80.0, True), (90.0, False), (math.nan, True), (None, None)],
        "mark double, ok boolean",
    )
    rules = [Rule("mark", ">", 80), Rule("ok", "=", True)]
    assert collect_sorted_tuples(cleaning.filter_rows(df, rules)) == [(85.0, True)]
    assert collect_sorted_tuples(cleaning.rule_label(df, rules), "label") == [
        (0,)
    ] * 4 + [(1,)]


def test_union_by_name_fills_missing_columns_with_null(table):
    unioned = cleaning.union_by_name(
        [table([(1, 2)], "a int, b int"), table([(3, 4), (3, 4)], "c int, a int")]
    )
    assert collect_sorted_tuples(unioned) == [(1, 2, None), (4, None, 3), (4, None, 3)]


def test_missing_values_sort_last_in_both_directions(table):
    df = table(
        [(1, math.nan), (2, 5.0), (3, None), (4, 7.0), (5, 5.0)], "id int, value double"
    )
    assert [row.id for row in sort_rows(df, "value", "id").collect()] == [2, 5, 4, 1, 3]
    assert [
        row.id for row in sort_rows(df, "value", "id", ascending=False).collect()
    ] == [4, 2, 5, 1, 3]
    assert collect_sorted_tuples(head_rows(df, "id", 2), "id") == [(1,), (2,)]


def make_skewed_rows(count):
    rng = Random(1)
    groups = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    return [
        (rng.choice(groups), position, rng.choice([None, *range(9)]))
        for position in range(count)
    ]


def test_running_aggregates_match_python_reference(either_session):
    data = make_skewed_rows(400)
    df = small_table(
        either_session, data, "name string, place int, value int"
    ).repartition(5)
    frames = {
        "through": lambda a, b: a <= b,
        "after": lambda a, b: a > b,
        "whole": lambda a, b: True,
    }
    functions = {
        "sum": sum,
        "min": lambda v: min(v, default=None),
        "max": lambda v: max(v, default=None),
    }
    aggs = {
        f"{function}_{frame}": RunningAggregate(function, "value", frame)
        for function in functions
        for frame in frames
    }

    for row in with_running_aggregates(df, ["name"], ["place"], **aggs).collect():
        for name, agg in aggs.items():
            values = [
                v
                for g, p, v in data
                if g == row.name and v is not None and frames[agg.frame](p, row.place)
            ]
            assert row[name] == functions[agg.function](values)


def test_skewed_group_is_split_into_bounded_slices(cramped):
    df = cramped.range(21_000).select(
        "id", when(col("id") < 7_000, -1).otherwise(col("id")).alias("name")
    )
    sizes = split_into_slices(df, ["name"], ["id"]).rows.groupBy(SLICE_KEY).count()
    assert sizes.agg(F.sum("count"), F.max("count") <= 30).first() == (21_000, True)


@pytest.mark.parametrize("slice_rows", [7, 1000])
def test_state_machine_matches_python_reference(spark, slice_rows):
    transitions = [[1, 2, 0], [0, 2, 1], [0, 1, 2], [2, 2, 0]]
    data = [
        (name, position, (value or 0) % 4)
        for name, position, value in make_skewed_rows(300)
    ]
    states, expected = {}, []
    for name, position, symbol in data:
        expected.append((position, states.get(name, 0)))
        states[name] = transitions[symbol][expected[-1][1]]

    session = spark.newSession()
    session.conf.set("spark.tallyloom.sliceRows", slice_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    df = small_table(session, data, "name string, place int, symbol int")
    assert (
        collect_sorted_tuples(
            with_state(df, ["name"], ["place"], "symbol", transitions), "place", "state"
        )
        == expected
    )


def test_train_test_split_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(2_357)
    split = collect_sorted_tuples(train_test_split(df, ["id"]), "id", "side", "fold")
    assert split == collect_sorted_tuples(
        train_test_split(df.repartition(7), ["id"]), "id", "side", "fold"
    )
    assert split != collect_sorted_tuples(
        train_test_split(df, ["id"], seed=7), "id", "side", "fold"
    )
    sides = [side for _, side, _ in split]
    assert sides.count("test") == 472
    assert all(
        0.15 < sides[start : start + 589].count("test") / 589 < 0.25
        for start in range(0, 2_356, 589)
    )
    assert [[fold for *_, fold in split].count(fold_id) for fold_id in range(5)] == [
        377
    ] * 5
