"""Test on synthetic data that aggregations use more tasks as input grows, keeping per-task memory bounded."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyloom.operators import profile
from tallyloom.operators.running import with_row_number
from tests.comparison import collect_sorted_tuples
from tests.test_hot_keys import max_partition_fraction


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with 60 groups of 40 rows, plus one large group with a null key."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.tallyloom.sliceRows", 100)
    session.conf.set("spark.tallyloom.taskRows", 300)
    return session.range(3_000).withColumns(
        {"key": expr("if(id < 2400, id % 60, null)"), "x": expr("id % 37")}
    )


def test_grouped_quartiles_are_distributed_across_partitions(rows):
    summary_df = profile.describe_columns(rows, ["x"], ["key"])
    stats_by_key = {row.key: row for row in summary_df.collect()}
    ids = np.arange(3_000)
    assert len(stats_by_key) == summary_df.count() == 61
    for key, row in stats_by_key.items():
        values = (ids[2_400:] if key is None else ids[key:2_400:60]) % 37
        expected = [
            len(values),
            *np.quantile(values, [0.25, 0.5, 0.75]),
            np.bincount(values).argmax(),
        ]
        assert [row.n, row.q1, row.median, row.q3, row.mode] == expected
    assert max_partition_fraction(summary_df) < 0.3


def test_running_sums_are_distributed_across_partitions(rows):
    numbered_df = with_row_number(rows.where("key IS NOT NULL"), ["id"], ["key"])
    assert collect_sorted_tuples(numbered_df, "id", "position") == [
        (i, i // 60 + 1) for i in range(2_400)
    ]
    assert max_partition_fraction(numbered_df.where("position > 0")) < 0.3


def test_grouped_text_modes_are_distributed_across_partitions(rows):
    summary_df = profile.describe_text(
        rows.withColumn("text", expr("if(id < 600, 'a', 'b')")), "text", ["key"]
    )
    expected = {key: [40, 2, "b", 30] for key in range(60)} | {None: [600, 1, "b", 600]}
    assert {
        key: stats for key, *stats in summary_df.collect()
    } == expected and summary_df.count() == 61
    assert max_partition_fraction(summary_df) < 0.3
