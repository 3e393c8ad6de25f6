"""Tests that a hot key with a third of the rows is spread across partitions, even without adaptive query execution.

The texts and chat turns are synthetic.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, spark_partition_id

from tallyloom.models import term_vectors
from tallyloom.operators import joins, retrieval
from tallyloom.operators.joins import (
    GROUP_ROWS,
    fits_broadcast,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from tallyloom.operators.transcripts import conversation_histories
from tests.comparison import collect_sorted_tuples


@pytest.fixture(scope="module")
def untuned(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.tallyloom.broadcastRows", 0)
    return session


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_with_less_skew(untuned, how):
    df = untuned.range(3_000).withColumn(
        "key", expr("nullif(if(id % 3 = 0, 0, id % 500), 7)")
    )
    lookup = untuned.range(400).selectExpr("id as key", "-id as value")
    joined = lookup_join(df, lookup, ["key"], "id", how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "key", how)
    )
    assert (
        max_partition_fraction(joined)
        < 0.2
        < max_partition_fraction(df.join(lookup, "key", how))
    )


def test_fits_broadcast_enforces_byte_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.tallyloom.broadcastBytes", 1_000)
    tables = (
        session.range(3).select(lit(b"\xff" * width).alias("cell"))
        for width in (10, 1_000)
    )
    assert list(map(fits_broadcast, tables)) == [True, False]


def test_group_aggregates_are_joined_to_every_row_in_group(untuned):
    df = untuned.range(900).withColumn("key", expr("greatest(id, 299)"))
    result = with_group_aggregates(
        df, ["key"], "id", having=col(GROUP_ROWS) > 1, last=F.max("id")
    )
    assert collect_sorted_tuples(result, "id", GROUP_ROWS, "last") == [
        (i, 300, 299) for i in range(300)
    ]
    assert max_partition_fraction(result) < 0.5


def test_common_term_does_not_skew_term_weighting_joins(untuned, tmp_path, monkeypatch):
    max_fractions = []

    def salted_join_spy(*args, **kwargs):
        joined = salted_join(*args, **kwargs)
        max_fractions.append(max_partition_fraction(joined))
        return joined

    for module in (joins, retrieval, term_vectors):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    texts = untuned.range(1_000).selectExpr(
        "id as document_id", "1L as collection_id", "'f' as file_name"
    )
    texts = texts.withColumn("text", format_string("the a%1$d b%1$d", "document_id"))
    index = retrieval.PassageIndex.build(texts, str(tmp_path))
    encoder = index.vocabulary.rows.selectExpr("term", "array(idf) as vector")
    term_vectors.embed_texts(texts, ["document_id"], encoder, 1)
    assert len(max_fractions) == 3 and max(max_fractions) < 0.2


def test_long_conversation_is_spread_across_partitions(untuned):
    messages = untuned.range(3_000).selectExpr(
        "1L as conversation_id",
        "id as seq",
        "id as message_id",
        "string(id) as content",
        "CASE WHEN id = 0 THEN 'system' WHEN id % 50 = 0 THEN 'user' ELSE 'assistant' END as role",
    )
    histories = conversation_histories(messages).cache()
    for row in histories.collect():
        assert [int(turn.content) for turn in row.history] == list(
            range(row.message_id + 1)
        )
    assert max_partition_fraction(histories) < 0.6
