"""Test source targets against a reference allocation, and check the properties of weighted sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from tallyloom.llm.mixing import apply_mix, plan_mix, prose_quality
from tallyloom.llm.queries import mix_for_training, plan_training_mix, source_mix
from tallyloom.sources.tables import read_table
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_sorted_rows,
    words_of,
)


def assert_follows_the_cycle(plan):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sources)
    }, {}
    while remaining_weights:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        targets |= {
            source: min(
                3 * sizes[source], size_per_weight * remaining_weights.pop(source)
            )
            for source in capped_sources or list(remaining_weights)
        }
    for source in sources:
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        epochs = source_rows[0].target // max(sizes[source], 1)
        assert all(
            row.copies - epochs in (0, 1)
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in source_rows
        )


def test_plan_meets_source_targets(spark, small_data):
    plan = source_mix(spark, small_data).collect()
    texts = brute_force.read(small_data, "documents").set_index("doc_id").text
    assert {row.doc_id: row.size for row in plan} == texts.map(words_of).map(
        len
    ).to_dict()
    assert_follows_the_cycle(plan)


def test_quality_weighted_sampling_rates_match_exponential_keys(spark, table):
    columns = [
        "id as doc_id",
        "if(id % 5 = 0, 'unlisted', 'hot') as source",
        "1 + id % 2 * 3 as q",
    ]
    docs = spark.range(30_000).selectExpr(*columns)
    weights = table([("hot", 1.0), ("absent", 5.0)], "source string, weight double")
    plan = plan_mix(docs, weights, lit(1), "q", share=0.2)
    stats_by_quality = (
        plan.where("source = 'hot'")
        .groupBy(col("doc_id") % 2)
        .agg(avg("copies"), F.sum("taken"))
    )
    (_, low_rate, low_count), (_, high_rate, high_count) = collect_sorted_rows(
        stats_by_quality
    )
    assert low_count + high_count == 6_000 and np.log1p(-high_rate) / np.log1p(
        -low_rate
    ) == pytest.approx(4, rel=0.1)
    assert plan.where("source = 'unlisted' AND copies > 0").isEmpty()
    assert (
        plan_mix(docs.repartition(7), weights, lit(1), "q", share=0.2)
        .exceptAll(plan)
        .isEmpty()
    )


def test_non_prose_symbols_lower_quality_score(table):
    texts = table(
        [("plain words, no more",), ("one # in twenty here",), (None,)], "text string"
    )
    assert collect_sorted_rows(
        texts.select(prose_quality("text").alias("quality"))
    ) == [(0.5,), (1.0,), (1.0,)]


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, None, "wordless")])
    plan = plan_training_mix(docs)
    plan_rows = plan.collect()
    assert len(plan_rows) == docs.count()
    assert_follows_the_cycle(plan_rows)
    mixed = apply_mix(docs, plan)
    max_copies = {
        row.doc_id: row.copies for row in sorted(plan_rows, key=lambda row: row.copies)
    }
    assert collect_sorted_rows(mixed) == [
        row for row in collect_sorted_rows(docs) for _ in range(max_copies[row[0]])
    ]


def test_mix_matches_plan_without_shuffling_text(spark, small_data):
    mixed = mix_for_training(read_table(spark, small_data, "documents"))
    assert (
        "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
    )
    planned_copies = Counter(
        dict(collect_sorted_rows(source_mix(spark, small_data), "doc_id", "copies"))
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies


def test_edge_case_rows_are_mixed_as_planned_with_few_or_many_sources(either_session):
    docs = documents(
        either_session, [*EDGE_CASE_DOCUMENTS, (9, None, "wordless")]
    ).withColumn("row", lit("extra"))
    mixed = mix_for_training(docs)
    assert mixed.columns == docs.columns and collect_sorted_rows(
        mixed
    ) == collect_sorted_rows(apply_mix(docs, plan_training_mix(docs)))


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_training_mix(docs)).isEmpty()
        and mix_for_training(docs).isEmpty()
    )


def test_sample_matches_reference_sort_by_exponential_keys(cramped):
    docs = cramped.range(400).selectExpr(
        "id as doc_id",
        "if(id % 3 = 0, 'rare', 'common') as source",
        "id % 17 + 1 as words",
        "id % 5 + 0.5D as quality",
    )
    weights = cramped.sql(
        "VALUES ('rare', 1D), ('common', 1D) AS weights(source, weight)"
    )
    docs_pdf = docs.withColumn("hash", xxhash64("doc_id", lit(0))).toPandas()
    docs_pdf["key"] = (
        -np.log([value % 2**64 / 2**64 for value in docs_pdf.hash.tolist()])
        / docs_pdf.quality
    )

    expected = {}
    for _, source_pdf in docs_pdf.sort_values("key").groupby("source"):
        epochs, budget = divmod(docs_pdf.words.sum() / 2, source_pdf.words.sum())
        expected |= dict(
            zip(
                source_pdf.doc_id,
                epochs + (source_pdf.words.cumsum() - source_pdf.words / 2 < budget),
            )
        )
    assert (
        dict(
            collect_sorted_rows(
                plan_mix(docs, weights, "words", "quality"), "doc_id", "copies"
            )
        )
        == expected
    )
