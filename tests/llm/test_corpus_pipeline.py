"""End-to-end tests that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_near_duplicate_groups,
    collect_sorted_rows,
    words_of,
)


def test_each_stage_produces_expected_output(spark, small_data, tmp_path):
    corpus_pipeline.run(spark, small_data, str(tmp_path))
    docs, labels = (
        brute_force.read(small_data, name) for name in ("documents", "labels")
    )
    non_toxic, exact_deduped, near_deduped, mixed, segments = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    for stage_output in (non_toxic, exact_deduped, near_deduped, mixed):
        assert list(stage_output.columns) == list(docs.columns) and len(
            stage_output.merge(docs)
        ) == len(stage_output)

    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] >= 0.99 and retention_by_label[1] <= 0.5
    assert sorted(exact_deduped.doc_id) == sorted(
        non_toxic.groupby("text").doc_id.max()
    )
    groups = find_near_duplicate_groups(
        dict(zip(exact_deduped.doc_id, exact_deduped.text)), 80
    )
    assert sorted(near_deduped.doc_id) == sorted(set(groups.values()))
    copy_counts = Counter(mixed.doc_id)
    assert (
        copy_counts.keys() < set(near_deduped.doc_id)
        and 1 < max(copy_counts.values()) <= 3
    )
    words_before, words_after = (
        df.text.map(words_of).map(len).sum() for df in (near_deduped, mixed)
    )
    assert abs(words_after - words_before) < 0.02 * words_before
    assert (
        Counter(segments.doc_id[segments.start == 0]) == copy_counts
        and (segments.ids.map(len) == 4 * segments.length).all()
    )


def test_resume_skips_completed_stages(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    missing_data_dir = str(tmp_path / "absent")
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        documents(spark, [(len(stage_name), stage_name, "a")]).write.parquet(
            f"{output_dir}/{stage_name}"
        )
    with pytest.raises(FileExistsError, match="toxicity"):
        corpus_pipeline.run(spark, missing_data_dir, output_dir)
    segments_df = corpus_pipeline.run(spark, missing_data_dir, output_dir, resume=True)
    assert collect_sorted_rows(segments_df, "doc_id") == [(len("mixing"),)]
    assert (
        corpus_pipeline.run(
            spark, missing_data_dir, output_dir, resume=True
        ).inputFiles()
        == segments_df.inputFiles()
    )

    (tmp_path / "half_written" / "toxicity").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="toxicity"):
        corpus_pipeline.run(
            spark, missing_data_dir, str(tmp_path / "half_written"), resume=True
        )


def test_handles_edge_case_documents_without_labels(spark, table, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    segments_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    near_deduped_df = spark.read.parquet(str(tmp_path / "out" / "near_dedup"))
    assert Counter(
        row.doc_id for row in near_deduped_df.select("doc_id").collect()
    ) == Counter([2, 3, 4, 6, None, 2**63 - 1, 7])
    assert (
        segments_df.where("start = 0").count()
        == spark.read.parquet(str(tmp_path / "out" / "mixing")).count()
        > 0
    )


def test_handles_empty_corpus(spark, table, tmp_path):
    docs_df = documents(spark, [])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.warns(UserWarning, match="Too few toxic examples"):
        assert corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out")
        ).isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "out" / "mixing")).columns == docs_df.columns
    )
