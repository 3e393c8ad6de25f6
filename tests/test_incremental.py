"""Tests that persisted tables and streams stay correct under replays, failures and any batching of their input."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.weather import archive
from tallyloom.sources import keyed_table
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.storage import publish_text
from tallyloom.streaming import stream_token_usage
from tests.awkward_tables import DST_GAP_TIME, write_rows
from tests.comparison import assert_matches_sql, collect_sorted_tuples

SCHEMA = "id int, version int, value string"
JOB_INPUTS = {
    "panel_revision_upsert": "happiness_panel",
    "weather_archive_merge": "weather_payloads",
    "keyword_index_refresh": "kb_documents",
    "stream_yearly_file_stats": "csv_files",
    "stream_token_usage": "model_calls",
    "stream_route_counts": "chat_messages",
    "stream_tool_call_latency": "chat_messages",
}


def stop_before_commit(*_):
    raise OSError("stopped")


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path, monkeypatch):
    deduplicate = partial(latest_per_key, key=["id"], version=["version"])
    target = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], expr("id div 10"), deduplicate
    )
    assert target.read().isEmpty()
    target.upsert(table([(1, 2, "a"), (11, 1, "b"), (-11, 1, "c")], SCHEMA), "first")
    updates = table([(1, 1, "late"), (2, 1, "new"), (11, 2, None)], SCHEMA)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(keyed_table, "publish_text", stop_before_commit)
        target.upsert(updates, "second")
    assert collect_sorted_tuples(target.read()) == [
        (-11, 1, "c"),
        (1, 2, "a"),
        (11, 1, "b"),
    ]

    for _ in range(2):
        target.upsert(updates, "second")
    assert collect_sorted_tuples(target.read()) == [
        (-11, 1, "c"),
        (1, 2, "a"),
        (2, 1, "new"),
        (11, 2, None),
    ]
    superseded = [folder.rpartition("@")[2] for folder in target.superseded_folders()]
    assert superseded == [
        f"{name}/part={part}/bucket=0"
        for name in ("first", "second")
        for part in (0, 1)
    ]

    before = collect_sorted_tuples(target.read())
    target.upsert(updates, "second_under_another_name")
    assert collect_sorted_tuples(target.read()) == before


def test_merge_parses_only_new_payloads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    session, parsed_ids = spark.newSession(), []
    session.conf.set("spark.tallyloom.bucketRows", 8)
    body = json.dumps(
        {"daily": {"time": ["2023-03-01"], **dict.fromkeys(archive.MEASURES, [1.0])}}
    )

    def parse_spy(payloads, original=archive.unfold_replies):
        parsed_ids.extend(row.payload_id for row in payloads.collect())
        return original(payloads)

    def write_and_merge(part, payload_ids):
        rows = [
            (payload_id, payload_id % 100, None, DST_GAP_TIME, 200, body)
            for payload_id in payload_ids
        ]
        write_rows(
            tmp_path / "weather_payloads.parquet" / f"{part}.parquet",
            "weather_payloads",
            rows,
        )
        return archive.weather_archive_merge(
            session, str(tmp_path), str(tmp_path / "out"), batches=2
        )

    monkeypatch.setattr(archive, "unfold_replies", parse_spy)
    before = write_and_merge("first", range(100, 160))
    after = write_and_merge("later", [70, 205, 901])
    assert sorted(parsed_ids) == [70, *range(100, 160), 205, 901]
    latest_by_location = {
        payload_id % 100: payload_id for payload_id in sorted(parsed_ids)
    }
    assert collect_sorted_tuples(after, "location_id", "payload_id") == sorted(
        latest_by_location.items()
    )
    assert (
        len(set(before.inputFiles()) - set(after.inputFiles())) <= 3
        and len(before.inputFiles()) >= 8
    )


def test_batch_replayed_after_commit_is_not_double_counted(
    spark, awkward_data, tmp_path, monkeypatch
):
    def fail_after_commit(*args):
        publish_text(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(keyed_table, "publish_text", fail_after_commit)
        stream_token_usage(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        stream_token_usage(spark, awkward_data, str(tmp_path)),
        "stream_token_usage",
        awkward_data,
    )
