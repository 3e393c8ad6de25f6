"""Streaming metrics for model calls, coach messages and tool calls."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.frames import repartition_if_small, with_columns_computed_once
from tallyloom.functions.dates import hour_start
from tallyloom.operators.completions import parse_response
from tallyloom.operators.dialogue import route_messages
from tallyloom.operators.ranking import first_per_group
from tallyloom.operators.transcripts import (
    CONVERSATION_KEY,
    time_tool_calls,
    tool_events,
)
from tallyloom.plans.assistant.chats import COACH_USER_FILTER
from tallyloom.sources.keyed_table import KeyedTable, week_partition
from tallyloom.sources.tables import stream_table
from tallyloom.storage import checkpoint, resolve_output_folder
from tallyloom.streaming.batches import (
    DatePartitionedLog,
    append_batch,
    process_available_batches,
)

USAGE_SCHEMA = """
    hour_start timestamp_ntz, model string, n_calls bigint, total_tokens bigint, n_truncated bigint"""
ROUTE_SCHEMA = "account_id bigint, day date, route string, n_messages bigint"
LATENCY_SCHEMA = """
    message_id bigint, call_no int, conversation_id bigint, sent_at timestamp_ntz, tool string,
    result_message_id bigint, latency_us bigint, timed_out boolean"""
TOOL_TIMEOUT = timedelta(minutes=10)


def _get_totals_table(
    spark: SparkSession, path: str, schema: str, key: list[str], time_column: str
) -> KeyedTable:
    """Return a week-partitioned table that merges rows by summing the non-key columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        metric_columns = [name for name in df.columns if name not in key]
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    return KeyedTable(spark, path, schema, key, week_partition(time_column), sum_by_key)


def stream_token_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly calls, tokens and truncated responses per model from the stream of logged calls."""
    folder = resolve_output_folder(spark, output_dir, "stream_token_usage")
    dedup_log = DatePartitionedLog(f"{folder}/seen_calls", "called_at")
    table = _get_totals_table(
        spark, f"{folder}/usage", USAGE_SCHEMA, ["hour_start", "model"], "hour_start"
    )

    def process_batch(calls: DataFrame, batch_no: int) -> None:
        usage = with_columns_computed_once(
            repartition_if_small(calls), parsed=parse_response("response")
        ).selectExpr(
            "call_id",
            "called_at",
            "coalesce(parsed.model, 'unknown') as model",
            "coalesce(parsed.usage.total_tokens, 0) as total_tokens",
            "int(array_contains(parsed.choices.finish_reason, 'length') <=> true) as n_truncated",
        )
        new_calls = dedup_log.first_arrivals(usage, "call_id", batch_no)
        hourly_df = new_calls.withColumns(
            {"hour_start": hour_start("called_at"), "n_calls": lit(1)}
        )
        table.upsert(hourly_df, str(batch_no))

    process_available_batches(
        stream_table(spark, data_dir, "model_calls").select(
            "call_id", "called_at", "response"
        ),
        folder,
        process_batch,
    )
    return table.read()


def stream_route_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming job-coach messages and count them per account, day and route.

    Messages are written partitioned by route; blocked messages go to a separate table.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_route_counts")
    dedup_log = DatePartitionedLog(f"{folder}/seen_messages", "sent_at")
    table = _get_totals_table(
        spark, f"{folder}/counts", ROUTE_SCHEMA, ["account_id", "day", "route"], "day"
    )

    def process_batch(messages: DataFrame, batch_no: int) -> None:
        new_messages = dedup_log.first_arrivals(messages, "message_id", batch_no)
        append_batch(
            new_messages.where("route != 'blocked'"),
            f"{folder}/routed",
            "route",
            batch_no,
        )
        append_batch(
            new_messages.where("route = 'blocked'"),
            f"{folder}/blocked",
            "route",
            batch_no,
        )
        daily_df = new_messages.withColumns(
            {"day": col("sent_at").cast("date"), "n_messages": lit(1)}
        )
        table.upsert(daily_df, str(batch_no))

    routed_df = route_messages(
        stream_table(spark, data_dir, "chat_messages").where(COACH_USER_FILTER)
    )
    columns = [
        "message_id",
        CONVERSATION_KEY,
        "account_id",
        "seq",
        "sent_at",
        "content",
        "route",
    ]
    process_available_batches(routed_df.select(*columns), folder, process_batch)
    return table.read()


def stream_tool_call_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match tool calls to their results in an out-of-order stream and report latencies and timeouts.

    A call is initially stored as timed out and is updated whenever a result with a lower latency arrives.
    Calls and results are both logged, so they can arrive in either order, even across restarts.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_tool_call_latency")
    event_log = DatePartitionedLog(f"{folder}/tool_events", "sent_at")
    primary_key = ["message_id", "call_no"]
    join_key = [CONVERSATION_KEY, "tool_call_id"]
    keep_earliest_result = partial(
        first_per_group,
        group=primary_key,
        order=["timed_out", "latency_us", "result_message_id"],
    )
    table = KeyedTable(
        spark,
        f"{folder}/calls",
        LATENCY_SCHEMA,
        primary_key,
        week_partition("sent_at"),
        keep_earliest_result,
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        events = checkpoint(batch_df.distinct())
        lookup_days = {
            day + timedelta(offset)
            for day in event_log.days_of(events)
            for offset in (-1, 0, 1)
        }
        related_events = event_log.earlier(events, lookup_days, batch_no).join(
            events.select(join_key).distinct(), join_key, "left_semi"
        )
        event_log.append(events, batch_no)
        table.upsert(
            time_tool_calls(events.unionByName(related_events), TOOL_TIMEOUT),
            str(batch_no),
        )

    events = tool_events(stream_table(spark, data_dir, "chat_messages"))
    process_available_batches(
        events.select(*primary_key, *join_key, "sent_at", "tool"), folder, process_batch
    )
    return table.read().selectExpr(
        *primary_key,
        CONVERSATION_KEY,
        "tool",
        "result_message_id",
        "latency_us div 1000 as latency_ms",
        "timed_out",
    )
