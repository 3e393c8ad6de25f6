"""Chat transcripts: message histories, tool calls and agent runs.

The operators take a DataFrame of messages in which rows with the same ``message_id`` are duplicates. They order
each conversation using sliced running aggregates, so a very long conversation does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from tallyloom.functions.dates import microseconds_between
from tallyloom.functions.strict_json import has_key, is_json_object
from tallyloom.functions.text import null_to_empty
from tallyloom.operators.joins import salted_join
from tallyloom.operators.ranking import collect_ordered_list
from tallyloom.operators.running import (
    SLICE_KEY,
    SORT_KEY,
    IS_SPLIT,
    RunningAggregate,
    split_into_slices,
    with_running_aggregates,
)
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import checkpoint

CONVERSATION_KEY = "conversation_id"
MESSAGE_ORDER = ["seq", "message_id"]
_HISTORY_SLICE_ROWS = 512


def conversation_histories(messages: DataFrame) -> DataFrame:
    """Build the ``history`` of roles and contents to send to a model for each user message.

    It contains the conversation's first system message, then all non-system messages up to and including this one.
    """
    entry = struct("role", "content")
    is_system = col("role") == "system"
    deduplicated = checkpoint(
        messages.select(CONVERSATION_KEY, *MESSAGE_ORDER, "role", "content").distinct()
    )
    system_prompts = (
        deduplicated.where(is_system)
        .groupBy(CONVERSATION_KEY)
        .agg(array(min_by(entry, struct(*MESSAGE_ORDER))).alias("opener"))
    )
    slices = split_into_slices(
        deduplicated.where(~is_system),
        [CONVERSATION_KEY],
        MESSAGE_ORDER,
        most_rows=_HISTORY_SLICE_ROWS,
    )
    running_window = (
        Window.partitionBy(SLICE_KEY)
        .orderBy(SORT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The output is much larger than the input, so Spark must not size these tasks by input bytes.
    n_partitions = get_shuffle_partitions(messages.sparkSession)
    turns = salted_join(
        slices.rows, system_prompts, [CONVERSATION_KEY], "message_id", "left"
    ).repartition(n_partitions, SLICE_KEY)
    turns = turns.withColumn("recent", collect_list(entry).over(running_window)).where(
        "role = 'user'"
    )
    history_cols = ["opener", "recent"]
    if slices.any_split:
        preceding = _preceding_slice_entries(
            slices.rows.where(IS_SPLIT).withColumn("entry", entry), n_partitions
        )
        turns, history_cols = turns.join(preceding, SLICE_KEY, "left"), [
            "opener",
            "earlier",
            "recent",
        ]
    history = concat(*(coalesce(name, array()) for name in history_cols))
    return turns.withColumn("history", history).select(
        "message_id",
        CONVERSATION_KEY,
        array_size("history").alias("n_messages"),
        "history",
    )


def _preceding_slice_entries(sliced: DataFrame, n_partitions: int) -> DataFrame:
    """Collect the entries that precede each slice by replicating every slice to all later slices in its group."""
    group = col(f"{SLICE_KEY}.group")
    slice_idx = col(f"{SLICE_KEY}.slice")
    slice_entries = sliced.groupBy(SLICE_KEY).agg(
        collect_ordered_list("entry", SORT_KEY).alias("entries")
    )
    last_slices = slice_entries.select(
        SLICE_KEY, F.max(slice_idx).over(Window.partitionBy(group)).alias("last")
    )
    replicated = (
        slice_entries.join(last_slices, SLICE_KEY)
        .where(slice_idx < col("last"))
        .repartition(n_partitions, SLICE_KEY)
    )
    replicated = replicated.withColumn(
        "slice", explode(sequence(slice_idx + 1, "last"))
    )
    rekeyed = replicated.select(
        struct(group, "slice").alias(SLICE_KEY), slice_idx.alias("rank"), "entries"
    )
    return (
        rekeyed.repartition(n_partitions, SLICE_KEY)
        .groupBy(SLICE_KEY)
        .agg(flatten(collect_ordered_list("entries")).alias("earlier"))
    )


def tool_events(messages: DataFrame) -> DataFrame:
    """Return one row per tool ``call``, indexed by ``call_no``, and one per tool result, with a null ``call_no``.

    ``tool_call_id`` links calls to their results.
    """
    is_result = col("role") == "tool"
    calls = when(col("role") == "assistant", col("tool_calls"))
    return (
        messages.where(col("role").isin("assistant", "tool"))
        .where(
            when(is_result, col("tool_call_id").isNotNull()).otherwise(
                array_size(calls) > 0
            )
        )
        .select("*", posexplode_outer(calls).alias("call_no", "call"))
        .withColumns(
            {
                "tool_call_id": when(is_result, col("tool_call_id")).otherwise(
                    col("call.id")
                ),
                "tool": col("call.function.name"),
            }
        )
    )


def _calls_with_next_result(
    events: DataFrame, order: Sequence, result_cols: Sequence[str]
) -> DataFrame:
    """Match each call to the next ``result`` with the same ``tool_call_id`` (a forward as-of join).

    IDs may be reused, so an equi-join would pair every call with every result for that ID.
    """
    result = when(col("call_no").isNull(), struct(*result_cols))
    matched = with_running_aggregates(
        checkpoint(events.distinct()),
        [CONVERSATION_KEY, "tool_call_id"],
        order,
        result=RunningAggregate("min", result, "after"),
    )
    return matched.where(col("call_no").isNotNull())


def trace_tool_calls(messages: DataFrame, known_tools: Sequence[str]) -> DataFrame:
    """Match each tool call to its next result, and validate its tool name and arguments.

    ``outcome`` is ``missing``, ``error`` or ``ok``.
    """
    arguments = null_to_empty(col("call.function.arguments"))
    content = null_to_empty("content")
    events = tool_events(messages).select(
        CONVERSATION_KEY,
        *MESSAGE_ORDER,
        "call_no",
        "tool_call_id",
        "tool",
        ((arguments == "") | is_json_object(arguments)).alias("arguments_ok"),
        (content.startswith("Error:") | has_key(content, "error")).alias("failed"),
    )
    calls = _calls_with_next_result(
        events, [*MESSAGE_ORDER, "call_no"], [*MESSAGE_ORDER, "failed"]
    )
    outcome = when(col("result").isNull(), "missing").when(
        col("result.failed"), "error"
    )
    return calls.select(
        "message_id",
        "call_no",
        CONVERSATION_KEY,
        "tool_call_id",
        "tool",
        col("tool").isin(*known_tools).eqNullSafe(True).alias("known_tool"),
        "arguments_ok",
        col("result.message_id").alias("result_message_id"),
        outcome.otherwise("ok").alias("outcome"),
    )


def time_tool_calls(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Match each call from :func:`tool_events` to its earliest result within ``timeout``, and compute the latency."""
    event_order = ["sent_at", col("call_no").isNull(), "message_id", "call_no"]
    calls = _calls_with_next_result(events, event_order, ["sent_at", "message_id"])
    with_latency = calls.withColumn(
        "wait", microseconds_between("sent_at", col("result.sent_at"))
    )
    within_timeout = (col("wait") <= timeout // timedelta(microseconds=1)).eqNullSafe(
        True
    )
    return with_latency.select(
        "message_id",
        "call_no",
        CONVERSATION_KEY,
        "sent_at",
        "tool",
        when(within_timeout, col("result.message_id")).alias("result_message_id"),
        when(within_timeout, col("wait")).alias("latency_us"),
        (~within_timeout).alias("timed_out"),
    )


def summarise_agent_runs(messages: DataFrame, tool_round_limit: int) -> DataFrame:
    """Summarise each agent run, which spans from one user message to the next in the same conversation.

    ``outcome`` is ``answered``, ``round_limit`` or ``unfinished``.
    """
    is_assistant = col("role") == "assistant"
    n_calls = when(is_assistant, coalesce(array_size("tool_calls"), lit(0)))
    steps = messages.where(col("role").isin("user", "assistant", "tool")).select(
        CONVERSATION_KEY,
        *MESSAGE_ORDER,
        "role",
        n_calls.alias("n_calls"),
        when(n_calls == 0, col("content")).alias("content"),
    )
    run_start = when(col("role") == "user", struct(*MESSAGE_ORDER))
    with_run = with_running_aggregates(
        checkpoint(steps.distinct()),
        [CONVERSATION_KEY],
        MESSAGE_ORDER,
        run=RunningAggregate("max", run_start),
    )
    n_rounds = count_if(col("n_calls") > 0)
    answer = F.min(when(col("n_calls") == 0, struct(*MESSAGE_ORDER, "content")))
    outcome = when(answer.isNotNull(), "answered").when(
        n_rounds >= tool_round_limit, "round_limit"
    )
    return (
        with_run.where(col("run").isNotNull())
        .groupBy(col("run.message_id").alias("opener_id"), CONVERSATION_KEY)
        .agg(
            n_rounds.alias("rounds"),
            coalesce(F.sum("n_calls"), lit(0)).alias("n_calls"),
            count_if(col("role") == "tool").alias("n_results"),
            outcome.otherwise("unfinished").alias("outcome"),
            answer["content"].alias("final_text"),
        )
        .withColumnRenamed("opener_id", "message_id")
    )
