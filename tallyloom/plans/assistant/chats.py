"""Replay and audit job-coach and data-agent transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.operators.dialogue import extract_guided_tasks, replay_sessions
from tallyloom.operators.transcripts import (
    summarise_agent_runs,
    conversation_histories,
    trace_tool_calls,
)
from tallyloom.plans.assistant.calls import build_requests
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint

# The data agent's allowed tools and its maximum number of tool-call rounds per run.
AGENT_TOOLS = (
    "list_csv_files",
    "load_csv",
    "get_columns",
    "summarize_columns",
    "describe_column",
    "plot_data",
    "compute_correlation",
)
TOOL_ROUND_LIMIT = 5
COACH_USER_FILTER = "app = 'coach' and role = 'user'"
COVER_LETTER_EXAMPLES = 2


def coach_session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay job-coach sessions through the dialogue rules and classify each user message."""
    return replay_sessions(
        read_table(spark, data_dir, "chat_messages").where(COACH_USER_FILTER)
    )


def coach_task_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the rewrite and cover-letter requests from job-coach sessions.

    ``status`` is ``ready``, ``missing_input`` if the user left a required field blank, or
    ``abandoned`` if the session ended mid-task. Only ready tasks have a prompt.
    """
    tasks = checkpoint(
        extract_guided_tasks(
            read_table(spark, data_dir, "chat_messages").where(COACH_USER_FILTER)
        )
    )
    shots = when(col("task") == "cover_letter", COVER_LETTER_EXAMPLES).otherwise(0)
    calls = tasks.where("finished").withColumns(
        {"call_id": col("message_id"), "shots": shots}
    )
    requests = build_requests(calls).selectExpr(
        "call_id as message_id", "input_block", "prompt"
    )
    status = when(~col("finished"), "abandoned").when(
        col("prompt").isNull(), "missing_input"
    )
    return tasks.join(requests, "message_id", "left").select(
        "message_id",
        "conversation_id",
        "task",
        status.otherwise("ready").alias("status"),
        "input_block",
        "prompt",
    )


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered message history that a stateless model needs for each user turn."""
    return conversation_histories(read_table(spark, data_dir, "chat_messages"))


def tool_call_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tool call to its result, and flag unknown tools, invalid arguments and errors."""
    return trace_tool_calls(read_table(spark, data_dir, "chat_messages"), AGENT_TOOLS)


def agent_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each data-agent run: its tool usage and whether it answered or hit the round limit."""
    messages = read_table(spark, data_dir, "chat_messages").where("app = 'analyst'")
    return summarise_agent_runs(messages, TOOL_ROUND_LIMIT)
