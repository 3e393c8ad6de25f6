"""Structured Streaming jobs that ingest a table incrementally and persist their results to tables.

Each run processes all data that has arrived since the last run with the same ``output_dir``, then stops.
Late rows are never dropped, so no watermarks are used. State is kept in date-partitioned tables
rather than in an unbounded state store.
"""

from tallyloom.streaming.assistant import (
    stream_route_counts,
    stream_token_usage,
    stream_tool_call_latency,
)
from tallyloom.streaming.forecasts import stream_forecast_verdicts
from tallyloom.streaming.questions import stream_question_sources
from tallyloom.streaming.yearly_files import stream_yearly_file_stats

__all__ = [
    "stream_forecast_verdicts",
    "stream_question_sources",
    "stream_route_counts",
    "stream_token_usage",
    "stream_tool_call_latency",
    "stream_yearly_file_stats",
]
