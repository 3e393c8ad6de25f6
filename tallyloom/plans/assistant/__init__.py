"""Jobs for chat transcripts and logged LLM calls."""

from tallyloom.plans.assistant.calls import (
    batch_text_generation,
    bullet_rewrite_pairs,
    completion_choices,
    prompt_requests_render,
    sentiment_classification_report,
    sentiment_confusion_matrix,
    sentiment_replies_parse,
)
from tallyloom.plans.assistant.chats import (
    agent_run_outcomes,
    coach_session_replay,
    coach_task_requests,
    conversation_history,
    tool_call_trace,
)

__all__ = [
    "agent_run_outcomes",
    "batch_text_generation",
    "bullet_rewrite_pairs",
    "coach_session_replay",
    "coach_task_requests",
    "completion_choices",
    "conversation_history",
    "prompt_requests_render",
    "sentiment_classification_report",
    "sentiment_confusion_matrix",
    "sentiment_replies_parse",
    "tool_call_trace",
]
