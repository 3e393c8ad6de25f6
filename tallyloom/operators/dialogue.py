"""Route user messages according to the job coach's dialogue rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, get, lit, struct, when

from tallyloom.frames import with_columns_computed_once
from tallyloom.functions.text import normalize_text, strip
from tallyloom.operators.ranking import collect_ordered_list
from tallyloom.operators.running import RunningAggregate, with_running_aggregates
from tallyloom.operators.state_machine import with_state
from tallyloom.operators.transcripts import CONVERSATION_KEY, MESSAGE_ORDER
from tallyloom.storage import checkpoint

# Keywords that end a session, start each guided task, and end a bullet list.
EXIT_WORDS = ("quit", "exit")
BULLET_WORDS = ("bullet", "resume")
COVER_LETTER_WORDS = "cover letter"
DONE_WORD = "done"

_WILDCARD = "*"
_MESSAGE_KINDS = [
    "exit",
    "blank",
    "blocked",
    "bullets",
    "cover_letter",
    "chat",
    "done",
    "blocked_done",
]
# Transition table: state -> message kind -> (route, next state).
_TRANSITIONS = {
    "prompt": {
        "exit": ("exit", "closed"),
        "blank": ("blank", "prompt"),
        "blocked": ("blocked", "prompt"),
        "blocked_done": ("blocked", "prompt"),
        "bullets": ("bullets", "collecting_bullets"),
        "cover_letter": ("cover_letter", "asking_job_title"),
        _WILDCARD: ("chat", "prompt"),
    },
    "collecting_bullets": {
        "blank": ("blank", "collecting_bullets"),
        "done": ("bullets_done", "prompt"),
        "blocked_done": ("bullets_done", "prompt"),
        _WILDCARD: ("bullet_line", "collecting_bullets"),
    },
    "asking_job_title": {_WILDCARD: ("job_title", "asking_background")},
    "asking_background": {_WILDCARD: ("background", "prompt")},
    "closed": {_WILDCARD: ("after_exit", "closed")},
}


def route_at_prompt(text: Column, flagged: Column) -> Column:
    """Return the route for a trimmed, lowercased message at the prompt, using the first matching rule."""
    return (
        when(text.isin(*EXIT_WORDS), "exit")
        .when(text == "", "blank")
        .when(flagged, "blocked")
        .when(text.rlike("|".join(BULLET_WORDS)), "bullets")
        .when(text.contains(COVER_LETTER_WORDS), "cover_letter")
        .otherwise("chat")
    )


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add a ``route`` to each message independently, ignoring conversation state."""
    normalized_df = with_columns_computed_once(
        messages_df, _text=normalize_text("content")
    )
    return normalized_df.withColumn(
        "route", route_at_prompt(normalized_df["_text"], normalized_df.flagged)
    ).drop("_text")


def replay_sessions(user_messages_df: DataFrame) -> DataFrame:
    """Replay each conversation through the dialogue state machine and assign every message a ``route``.

    Duplicates of a ``message_id`` count once. Only the message kind is shuffled, not its text.
    """
    text, flagged = col("text"), col("flagged")
    done_kind = when(flagged, "blocked_done").otherwise("done")
    kind = when(text == DONE_WORD, done_kind).otherwise(route_at_prompt(text, flagged))
    symbol = (array_position(lit(_MESSAGE_KINDS), kind) - 1).cast("int").alias("symbol")
    messages_df = with_columns_computed_once(
        user_messages_df, text=normalize_text("content")
    )
    messages_df = checkpoint(
        messages_df.select(CONVERSATION_KEY, *MESSAGE_ORDER, symbol).distinct()
    )

    states = list(_TRANSITIONS)
    outcomes = [
        [rules.get(k, rules[_WILDCARD]) for rules in _TRANSITIONS.values()]
        for k in _MESSAGE_KINDS
    ]
    routes = lit([[route for route, _ in row] for row in outcomes])
    transitions = [
        [states.index(next_state) for _, next_state in row] for row in outcomes
    ]
    states_df = with_state(
        messages_df, [CONVERSATION_KEY], MESSAGE_ORDER, "symbol", transitions
    )
    route = get(get(routes, "symbol"), "state")
    return states_df.select("message_id", CONVERSATION_KEY, "seq", route.alias("route"))


def extract_guided_tasks(user_messages_df: DataFrame) -> DataFrame:
    """Extract the user's input for each guided task, keyed by the ``message_id`` that started it.

    A ``rewrite`` task has ``bullets``; a ``cover_letter`` task has a ``job_title`` and a background
    in ``input_text``. ``finished`` is false if the session ended before the task was complete.
    """
    route = col("route")
    sort_key = struct(*MESSAGE_ORDER)
    starts_task = route.isin("bullets", "cover_letter")
    ends_task = route.isin("bullets_done", "background")
    steps_df = replay_sessions(user_messages_df).where(
        starts_task | ends_task | route.isin("bullet_line", "job_title")
    )
    texts_df = user_messages_df.select(
        "message_id", strip("content").alias("text")
    ).dropDuplicates(["message_id"])
    task_steps_df = with_running_aggregates(
        checkpoint(steps_df.join(texts_df, "message_id")),
        [CONVERSATION_KEY],
        MESSAGE_ORDER,
        opener=RunningAggregate("max", when(starts_task, sort_key)),
        gets_closed=RunningAggregate("max", ends_task, "after"),
    )
    # An unfinished bullet list can span the rest of the conversation, so do not collect it.
    is_submitted_bullet = (route == "bullet_line") & col("gets_closed")
    tasks_df = task_steps_df.groupBy("opener", CONVERSATION_KEY).agg(
        when(bool_or(route == "bullets"), "rewrite")
        .otherwise("cover_letter")
        .alias("task"),
        collect_ordered_list("text", rank=sort_key, where=is_submitted_bullet).alias(
            "bullets"
        ),
        F.max(when(route == "job_title", col("text"))).alias("job_title"),
        F.max(when(route == "background", col("text"))).alias("input_text"),
        bool_or(ends_task).alias("finished"),
    )
    return tasks_df.select("opener.message_id", *tasks_df.columns[1:])
