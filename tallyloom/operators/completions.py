"""Parse choices, token counts and structured replies from stored language model responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    when,
)

from tallyloom.frames import ColumnLike, with_columns_computed_once
from tallyloom.functions.strict_json import is_json, parse_json
from tallyloom.functions.text import strip

RESPONSE_SCHEMA = """
    model string,
    choices array<struct<message: struct<content: string>, finish_reason: string>>,
    usage struct<total_tokens: bigint>"""


def parse_response(response: ColumnLike) -> Column:
    """Parse a response into a :data:`RESPONSE_SCHEMA` struct, or null if it is not a JSON object."""
    return parse_json(response, RESPONSE_SCHEMA)


def extract_first_reply(response: ColumnLike) -> Column:
    """Return the text of a response's first choice, or null if there is none."""
    return get(parse_response(response)["choices"], 0)["message"]["content"]


def flatten_completions(calls_df: DataFrame, key: str) -> DataFrame:
    """Explode each ``response`` into one row per choice, with the call's token count on the first choice only.

    A call without choices produces one row with ``choice_no`` -1 and the reason in ``status``.
    """
    status = (
        when(col("response").isNull(), "pending")
        .when(col("parsed").isNull(), "malformed")
        .when(array_size("parsed.choices") > 0, "ok")
        .otherwise("no_choices")
    )
    choices_df = with_columns_computed_once(
        calls_df, parsed=parse_response("response")
    ).select(
        key,
        status.alias("status"),
        "parsed.model",
        "parsed.usage.total_tokens",
        posexplode_outer("parsed.choices").alias("at", "choice"),
    )
    return choices_df.select(
        key,
        coalesce("at", lit(-1)).alias("choice_no"),
        "status",
        when(col("status") == "ok", col("model")).alias("model"),
        strip(col("choice.message.content")).alias("text"),
        "choice.finish_reason",
        when(col("at") == 0, col("total_tokens")).alias("total_tokens"),
    )


def parse_replies(df: DataFrame, reply: Column, schema: str) -> DataFrame:
    """Parse JSON replies with the given schema into a ``value`` column.

    ``status`` is ``ok``, ``no_reply``, ``malformed`` or ``wrong_shape``; for the last two, ``raw``
    keeps the original reply for inspection.
    """
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(df, raw=reply), value=parse_json("raw", schema)
    )
    status = (
        when(col("raw").isNull(), "no_reply")
        .when(col("value").isNotNull(), "ok")
        .when(is_json("raw"), "wrong_shape")
        .otherwise("malformed")
    )
    return with_columns_computed_once(
        parsed_df, status=status, raw=when(col("value").isNull(), col("raw"))
    )
