"""Render prompts from templates for a DataFrame of model requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    expr,
    lit,
    nullif,
    transform,
)

from tallyloom.frames import ColumnLike, column, require_columns, small_table
from tallyloom.functions.text import strip_to_null


@dataclass(frozen=True)
class PromptTemplate:
    """Prompt text and sampling settings for one task. ``examples`` holds few-shot (input, answer) pairs."""

    system_text: str
    instructions: str
    answer_cue: str
    examples: Sequence[tuple[str, str]] = ()
    temperature: float = 0.0
    max_tokens: int | None = None

    def opening(self, num_shots: int) -> str:
        """Build the prompt prefix from the instructions and the first ``num_shots`` examples."""
        formatted_examples = [
            f"Example {number}:\n{input_text}\n{self.answer_cue} {answer}"
            for number, (input_text, answer) in enumerate(
                self.examples[:num_shots], start=1
            )
        ]
        return "\n\n".join([self.instructions, *formatted_examples, ""])


def bullet_list(items: ColumnLike) -> Column:
    """Format the non-blank items as dash-prefixed lines, or return null if there are none."""
    lines = transform(
        column(items), lambda item: concat(lit("- "), strip_to_null(item))
    )
    return nullif(array_join(lines, "\n"), lit(""))


def render_prompts(
    requests_df: DataFrame, templates: Mapping[str, PromptTemplate]
) -> DataFrame:
    """Add ``system_text``, ``prompt``, ``temperature`` and ``max_tokens`` to each request.

    Requires the columns ``task``, ``shots`` and ``input_block``. Requests with a null input
    or no matching template are dropped.
    """
    require_columns(requests_df, ["task", "shots", "input_block"])
    templates_df = small_table(
        requests_df.sparkSession,
        (
            (
                task,
                template.system_text,
                [
                    template.opening(num_shots)
                    for num_shots in range(len(template.examples) + 1)
                ],
                template.answer_cue,
                template.temperature,
                template.max_tokens,
            )
            for task, template in templates.items()
        ),
        "task string, system_text string, openings array<string>, cue string,"
        " temperature double, max_tokens int",
    )
    prefix = expr("openings[greatest(0, least(shots, array_size(openings) - 1))]")
    return (
        requests_df.where(col("input_block").isNotNull())
        .join(broadcast(templates_df), "task")
        .withColumn("prompt", concat(prefix, "input_block", lit("\n"), "cue"))
        .drop("openings", "cue")
    )
