"""Build LLM requests and parse logged responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, posexplode_outer, when

from tallyloom.frames import with_columns_computed_once
from tallyloom.functions.text import strip
from tallyloom.operators.completions import (
    extract_first_reply,
    flatten_completions,
    parse_replies,
)
from tallyloom.operators.generation import LanguageModel, generate
from tallyloom.operators.metrics import (
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from tallyloom.operators.prompts import render_prompts
from tallyloom.plans.assistant.templates import TEMPLATES, input_block
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import read_table
from tallyloom.storage import resolve_output_folder

SENTIMENTS = ("positive", "negative", "mixed")
OTHER = "other"


def read_distinct_calls(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the logged calls matching ``condition``, deduplicated by ``call_id``."""
    return (
        read_table(spark, data_dir, "model_calls")
        .where(condition)
        .dropDuplicates(["call_id"])
    )


def build_requests(calls: DataFrame) -> DataFrame:
    """Build a model request for each call that has all required inputs."""
    return render_prompts(
        with_columns_computed_once(calls, input_block=input_block()), TEMPLATES
    ).select(
        "call_id",
        "task",
        "shots",
        "temperature",
        "max_tokens",
        "input_block",
        "system_text",
        "prompt",
    )


def prompt_requests_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render model requests from raw inputs: instructions, examples, input and sampling settings."""
    return build_requests(read_distinct_calls(spark, data_dir))


def batch_text_generation(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output_dir: str | None = None,
) -> DataFrame:
    """Run batch inference on all pending requests and write the model's replies.

    A rerun with the same ``output_dir`` sends only the requests that have no reply yet.
    """
    output_path = resolve_output_folder(spark, output_dir, "batch_text_generation")
    pending_requests = build_requests(
        read_distinct_calls(spark, data_dir, "response is null")
    )
    replies = generate(pending_requests, "call_id", model, f"{output_path}/replies")
    return write_table(
        replies.select("call_id", "task", "model", "reply", "error"),
        f"{output_path}/calls",
    )


def completion_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored responses into one row per choice, counting each response's tokens once."""
    return flatten_completions(read_distinct_calls(spark, data_dir), "call_id")


def sentiment_replies_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse structured sentiment replies into columns, keeping malformed ones for inspection."""
    replies = parse_replies(
        read_distinct_calls(spark, data_dir, "task = 'sentiment_json'"),
        strip(extract_first_reply("response")),
        "sentiment string, confidence double, reason string",
    )
    return replies.select("call_id", "status", "value.*", "raw")


def bullet_rewrite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode resume rewrites into pairs of original and improved bullets, keeping malformed replies.

    ``was_submitted`` indicates whether the model's "original" matches one of the call's input bullets.
    """
    replies = parse_replies(
        read_distinct_calls(spark, data_dir, "task = 'rewrite'"),
        extract_first_reply("response"),
        "array<struct<original: string, improved: string>>",
    )
    return replies.select(
        "*", posexplode_outer("value").alias("at", "pair")
    ).selectExpr(
        "call_id",
        "coalesce(at + 1, 0) as pair_no",
        "if(status = 'ok' and at is null, 'empty', status) as status",
        "pair.original",
        "pair.improved",
        "array_contains(bullets, pair.original) <=> true as was_submitted",
        "raw",
    )


def _sentiment_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by human label, predicted sentiment and number of few-shot examples."""
    labelled_calls = read_distinct_calls(
        spark,
        data_dir,
        (col("task") == "sentiment") & col("human_label").isin(*SENTIMENTS),
    )
    replies = with_columns_computed_once(
        labelled_calls, reply=lower(strip(extract_first_reply("response")))
    )
    reply = col("reply")
    predictions = replies.where(reply.isNotNull()).withColumn(
        "reply", when(reply.isin(*SENTIMENTS), reply).otherwise(OTHER)
    )
    return outcome_counts(predictions, "human_label", "reply", ["shots"])


def sentiment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build confusion matrices of zero-, one- and few-shot sentiment replies against human labels."""
    return confusion_matrix(
        _sentiment_confusion_counts(spark, data_dir),
        SENTIMENTS,
        [*SENTIMENTS, OTHER],
        ["shots"],
    )


def sentiment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy of the sentiment replies by number of few-shot examples."""
    return classification_report(
        _sentiment_confusion_counts(spark, data_dir), ["shots"]
    )
