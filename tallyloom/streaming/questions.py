"""Streaming job that retrieves source passages for incoming questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.frames import small_table
from tallyloom.operators.retrieval import PassageIndex
from tallyloom.plans.knowledge.citing import index_files
from tallyloom.plans.knowledge.indexing import read_current_files
from tallyloom.plans.knowledge.search import cite_passages
from tallyloom.sources.index_tables import is_saved_index
from tallyloom.sources.tables import stream_table
from tallyloom.storage import checkpoint, exists, resolve_output_folder
from tallyloom.streaming.batches import append_batch, process_available_batches

SOURCES_SCHEMA = """
    question_id bigint, collection_id bigint, asked_at timestamp_ntz, status string, file_name string,
    chunk_no int, score double, snippet string"""


def match_questions_to_sources(
    spark: SparkSession, data_dir: str, index_dir: str, folder: str
) -> DataFrame:
    """Append the top-ranked source for each new question to a table under ``folder``, using only the saved index."""
    index = PassageIndex.load(spark, index_dir)
    empty_df = small_table(spark, [], SOURCES_SCHEMA)
    path = f"{folder}/sources"
    status = (
        when(col("rank") == 1, "cited")
        .when(col("has_passages"), "no_match")
        .otherwise("no_documents")
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        citations = cite_passages(checkpoint(index.with_coverage(batch_df)), index, 1)
        append_batch(
            citations.withColumn("status", status).select(empty_df.columns),
            path,
            "status",
            batch_no,
        )

    process_available_batches(
        stream_table(spark, data_dir, "kb_questions").select(
            *empty_df.columns[:3], "text"
        ),
        folder,
        process_batch,
    )
    return (
        spark.read.schema(SOURCES_SCHEMA).parquet(path).select(empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def stream_question_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Match each incoming question to its top-ranked source in the saved passage index, or record why none matched.

    If ``index_dir`` is not provided, the first run indexes the current documents and later runs reuse that index.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_question_sources")
    if index_dir is None:
        index_dir = f"{folder}/passage_index"
        if not is_saved_index(spark, index_dir):
            index_files(read_current_files(spark, data_dir), folder)
    return match_questions_to_sources(spark, data_dir, index_dir, folder)
