"""Build a reusable passage index from a directory of files and retrieve citations from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.frames import repartition_if_small
from tallyloom.operators.retrieval import PassageIndex
from tallyloom.plans.knowledge.indexing import (
    FILE_KEY,
    read_current_files,
    report_documents,
    shared_collection,
)
from tallyloom.plans.knowledge.search import (
    SOURCES_PER_ANSWER,
    cite_passages,
    questions,
)
from tallyloom.storage import checkpoint, resolve_output_folder

CITATION_COLUMNS = ["file_name", "chunk_no", "score", "snippet"]


def index_files(files_df: DataFrame, folder: str) -> str:
    """Write document reports and a passage index under ``folder``, and return the index path.

    Files from a flat directory are shared across all collections.
    """
    documents_df = checkpoint(files_df.select(*FILE_KEY, "text", "is_loose"))
    report_documents(documents_df.select(FILE_KEY), folder)
    PassageIndex.build(
        repartition_if_small(documents_df),
        f"{folder}/passage_index",
        "file_name",
        shared_collection(documents_df),
    )
    return f"{folder}/passage_index"


def folder_cited_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    encoded_names: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Load a directory of text files, save its passage index, and cite three passages for each question.

    ``files_dir`` is either flat or has one subdirectory per collection. If omitted, the latest versions in
    the document table are used. Pass ``index_dir`` to reuse an existing index without reading any documents.
    """
    if index_dir is None:
        output_path = resolve_output_folder(spark, output_dir, "folder_cited_passages")
        index_dir = index_files(
            read_current_files(spark, data_dir, files_dir, encoded_names), output_path
        )
    citations_df = cite_passages(
        questions(spark, data_dir),
        PassageIndex.load(spark, index_dir),
        SOURCES_PER_ANSWER,
    )
    return citations_df.select(
        "question_id", "rank", "collection_id", *CITATION_COLUMNS
    )
