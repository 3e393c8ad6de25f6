"""Load, chunk and index knowledge base files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
)

from tallyloom.frames import repartition_if_small
from tallyloom.functions.text import keyword_tokens, snippet
from tallyloom.operators.ranking import latest_per_key
from tallyloom.operators.retrieval import PASSAGE_KEY, PassageIndex, chunk_documents
from tallyloom.sources.arrivals import iter_unmerged_batches
from tallyloom.sources.corpus import LOOSE_COLLECTION, read_text_corpus
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.sinks import write_reports
from tallyloom.sources.tables import read_table
from tallyloom.storage import resolve_output_folder

FILE_KEY = ["collection_id", "file_name"]
KEYWORD_INDEX_PARTITIONS = 16
KEYWORD_INDEX_SCHEMA = """
    collection_id bigint, file_name string, modified_at timestamp_ntz, document_id bigint,
    tokens array<string>"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document table, including all versions of each file."""
    return read_table(spark, data_dir, "kb_documents")


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each file."""
    return latest_per_key(versions, FILE_KEY, ["modified_at", "document_id"])


def read_current_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    encoded_names: bool = False,
) -> DataFrame:
    """Read the files under ``files_dir``, defaulting to the current, non-empty versions in the document table."""
    if files_dir:
        return read_text_corpus(spark, files_dir, encoded_names)
    return (
        current_versions(documents(spark, data_dir))
        .where(col("text") != "")
        .withColumn("is_loose", lit(False))
    )


def shared_collection(files_df: DataFrame) -> int | None:
    """Return the collection ID shared by all questions if every file comes from a flat directory, else None."""
    return LOOSE_COLLECTION if files_df.where("NOT is_loose").isEmpty() else None


def report_documents(names_df: DataFrame, folder: str) -> None:
    """Write the loaded document names and the document count per collection."""
    counts_df = names_df.groupBy("collection_id").agg(count("*").alias("n_documents"))
    write_reports(
        names_df.sparkSession,
        folder,
        document_counts=counts_df,
        document_names=names_df,
    )


def corpus_folder_load(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    encoded_names: bool = False,
) -> DataFrame:
    """Load one document per file, with its name, size and a preview.

    ``files_dir`` has one subdirectory per collection. If omitted, the current, non-empty versions
    in the document table are used.
    """
    return read_current_files(spark, data_dir, files_dir, encoded_names).select(
        *FILE_KEY,
        "text",
        char_length("text").cast("bigint").alias("n_chars"),
        octet_length("text").cast("bigint").alias("n_bytes"),
        snippet("text").alias("snippet"),
    )


def open_keyword_index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each file's current tokens, hash-partitioned by collection and file name.

    An emptied file keeps a tombstone row with no tokens, so a late-arriving older version cannot restore it.
    """
    partition_expr = pmod(F.hash(*FILE_KEY), lit(KEYWORD_INDEX_PARTITIONS))
    return KeyedTable(
        spark, path, KEYWORD_INDEX_SCHEMA, FILE_KEY, partition_expr, current_versions
    )


def keyword_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the keyword index as files are added, edited and emptied.

    A rerun resumes where the previous run stopped and tokenises only new versions.
    """
    output_path = resolve_output_folder(spark, output_dir, "keyword_index_refresh")
    index = open_keyword_index_table(spark, f"{output_path}/keyword_index")
    for batch_name, batch_df in iter_unmerged_batches(
        index, documents(spark, data_dir), "document_id", batches
    ):
        index.upsert(
            repartition_if_small(batch_df).withColumn("tokens", keyword_tokens("text")),
            batch_name,
        )
    return index.read().select(
        *FILE_KEY, explode("tokens").alias("token"), "document_id"
    )


def document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into overlapping passages with source metadata."""
    passages_df = chunk_documents(repartition_if_small(documents(spark, data_dir)))
    return passages_df.select(*PASSAGE_KEY, *FILE_KEY, "first_word", "n_words", "text")


def chunk_vector_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the passage index, and return the term weights for each passage."""
    index_dir = f"{resolve_output_folder(spark, output_dir, 'chunk_vector_index')}/passage_index"
    weights_df = PassageIndex.build(
        repartition_if_small(documents(spark, data_dir)), index_dir
    ).weights()
    return weights_df.select(
        *PASSAGE_KEY, "term", "collection_id", "term_count", "df", "weight"
    )
