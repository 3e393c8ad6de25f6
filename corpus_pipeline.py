"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input schema, including extra columns of any name. Every stage treats null text as empty,
processes long text without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.documents import limit_arrow_batch_size
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.queries import (
    train_production_toxicity_model,
    mix_for_training,
    pack_for_training,
)
from tallyloom.llm.toxicity import drop_toxic
from tallyloom.session import get_session
from tallyloom.sources.tables import read_table
from tallyloom.storage import exists, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Classification depends only on the text, so duplicate rows get the same result, with or without an id. Empty text
    gives no evidence of toxicity. If there are no usable labels, a warning is issued and all rows are kept.
    """
    return drop_toxic(docs, train_production_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id.

    Null and empty texts are treated as equal. Duplicate rows are kept once, and rows with a null id are kept.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share at least 80% of their five-word shingles and keep the smallest id per cluster.

    Texts with no words never match and are kept, as are rows with a null id. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count.

    A null source is treated as its own source, and empty text counts as zero words. Duplicate rows are sampled
    together, as are a source's rows with a null id.
    """
    return mix_for_training(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return the segments with their token ids and positions in the packed sequences.

    Empty text yields only the end token, and long text spans multiple sequences. Rows with duplicate or null ids are
    all packed and numbered by ``copy``. Other columns are dropped.
    """
    limit_arrow_batch_size(spark)
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage to ``<output_dir>/<name>`` and reading it back.

    With ``resume``, leading stages completed by a previous run are reused. Output is never overwritten: if a
    pending stage's directory already exists, ``FileExistsError`` is raised before any stage runs.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    paths = [f"{output_root}/{name}" for name, _ in STAGES]
    completed = list(
        takewhile(lambda path: resume and exists(spark, f"{path}/_SUCCESS"), paths)
    )
    if conflicts := [path for path in paths[len(completed) :] if exists(spark, path)]:
        raise FileExistsError(
            f"An earlier run left {conflicts}. Resume it, clear those or choose another folder."
        )

    docs = (
        spark.read.parquet(completed[-1])
        if completed
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[len(completed) :]:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("output_dir", help="new folder for the result of every stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that the folder already holds",
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.output_dir, options.resume)
