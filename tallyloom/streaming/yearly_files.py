"""Streaming ingestion of yearly well-being files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from tallyloom.plans.happiness.loading import SCORE, parse_yearly_files
from tallyloom.sources.delivery import Delivery, stream_delivery
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.storage import resolve_output_folder
from tallyloom.streaming.batches import append_batch, process_available_batches

STATISTICS_SCHEMA = """
    year int, n_files bigint, n_rows bigint, n_scores bigint, mean_score double, squares double"""


def _compute_yearly_statistics(df: DataFrame) -> DataFrame:
    return df.groupBy("year").agg(
        count_distinct("file_id").alias("n_files"),
        count("*").alias("n_rows"),
        count(SCORE).alias("n_scores"),
        avg(SCORE).alias("mean_score"),
        (var_pop(SCORE) * count(SCORE)).alias("squares"),
    )


def _merge_statistics(statistics: DataFrame) -> DataFrame:
    """Merge the existing and new statistics for each year; ``squares`` is the sum of squared deviations."""
    n = col("n_scores")
    mean = col("mean_score")
    year_window = Window.partitionBy("year")
    pooled_mean = try_divide(
        F.sum(n * mean).over(year_window), F.sum(n).over(year_window)
    )
    return (
        statistics.withColumn("overall", pooled_mean)
        .groupBy("year")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_files", "n_rows", "n_scores")),
            F.max("overall").alias("mean_score"),
            F.sum(col("squares") + n * (mean - col("overall")) ** 2).alias("squares"),
        )
    )


def stream_yearly_file_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Append new yearly files to the panel table and incrementally update the per-year score statistics."""
    folder = resolve_output_folder(spark, output_dir, "stream_yearly_file_stats")
    table = KeyedTable(
        spark,
        f"{folder}/statistics",
        STATISTICS_SCHEMA,
        ["year"],
        lit(0),
        _merge_statistics,
    )

    def process_batch(files: DataFrame, batch_no: int) -> None:
        valid_df, rejected_df = parse_yearly_files(Delivery.from_table(files))
        append_batch(valid_df, f"{folder}/panel", "year", batch_no)
        append_batch(rejected_df, f"{folder}/rejected_lines", "reason", batch_no)
        table.upsert(_compute_yearly_statistics(valid_df), str(batch_no))

    process_available_batches(
        stream_delivery(spark, data_dir, files_dir, "yearly"), folder, process_batch
    )
    sample_stddev = sqrt(try_divide("squares", col("n_scores") - 1))
    return table.read().withColumn("std_score", sample_stddev).drop("squares")
