"""End-to-end happiness analyses, from source files to reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bround, coalesce, col, lit

from tallyloom.frames import require_columns, small_table
from tallyloom.operators.charts import box_stats, histogram, xy_series
from tallyloom.operators.cleaning import (
    coerce_numeric,
    normalize_columns,
    numeric_columns,
    rename_synonyms,
    select_numeric,
)
from tallyloom.operators.correlation import bonferroni_screen, corr_matrix, pearson_test
from tallyloom.operators.profile import (
    DESCRIBE_STATS,
    count_distinct,
    describe,
    describe_columns,
    group_mean,
)
from tallyloom.operators.ranking import (
    collect_ordered_list,
    rank_groups,
    sort_rows,
    top_by_measure,
)
from tallyloom.operators.significance import ttest_independent
from tallyloom.plans.happiness.loading import (
    FACTORS,
    MERGED_FILE_NAME,
    REGION,
    SCORE,
    WORKSPACE_LAYOUT,
    happiness_fallback_load,
    happiness_yearly_load,
)
from tallyloom.session import run_with_retries
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.sinks import write_reports, write_table
from tallyloom.storage import resolve_output_folder

# The years compared to test for a shift in scores at the start of the pandemic.
BEFORE_SHIFT, AFTER_SHIFT = 2019, 2020

_FILE_IDS = ["file_id", "workspace_id"]
_REPORT_SCHEMA = """
    countries bigint, years bigint, mean_score double, median_score double, std_score double,
    top_regions string, bottom_regions string, t double, p double, shift_significant boolean,
    strongest_feature string, strongest_r double"""


def happiness_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Report data coverage, top and bottom regions, the 2020 score shift and the strongest predictor.

    Loads the yearly files with retries, writes the supporting statistics, chart data and test
    results, and returns a one-row summary.
    """
    output_path = resolve_output_folder(spark, output_dir, "happiness_summary_report")
    happiness_df = run_with_retries(
        partial(happiness_yearly_load, spark, data_dir, output_path, files_dir)
    )
    measure_cols = numeric_columns(happiness_df, exclude=_FILE_IDS)
    reports = write_reports(
        spark,
        output_path,
        scope=lambda: count_distinct(happiness_df, ["country", "year"]),
        score_summary=lambda: describe(happiness_df, SCORE),
        mean_by_year=lambda: group_mean(happiness_df, ["year"], SCORE),
        mean_by_region=lambda: rank_groups(
            group_mean(happiness_df, [REGION], SCORE), REGION, "mean"
        ),
        score_histogram=lambda: histogram(happiness_df, SCORE, 20),
        score_boxes_by_year=lambda: box_stats(happiness_df, SCORE, ["year"]),
        gdp_against_score=lambda: xy_series(
            happiness_df, "country", SCORE, "gdp_per_capita", "scatter"
        ),
        correlation_matrix=lambda: corr_matrix(happiness_df, measure_cols),
        shift_test=lambda: ttest_independent(
            happiness_df, SCORE, "year", BEFORE_SHIFT, AFTER_SHIFT
        ),
        predictor_screen=lambda: bonferroni_screen(happiness_df, FACTORS, SCORE),
    )

    region_aggs = (
        collect_ordered_list(REGION, where=flag) for flag in ("in_top", "in_bottom")
    )
    top_regions, bottom_regions = reports["mean_by_region"].agg(*region_aggs).first()
    if len(top_regions) > 1:
        ttest_df = ttest_independent(
            happiness_df, SCORE, REGION, top_regions[0], bottom_regions[-1]
        )
        comparison_df = ttest_df.withColumns(
            {"group_a": lit(top_regions[0]), "group_b": lit(bottom_regions[-1])}
        )
        write_table(comparison_df, f"{output_path}/highest_against_lowest_region")

    score_stats = reports["score_summary"].select("mean", "median", "std").first()
    shift_test = reports["shift_test"].select("t", "p", "significant").first()
    top_predictor = (
        reports["predictor_screen"].where("is_strongest").select("feature", "r").first()
    )
    region_labels = (
        ", ".join(names) if names else None for names in (top_regions, bottom_regions)
    )
    record = (
        *reports["scope"].first(),
        *score_stats,
        *region_labels,
        *shift_test,
        *(top_predictor or ("None", 0.0)),
    )
    return small_table(spark, [record], _REPORT_SCHEMA)


def happiness_merged_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merged_csv: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Profile the numeric columns of a merged CSV, sorted by missing count in descending order.

    No schema is required, and headers and decimal separators are normalised to support external files.
    If ``merged_csv`` is omitted, the yearly load runs first to create it. Disable ``multi_line`` to
    read a large file in parallel, provided its fields contain no line breaks.
    """
    if merged_csv is None:
        output_path = resolve_output_folder(
            spark, output_dir, "happiness_merged_profile"
        )
        happiness_yearly_load(spark, data_dir, output_path)
        merged_csv = f"{output_path}/{MERGED_FILE_NAME}"
    merged_df = read_delimited(spark, merged_csv, multi_line=multi_line)
    renamed_df = rename_synonyms(
        normalize_columns(merged_df), WORKSPACE_LAYOUT.synonyms
    )
    numeric_df = select_numeric(
        coerce_numeric(renamed_df, protected=["country", REGION]), exclude=_FILE_IDS
    )
    summary_df = describe_columns(numeric_df, numeric_df.columns).select(
        "column_name", "n", "n_missing", *DESCRIBE_STATS
    )
    return sort_rows(summary_df, "n_missing", "column_name", ascending=False)


def guided_answers(
    df: DataFrame, score: str, factor: str, year: int, n: int
) -> DataFrame:
    """Return each workspace's row count, score statistics, Pearson test and top ``n`` countries in ``year``."""
    require_columns(df, [score, factor])
    group_cols = ["workspace_id"]
    summary_df = describe(df, score, group_cols).selectExpr(
        *group_cols, "n + n_missing as n_rows", "n as n_scores", *DESCRIBE_STATS
    )
    correlation_df = pearson_test(df, factor, score, group_cols).select(
        *group_cols, bround("r", 4).alias("pearson_r"), bround("p", 4).alias("p_value")
    )
    year_df = df.where((col("year") == year) & col("country").isNotNull())
    top_countries_df = top_by_measure(year_df, score, n, ["country"], group_cols)
    top_col = f"top_{year}"
    return (
        summary_df.join(correlation_df, group_cols)
        .join(
            top_countries_df.groupBy(group_cols).agg(
                collect_ordered_list("country").alias(top_col)
            ),
            group_cols,
            "left",
        )
        .withColumn(top_col, coalesce(top_col, array()))
    )


def workspace_guided_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    score: str = SCORE,
    factor: str = "gdp_per_capita",
    year: int = 2020,
    n: int = 5,
) -> DataFrame:
    """Load each workspace's files once and run the standard analyses on them.

    Summarises ``score``, tests its correlation with ``factor``, and ranks the top ``n`` countries in
    ``year`` by it. Also writes its mean by year and region. An unknown column raises an error.
    """
    output_path = resolve_output_folder(spark, output_dir, "workspace_guided_answers")
    happiness_df = happiness_fallback_load(spark, data_dir, output_path, files_dir)
    trends_df = group_mean(happiness_df, ["workspace_id", "year", REGION], score)
    write_table(trends_df, f"{output_path}/mean_by_year_and_region")
    return guided_answers(happiness_df, score, factor, year, n)
