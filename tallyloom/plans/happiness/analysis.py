"""Rankings, charts, statistical tests and clustering on the country panel, including revisions and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from tallyloom.frames import broadcast_if_small
from tallyloom.functions.numeric import finite_or_null
from tallyloom.models.clustering import kmeans_clusters
from tallyloom.operators.charts import histogram, trend_pivot, xy_series
from tallyloom.operators.cleaning import union_by_name
from tallyloom.operators.correlation import bonferroni_screen
from tallyloom.operators.profile import describe_value_counts, group_mean
from tallyloom.operators.ranking import rank_groups, top_by_measure
from tallyloom.operators.significance import ttest_between_groups
from tallyloom.plans.happiness.loading import FACTORS, REGION, SCORE, YEARS
from tallyloom.sources.tables import read_table
from tallyloom.storage import checkpoint

TOP_LIST_LENGTHS = {SCORE: 5, "social_support": 3}


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "happiness_panel")


def _explode_by_year_and_region(panel: DataFrame) -> DataFrame:
    """Explode each row into two: one keyed by year and one keyed by region."""
    group_keys = expr(f"stack(2, 'year', string(year), 'region', {REGION})")
    return panel.select("country", SCORE, group_keys.alias("group_kind", "group_value"))


def top_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five countries by happiness score and top three by social support."""
    rows_with_year = _read_panel(spark, data_dir).where(col("year").isNotNull())
    return union_by_name(
        top_by_measure(rows_with_year, measure, n, ["row_id"], ["year"]).selectExpr(
            f"'{measure}' as measure",
            "year",
            "rank",
            "row_id",
            "country",
            f"{measure} as value",
        )
        for measure, n in TOP_LIST_LENGTHS.items()
    )


def line_chart_series(
    spark: SparkSession, data_dir: str, y: str = SCORE, x: str = "gdp_per_capita"
) -> DataFrame:
    """Return points for a line chart of ``y`` by row position and a scatter plot of ``y`` against ``x``."""
    panel = _read_panel(spark, data_dir)
    charts = {
        "line": xy_series(panel, "row_id", y),
        "scatter": xy_series(panel, "row_id", y, x, "scatter"),
    }
    return union_by_name(
        points.select(lit(chart_type).alias("chart"), "*")
        for chart_type, points in charts.items()
    )


def happiness_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years and regions by mean happiness, and flag the top and bottom three of each."""
    group_scores = _explode_by_year_and_region(_read_panel(spark, data_dir))
    means = group_mean(
        group_scores, ["group_kind", "group_value"], SCORE, distinct="country"
    ).selectExpr(
        "group_kind",
        "group_value",
        "n",
        "n_distinct as n_countries",
        "mean as mean_score",
    )
    return rank_groups(means, "group_value", "mean_score", by=["group_kind"])


def happiness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of happiness scores with 20 equal-width bins over the observed range."""
    return histogram(_read_panel(spark, data_dir), SCORE, 20)


def region_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean happiness into one row per region and one column per year."""
    return trend_pivot(
        _read_panel(spark, data_dir), REGION, "year", SCORE, YEARS, prefix="y"
    )


def regions_above_rolling_median(
    spark: SparkSession, data_dir: str, window_years: int = 3, count_threshold: int = 3
) -> DataFrame:
    """Find, per year, the regions with more than ``count_threshold`` countries above the global rolling median.

    The rolling window spans ``window_years`` years, up to and including that year.
    """
    valid_rows = _read_panel(spark, data_dir).where(
        col("year").isNotNull() & finite_or_null(SCORE).isNotNull()
    )
    window_end_year = explode(
        expr(f"sequence(bigint(year), bigint(year) + {window_years - 1})")
    )
    score_counts = (
        valid_rows.groupBy("year", col(SCORE).alias("value"))
        .count()
        .withColumn("year", window_end_year)
        .groupBy("year", "value")
        .agg(F.sum("count").alias("count"))
    )
    medians = describe_value_counts(checkpoint(score_counts), ["year"]).selectExpr(
        "year", "median as rolling_median"
    )
    return (
        valid_rows.dropna(subset=[REGION, "country"])
        .groupBy("year", REGION, "country")
        .agg(F.max(SCORE).alias("best"))
        .join(broadcast_if_small(medians), "year")
        .groupBy("year", REGION, "rolling_median")
        .agg(count_if(col("best") > col("rolling_median")).alias("n_countries"))
        .where(col("n_countries") > count_threshold)
    )


def happiness_two_sample_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sample t-tests on mean happiness for each pair of years and each pair of regions."""
    group_scores = _explode_by_year_and_region(_read_panel(spark, data_dir))
    sample_columns = [
        "group_kind",
        "group_a",
        "group_b",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
    ]
    ttest_results = ttest_between_groups(
        group_scores, SCORE, "group_value", "group_kind"
    )
    return ttest_results.selectExpr(
        *sample_columns, "t", "df", "p as p_two_sided", "p_less", "significant"
    )


def happiness_bonferroni_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each explanatory factor for correlation with happiness, with a Bonferroni correction for six tests."""
    return bonferroni_screen(_read_panel(spark, data_dir), FACTORS, SCORE)


def panel_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster country-years by GDP per capita and happiness with k-means (k=3), adding centroids and cluster sizes."""
    features = ["gdp_per_capita", SCORE]
    return kmeans_clusters(_read_panel(spark, data_dir), features, k=3).selectExpr(
        "row_id",
        *features,
        "cluster",
        "centre[0] as centre_gdp",
        "centre[1] as centre_score",
        "cluster_size",
    )
