"""Jobs for the yearly happiness files and the merged country panel."""

from tallyloom.plans.happiness.analysis import (
    happiness_bonferroni_screen,
    happiness_group_means,
    happiness_histogram,
    happiness_two_sample_tests,
    line_chart_series,
    panel_kmeans_clusters,
    region_trend_pivot,
    regions_above_rolling_median,
    top_countries_by_year,
)
from tallyloom.plans.happiness.loading import (
    happiness_fallback_load,
    happiness_yearly_load,
)
from tallyloom.plans.happiness.study import (
    happiness_merged_profile,
    happiness_summary_report,
    workspace_guided_answers,
)
from tallyloom.plans.happiness.upkeep import (
    panel_csv_export,
    panel_names_tidy,
    panel_revision_upsert,
)

__all__ = [
    "happiness_bonferroni_screen",
    "happiness_group_means",
    "happiness_histogram",
    "happiness_merged_profile",
    "happiness_summary_report",
    "happiness_two_sample_tests",
    "line_chart_series",
    "panel_csv_export",
    "panel_kmeans_clusters",
    "panel_names_tidy",
    "panel_revision_upsert",
    "region_trend_pivot",
    "regions_above_rolling_median",
    "top_countries_by_year",
    "workspace_guided_answers",
]
