"""Test job side outputs against hand-calculated values on small synthetic datasets."""

import pandas as pd
import pytest

from tallyloom.plans import happiness
from tests import brute_force
from tests.awkward_tables import DST_GAP_TIME, write_tables
from tests.comparison import collect_sorted_tuples

HEADER = "Country;Regional indicator;Ladder score;Logged GDP per capita\n"
YEARLY_FILES = [
    (
        1,
        1,
        "yearly",
        "happiness_2019.csv",
        DST_GAP_TIME,
        f"{HEADER}A;North;1,0;2\nB;North;2;4\nC;South;3;6\n",
    ),
    (
        2,
        1,
        "yearly",
        "happiness_2020.csv",
        DST_GAP_TIME,
        f"{HEADER}A;North;4;8\nB;North;5;10\nC;South;6;12\n",
    ),
]


def stored(folder, name, *columns):
    return sorted(
        pd.read_parquet(folder / name)[list(columns)]
        .dropna()
        .itertuples(index=False, name=None)
    )


def test_two_year_happiness_reports_match_expected_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"csv_files": YEARLY_FILES})
    output_dir = tmp_path / "out"
    report = happiness.happiness_summary_report(
        spark, data_dir, str(output_dir)
    ).first()
    assert report[:4] == (3, 2, 3.5, 3.5) and report.top_regions == "South, North"
    assert report.t == pytest.approx(-3 / (2 / 3) ** 0.5) and report.p == pytest.approx(
        0.0213, abs=1e-4
    )
    assert stored(output_dir, "mean_by_year", "year", "mean") == [(2019, 2), (2020, 5)]
    boxplot_stats = stored(
        output_dir,
        "score_boxes_by_year",
        "year",
        "whisker_low",
        "q1",
        "median",
        "q3",
        "whisker_high",
    )
    assert boxplot_stats == [(2019, 1, 1.5, 2, 2.5, 3), (2020, 4, 4.5, 5, 5.5, 6)]
    matrix = pd.read_parquet(output_dir / "correlation_matrix")
    r = matrix.set_index(list(matrix.columns[:2])).r["happiness_score"]
    assert (r["gdp_per_capita"], r["year"]) == pytest.approx(
        (1, 4.5 / (17.5 * 1.5) ** 0.5)
    )

    answers_df = happiness.workspace_guided_answers(spark, data_dir, str(output_dir))
    assert collect_sorted_tuples(
        answers_df, "n_rows", "mean", "pearson_r", "top_2020"
    ) == [(6, 3.5, 1, ["C", "B", "A"])]
    trends = stored(
        output_dir, "mean_by_year_and_region", "year", "regional_indicator", "mean"
    )
    assert trends == [
        (2019, "North", 1.5),
        (2019, "South", 3),
        (2020, "North", 4.5),
        (2020, "South", 6),
    ]


def test_quarantine_of_rows_with_missing_keys_is_idempotent(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        happiness.panel_revision_upsert(spark, awkward_data, str(tmp_path))
    panel = brute_force.read(awkward_data, "happiness_panel")
    missing_key_ids = panel.row_id[
        (panel.country.fillna("").str.strip() == "") | panel.year.isna()
    ]
    assert len(missing_key_ids) and stored(
        tmp_path, "rows_without_key", "row_id"
    ) == sorted(zip(missing_key_ids))
