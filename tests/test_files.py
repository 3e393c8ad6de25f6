"""Tests for reading folders from disk and writing exports. The malformed files are synthetic."""

from collections import Counter

import pandas as pd
import pytest

from tallyloom.plans import happiness, knowledge
from tallyloom.plans.happiness import loading
from tallyloom.session import run_with_retries
from tallyloom.streaming import stream_yearly_file_stats
from tests.awkward_tables import BOM, make_edge_case_tables
from tests.comparison import collect_sorted_tuples


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries") / "100% new+old"
    for _, workspace, folder, name, _, content in make_edge_case_tables()["csv_files"]:
        write(root / str(workspace) / folder / name, content)
    return str(root)


def test_failed_load_is_retried_without_duplicating_rows(
    spark, awkward_data, tmp_path, monkeypatch
):
    failures = [OSError("disk went away")]
    write_table = loading.write_table

    def flaky_write(*args):
        if failures:
            raise failures.pop()
        return write_table(*args)

    monkeypatch.setattr(loading, "write_table", flaky_write)
    happiness.happiness_summary_report(spark, awkward_data, str(tmp_path))

    merged = pd.concat(
        pd.read_csv(part, dtype=str)
        for part in (tmp_path / loading.MERGED_FILE_NAME).glob("*.csv")
    )
    assert not failures and Counter(merged.year) == {"2019": 15, "2020": 5_000}
    reasons = Counter(pd.read_parquet(tmp_path / "rejected_lines").reason)
    assert reasons == {
        "broken quoting": 3,
        "wrong number of fields": 5,
        "broken quoting in the header": 1,
    }
    assert len(pd.read_parquet(tmp_path / "score_histogram")) == 20
    assert (
        pd.read_parquet(tmp_path / "highest_against_lowest_region")
        .eval("mean_a > mean_b")
        .all()
    )


def test_raises_when_retries_are_exhausted():
    attempts = []

    def fail():
        attempts.append(1)
        raise OSError("still down")

    with pytest.raises(OSError, match="still down"):
        run_with_retries(fail, pause_seconds=0)
    assert len(attempts) == 4


def test_workspaces_without_data_are_reported(spark, awkward_data, tmp_path):
    happiness.happiness_fallback_load(spark, awkward_data, str(tmp_path))
    missing = spark.read.parquet(str(tmp_path / "workspaces_without_data"))
    assert collect_sorted_tuples(missing) == [(2, "merged"), (3, "yearly"), (6, None)]
    with pytest.raises(ValueError, match="Unknown columns.*happiness_score"):
        happiness.workspace_guided_answers(spark, awkward_data, factor="joy")


def test_export_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        exported = happiness.panel_csv_export(
            spark, awkward_data, str(tmp_path / "new" / "folder")
        )
    expected = {
        str(row[0]): row[1] or "" for row in make_edge_case_tables()["happiness_panel"]
    }
    assert exported.count() == len(expected)
    parts = (
        pd.read_csv(part, dtype=str, keep_default_na=False)
        for part in tmp_path.rglob("part*.csv")
    )
    assert pd.concat(parts).set_index("row_id").country.to_dict() == expected


def test_export_does_not_overwrite_unrelated_files(spark, awkward_data, tmp_path):
    write(tmp_path / "panel.csv" / "notes.txt", "keep")
    with pytest.raises(FileExistsError, match="choose another output folder"):
        happiness.panel_csv_export(spark, awkward_data, str(tmp_path))
    assert (tmp_path / "panel.csv" / "notes.txt").read_text() == "keep"


def test_external_merged_csv_is_normalized(spark, tmp_path):
    write(
        tmp_path / "merged.csv",
        'Country name,Region, Year,Ladder score\r\n1,N,2020,"7,5"\r\n"B\nb",S,2021,n/a\r\n',
    )
    profile = happiness.happiness_merged_profile(
        spark, "unused", merged_csv=str(tmp_path / "merged")
    )
    assert profile.select("column_name", "n", "mean").collect() == [
        ("happiness_score", 1, 7.5),
        ("year", 2, 2020.5),
    ]


def test_corpus_load_preserves_file_contents(spark, tmp_path):
    files = [
        (0, "top.txt", "x"),
        (7, "a b%20é.md", f"{BOM} é\r\n🙂\n"),
        (8, "a.txt", " "),
    ]
    for collection, name, text in files:
        write(tmp_path / str(collection or "") / name, text)
    loaded = knowledge.corpus_folder_load(spark, "unused", files_dir=str(tmp_path))
    expected = [(*file, len(file[2]), len(file[2].encode())) for file in files]
    assert collect_sorted_tuples(loaded.drop("snippet")) == expected
