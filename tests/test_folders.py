"""Tests that folders either load completely or raise an error naming the invalid path. All files are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans import csv_tools, happiness, knowledge
from tallyloom.sources.folders import FolderTree
from tallyloom.streaming import (
    questions,
    stream_question_sources,
    stream_yearly_file_stats,
)
from tests.awkward_tables import DST_GAP_TIME, write_rows
from tests.comparison import collect_sorted_tuples

SCORES_CSV = "Country;Ladder score\nA;7,5\n"


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def write_questions(data_dir, part, *records):
    rows = [
        (question_id, collection, DST_GAP_TIME, text, None, None)
        for question_id, collection, text in records
    ]
    write_rows(
        data_dir / "kb_questions.parquet" / f"{part}.parquet", "kb_questions", rows
    )


def test_listing_many_folders_uses_few_tasks_and_no_sequential_walk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyloom.sources.folders.walk_files", None)
    files = {f"{i}/yearly/{'_' * (i % 3 == 0)}a.csv": "x" * (i % 5) for i in range(200)}
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    tree = FolderTree.open(session, write_files(tmp_path, files), "folder")
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) < 50
    assert dict(collect_sorted_tuples(tree.files(), "path", "content")) == files


def test_loads_yearly_files_from_flat_folder(spark, tmp_path):
    root = write_files(
        tmp_path, {"happiness_2019.csv": SCORES_CSV, "happiness_2020.csv": SCORES_CSV}
    )
    for load in (happiness.happiness_yearly_load, happiness.happiness_fallback_load):
        loaded = load(spark, "unused", files_dir=root)
        assert collect_sorted_tuples(
            loaded, "workspace_id", "year", "happiness_score"
        ) == [(0, 2019, 7.5), (0, 2020, 7.5)]


def test_load_without_yearly_files_does_not_overwrite_merged_file(spark, tmp_path):
    output = write_files(
        tmp_path / "out", {"merged_happiness.csv/part-0.csv": "earlier"}
    )
    with pytest.raises(ValueError, match="left as it is"):
        happiness.happiness_yearly_load(
            spark,
            "unused",
            output,
            write_files(tmp_path / "in", {"other.csv": SCORES_CSV}),
        )
    assert (
        tmp_path / "out" / "merged_happiness.csv" / "part-0.csv"
    ).read_text() == "earlier"


@pytest.mark.parametrize(
    ("job", "name", "message"),
    [
        (
            happiness.happiness_fallback_load,
            "teamA/yearly/happiness_2019.csv",
            "layout.*teamA/yearly",
        ),
        (
            happiness.happiness_yearly_load,
            "1/annual/happiness_2019.csv",
            "folder 'yearly'.*annual",
        ),
        (
            stream_yearly_file_stats,
            "1/yearly/_happiness_2019.csv",
            "ignores.*_happiness_2019",
        ),
    ],
)
def test_job_fails_on_invalid_file_layout(spark, tmp_path, job, name, message):
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        job(spark, "unused", files_dir=write_files(tmp_path, {name: SCORES_CSV}))


def test_unions_csv_folder_into_one_table(spark, tmp_path):
    files = {
        "_a19.csv": "Country name; Ladder score;country\n;7,5;A\nshort\n",
        "b.CSV": 'happiness_score,Note\n 6,"x,y"\n',
        "c.csv": "Unused\n",
        "d.csv": "",
        "notes.txt": "a,b\n1,2\n",
    }
    unioned = csv_tools.csv_folder_stack(
        spark, "unused", str(tmp_path), write_files(tmp_path / "any name", files)
    )
    columns = ["country", "happiness_score", "note", "unused"]
    assert collect_sorted_tuples(unioned.drop("workspace_id")) == [
        (
            "any name",
            0,
            "_a19.csv",
            19,
            columns,
            ["A", "7,5", None, None],
            [None, 7.5, None, None],
        ),
        (
            "any name",
            1,
            "b.CSV",
            2020,
            columns,
            [None, " 6", "x,y", None],
            [None, 6.0, None, None],
        ),
    ]
    outputs = {
        path.name: spark.read.parquet(str(path))
        for path in tmp_path.iterdir()
        if path.name != "any name"
    }
    assert collect_sorted_tuples(outputs["stacked_table"], *columns) == [
        (None, 6.0, "x,y", None),
        ("A", 7.5, None, None),
    ]
    assert collect_sorted_tuples(
        outputs["folder_shapes"], "n_files", "n_rows", "n_columns"
    ) == [(4, 2, 4)]
    assert collect_sorted_tuples(outputs["files_without_rows"], "file_name") == [
        ("c.csv",),
        ("d.csv",),
    ]
    assert collect_sorted_tuples(outputs["rejected_lines"], "file_name", "line") == [
        ("_a19.csv", "short")
    ]
    with pytest.raises(FileNotFoundError, match="other is missing.*any name"):
        csv_tools.csv_folder_stack(
            spark, "unused", files_dir=str(tmp_path / "any name"), folder="other"
        )


def test_flat_folder_is_indexed_once_and_queried_in_later_runs(
    spark, tmp_path, monkeypatch
):
    root = write_files(
        tmp_path / "files",
        {"_hours.txt": "Open on Sunday", "menu.txt": "Tea", "copy.txt": "Tea"},
    )
    data_dir = str(tmp_path)
    index_dir = str(tmp_path / "indexing" / "passage_index")
    write_questions(tmp_path, "first", (1, 5, "tea?"), (2, 6, None))
    citations = knowledge.folder_cited_passages(
        spark, data_dir, str(tmp_path / "indexing"), root
    )
    assert collect_sorted_tuples(citations) == [
        (1, 1, 5, "copy.txt", 0, 1, "Tea"),
        (1, 2, 5, "menu.txt", 0, 1, "Tea"),
        (2, 0, 6, None, None, None, None),
    ]
    assert pd.read_parquet(
        tmp_path / "indexing" / "document_counts"
    ).n_documents.tolist() == [3]
    file_names = pd.read_parquet(tmp_path / "indexing" / "document_names").file_name
    assert sorted(file_names) == ["_hours.txt", "copy.txt", "menu.txt"]

    def run_stream():
        return stream_question_sources(
            spark, data_dir, str(tmp_path / "asking"), index_dir
        )

    def fail_after_write(*args, write=questions.append_batch):
        write(*args)
        raise OSError("stopped")

    initial_files = run_stream().inputFiles()
    write_questions(tmp_path, "later", (3, 7, "sunday"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(questions, "append_batch", fail_after_write)
        run_stream()
    sources = run_stream()
    expected = [
        (1, "cited", "copy.txt"),
        (2, "no_match", None),
        (3, "cited", "_hours.txt"),
    ]
    assert (
        collect_sorted_tuples(sources, "question_id", "status", "file_name") == expected
    )
    assert set(initial_files) < set(sources.inputFiles())


def test_question_stream_rejects_incomplete_index(spark, tiny_data, tmp_path):
    parts = {
        f"{name}/part-0": "x"
        for name in ("passages", "collections", "vocabulary", "vectors")
    }
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        stream_question_sources(
            spark,
            tiny_data,
            index_dir=write_files(tmp_path, parts | {"index.json": ""}),
        )


def test_handles_empty_and_hidden_files_on_spark_only_file_system(
    spark, tmp_path, mount
):
    files = {
        "1/_faq.txt": "Open daily",
        "1/empty.txt": "",
        "2/.notes/a b.txt": "é",
        "2/menu.txt": "Tea",
    }
    loaded = knowledge.corpus_folder_load(
        spark, "unused", files_dir=mount(write_files(tmp_path, files))
    )
    expected = [
        (1, "_faq.txt", "Open daily"),
        (2, ".notes/a b.txt", "é"),
        (2, "menu.txt", "Tea"),
    ]
    assert (
        collect_sorted_tuples(loaded, "collection_id", "file_name", "text") == expected
    )


def test_mounted_folder_is_listed_and_read_on_executors(spark, tmp_path):
    files = {
        "a b%20+.txt": "é",
        "1/_x": "hidden",
        "1/2/3/4/deep.txt": "deep",
        "1/empty": "",
        "1/gone.txt": "gone",
    }
    root = write_files(
        tmp_path, files | {"1/.gone.txt.crc": "sum", "_notes/left_out": "x"}
    )
    tree = FolderTree.open(spark, root, "folder", ["_notes"])
    assert tree.files().inputFiles() == [] and (
        tree.total_bytes,
        tree.largest_bytes,
    ) == (10, 4)
    assert dict(collect_sorted_tuples(tree.files(), "path", "content")) == files

    # Listing paths or reading other files must not open the deleted file.
    (tmp_path / "1/gone.txt").unlink()
    assert collect_sorted_tuples(tree.files().where("NOT is_listed"), "path") == [
        ("1/_x",),
        ("1/empty",),
    ]
    assert tree.files().count() == len(files)
    assert collect_sorted_tuples(tree.files().where("length = 2"), "content") == [
        ("é",)
    ]


def test_mounted_folder_files_are_not_auto_broadcast(spark, tmp_path):
    files = FolderTree.open(
        spark, write_files(tmp_path, {"a.txt": "x"}), "folder"
    ).files()
    joined = spark.range(10**9).join(files.withColumnRenamed("length", "id"), "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
