"""Test shared storage, broadcast size limits and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tallyloom import cli
from tallyloom.frames import broadcast_if_small
from tallyloom.jobs import all_jobs, get_job_summary
from tallyloom.storage import (
    checkpoint_and_release,
    resolve_output_folder,
    get_shared_folder,
)


def mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({})[0])


def test_checkpoints_and_run_outputs_use_configured_folder():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    first, second = (resolve_output_folder(session, None, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/runs/job-") and first != second
    assert checkpoint_dirs[0] == "hdfs:///shared"


def test_checkpoint_and_release_removes_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    counts_df = spark.range(1_000).selectExpr("id % 2 AS half").groupBy("half").count()
    checkpointed_df = checkpoint_and_release(counts_df)
    assert list_shuffle_files() <= files_before
    assert sorted(checkpointed_df.collect()) == [(0, 500), (1, 500)]


def test_only_small_lookups_are_broadcast(cramped, capsys):
    for size, is_broadcast in {2: True, 3: False}.items():
        joined_df = cramped.range(10**9).join(
            broadcast_if_small(cramped.range(size)), "id"
        )
        joined_df.explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_cli_runs_job_with_options(spark, tiny_data, tmp_path, capsys):
    cli.main(
        [
            "gateway_auc_summary",
            "--data-dir",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            "--caught",
            "1",
        ]
    )
    assert set(pd.read_parquet(tmp_path / "result").tpr.dropna()) == {1}
    assert "n_spam" in capsys.readouterr().out


def test_jobs_md_lists_every_job_with_summary():
    listing = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in all_jobs().items()
        if f"| `{name}` | {get_job_summary(job)} |" not in listing
    ] == []
