"""Tests for the CLI and Spark session helpers."""

from types import SimpleNamespace

import pytest

from millwright import cli
from millwright.session import run_concurrently, get_shared_dir, resolve_work_dir
from tests.builders import HOUR, event, collect_sorted_rows, write_plant


@pytest.fixture
def plant(tmp_path):
    return write_plant(
        tmp_path / "in", machine_events=[event(0, "warmup"), event(HOUR, "running")]
    )


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_cli_options_are_derived_from_job_parameters(spark, plant, tmp_path):
    cli.main(
        [
            "fleet_snapshot",
            plant,
            "--as-of",
            "2025-03-28T00:30",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "status") == [
        ("warmup",)
    ]


def test_streaming_job_prints_result_table(plant, tmp_path, capsys):
    cli.main(
        [
            "stream_fleet_board",
            plant,
            "--output-dir",
            f"{tmp_path}/out",
            "--files-per-batch",
            "1",
        ]
    )
    assert "running" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_work_dir_defaults_to_unique_path_under_shared_dir(spark):
    assert resolve_work_dir(spark).startswith(get_shared_dir(spark))
    assert resolve_work_dir(spark) != resolve_work_dir(spark)
    assert resolve_work_dir(spark, "/chosen") == "/chosen"


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
