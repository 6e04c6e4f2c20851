"""Streaming jobs converge to the batch result regardless of batch boundaries, ordering and restarts."""

import re
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from millwright.plans import live
from millwright.plans.sql import load_query, load_query_over_records
from millwright.sources.tables import Table
from millwright.streaming import ingestion, runner
from millwright.streaming.runner import StreamOptions
from tests import awkward_plant
from tests.builders import (
    DAY,
    HOUR,
    at,
    broker_record,
    list_data_files,
    event,
    inspection,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)
from tests.comparison import assert_same_rows, connect_duckdb

REFERENCE_SQL = {
    live.broker_to_gold: load_query_over_records("oee_by_shift"),
    live.ingest_bronze: load_query("bronze_records"),
    live.stream_anomaly_episodes: load_query("over_limit_episodes"),
    live.stream_deduplicate_events: load_query("clean_event_keys"),
    live.stream_fleet_board: load_query("fleet_board"),
    live.stream_machine_statistics: load_query("machine_statistics"),
    live.stream_oee: load_query("oee_by_five_minutes"),
    live.stream_quality_alerts: load_query("quality_alerts"),
    live.stream_reject_context: load_query("reject_context"),
    live.stream_sensor_alerts: load_query("sensor_alerts"),
    live.stream_sensor_rollup: load_query("sensor_rollup"),
    live.stream_sliding_sensor_means: load_query("sliding_sensor_means"),
    live.stream_state_intervals: load_query("finished_intervals"),
}
# Paths of the job output tables that dashboards read directly.
OUTPUT_PATHS = {
    live.stream_anomaly_episodes: "anomaly_episodes/episodes",
    live.stream_oee: "oee/windows",
    live.stream_quality_alerts: "quality_alerts/alerts",
    live.stream_reject_context: "reject_context/rejects",
    live.stream_sensor_alerts: "sensor_alerts/alerts",
    live.stream_sensor_rollup: "sensor_rollup/windows",
    live.stream_sliding_sensor_means: "sliding_means/windows",
}
STREAMED_TABLES = (
    "machine_events",
    "sensor_metrics",
    "quality_events",
    "topic_records",
)


def build_input_batches() -> list[dict[str, list[dict]]]:
    """Split the edge-case dataset into three batches: early days, later days, and late data from day two on."""

    def assign_batch(row_index: int, row: dict) -> int:
        text = str(row.get("event_time") or row.get("payload"))
        if row_index % 5 == 0 and not any(day in text for day in ("03-27T", "03-28T")):
            return 2
        return int(
            any(day in text for day in ("03-30T1", "03-30T2", "03-31T", "04-01T"))
        )

    tables = awkward_plant.tables()
    batches = [
        {
            name: [
                row
                for row_index, row in enumerate(tables[name])
                if assign_batch(row_index, row) == batch_index
            ]
            for name in STREAMED_TABLES
        }
        for batch_index in range(3)
    ]
    batches[0]["machine_registry"] = tables["machine_registry"]
    return batches


def run_incrementally(spark, job, base_dir, batches, **options):
    """Write each input batch, restart the job, and yield its result."""
    for batch_index, tables in enumerate(batches):
        data_dir = write_plant(Path(base_dir, "in"), batch_index, **tables)
        yield job(spark, data_dir, f"{base_dir}/out", StreamOptions(**options))


@pytest.fixture(scope="module")
def second_batch_twice():
    """Replay the second micro-batch, as Spark does when a job stops before committing it."""
    original_start_batches = runner.start_batches

    def start_with_replay(stream_df, checkpoint, options, on_batch, *args):
        def process_with_replay(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                on_batch(batch_df, batch_id)

        return original_start_batches(
            stream_df, checkpoint, options, process_with_replay, *args
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in (runner, ingestion):
            patch.setattr(module, "start_batches", start_with_replay)
        yield


@pytest.mark.parametrize(
    "job",
    [
        live.stream_anomaly_episodes,
        live.stream_quality_alerts,
        live.stream_sensor_alerts,
        live.stream_sensor_rollup,
        live.stream_sliding_sensor_means,
    ],
)
@pytest.mark.parametrize("step", [1, -1], ids=["ahead_first", "ahead_last"])
def test_clock_skew_and_duplicate_bursts_cause_no_data_loss(
    spark, tmp_path, side_by_side, step, job
):
    def make_batch(machine_id: str, seconds: list[int], copies: int) -> dict:
        return {
            "sensor_metrics": [
                reading(s, machine_id=machine_id, temperature=99.0) for s in seconds
            ]
            * copies,
            "quality_events": [
                inspection(s, "nok", machine_id=machine_id) for s in seconds
            ]
            * copies,
        }

    def check(step, job):
        base_dir = tempfile.mkdtemp(dir=tmp_path)
        batches = [
            make_batch("M2", [365 * DAY], 1),
            make_batch("M1", [0, 61, HOUR], 1000),
        ][::step]
        batches[0]["machine_registry"] = [machine("M1"), machine("M2")]
        *_, result_df = run_incrementally(spark, job, base_dir, batches)
        assert set(collect_sorted_rows(result_df, "machine_id")) == {("M1",), ("M2",)}
        assert_same_rows(
            result_df,
            connect_duckdb(f"{base_dir}/in").sql(REFERENCE_SQL[job]).to_arrow_table(),
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "job", [job for job in REFERENCE_SQL if job is not live.stream_fleet_board]
)
def test_late_row_modifies_only_its_hour_partition(spark, tmp_path, side_by_side, job):
    def make_batch(*seconds: int) -> dict:
        tables = {
            "machine_events": [
                event(s, ("running", "setup")[s // HOUR % 2], s) for s in seconds
            ],
            "sensor_metrics": [reading(s, temperature=99.0) for s in seconds],
            "quality_events": [inspection(s, "nok", s) for s in seconds],
        }
        records = [
            broker_record(row, s)
            for feed in tables.values()
            for row, s in zip(feed, seconds)
        ]
        return tables | {"topic_records": records}

    def check(job):
        base_dir = tempfile.mkdtemp(dir=tmp_path)
        history = make_batch(
            *(hour * HOUR + minute * 60 for hour in range(7, 12) for minute in (10, 50))
        )
        batches = [
            history | {"machine_registry": [machine()]},
            make_batch(9 * HOUR + 1800),
        ]
        files_before, files_after = (
            list_data_files(f"{base_dir}/out")
            for _ in run_incrementally(spark, job, base_dir, batches)
        )
        changed_segments = {
            name for path in files_before ^ files_after for name in path.parts
        }
        assert {name for name in changed_segments if name.startswith("utc_hour")} == {
            "utc_hour=9"
        }

    side_by_side(check)


def test_quality_alert_is_withdrawn_when_the_yield_recovers(spark, tmp_path):
    batches = [
        {"quality_events": [inspection(10, "nok")]},
        {"quality_events": [inspection(second, "ok") for second in range(9)]},
    ]
    runs = run_incrementally(spark, live.stream_quality_alerts, tmp_path, batches)
    assert [collect_sorted_rows(df, "inspected", "good") for df in runs] == [
        [(1, 0)],
        [],
    ]


def test_late_reading_merges_two_episodes_across_midnight(spark, tmp_path):
    def make_overheated_reading(seconds, temperature=90.0):
        return reading(seconds, temperature=temperature)

    batches = [
        {
            "machine_registry": [machine()],
            "sensor_metrics": [
                make_overheated_reading(DAY - 130),
                make_overheated_reading(DAY + 110),
            ],
        },
        {"sensor_metrics": [make_overheated_reading(DAY - 10, 99.0)]},
    ]
    runs = run_incrementally(spark, live.stream_anomaly_episodes, tmp_path, batches)
    separate, merged = (
        collect_sorted_rows(df, "start_ts", "end_ts", "readings", "peak_value")
        for df in runs
    )
    assert len(separate) == 2
    assert merged == [(at(DAY - 130), at(DAY + 110), 3, 99.0)]


def test_gap_windows_are_backfilled_when_machine_resumes_reporting(spark, tmp_path):
    batches = [
        {
            "machine_events": [
                event(0, "unplanned_downtime", 5),
                event(HOUR, "maintenance", 5),
            ]
        },
        {"machine_events": [event(4 * DAY, "maintenance", 5)]},
        {"machine_events": [event(4 * DAY + HOUR, "warmup", 8)]},
    ]
    *_, result_df = run_incrementally(spark, live.stream_oee, tmp_path, batches)
    totals = result_df.groupBy().sum("scheduled_s", "cycles").first()
    assert tuple(totals) == (4 * DAY + HOUR, 8)


def test_statistics_recover_from_failure_between_writes(spark, tmp_path, monkeypatch):
    replayed = inspection(0, "ok")
    batches = [
        {"quality_events": [replayed]},
        {"quality_events": [replayed, inspection(1, "nok")]},
    ]
    runs = run_incrementally(spark, live.stream_machine_statistics, tmp_path, batches)
    next(runs)

    def append_then_fail(*args, original_append=Table.append_new):
        original_append(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append_new", append_then_fail)
        next(runs)
    report_df = live.stream_machine_statistics(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert collect_sorted_rows(report_df, "good_parts", "bad_parts") == [(1, 1)]
    totals_df = spark.read.parquet(
        f"{tmp_path}/out/live/machine_statistics/fleet_summary"
    )
    assert collect_sorted_rows(
        totals_df.filter("level = 'fleet'"), "inspected", "quality_rate"
    ) == [(2, 50.0)]


def test_registered_machines_are_reported_before_any_input(spark, tmp_path):
    write_plant(tmp_path / "full", machine_registry=[machine("M1"), machine("M2")])
    shutil.copytree(
        tmp_path / "full/machine_registry.parquet",
        tmp_path / "in/machine_registry.parquet",
    )
    for name in STREAMED_TABLES:
        Path(tmp_path, "in", f"{name}.parquet").mkdir()
    report_df = live.stream_machine_statistics(spark, f"{tmp_path}/in")
    assert collect_sorted_rows(report_df, "machine_id", "current_state") == [
        ("M1", "idle"),
        ("M2", "idle"),
    ]
