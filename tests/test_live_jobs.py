"""Long-running jobs keep their tables up to date, and each batch processes only the minutes it affects."""

import tempfile
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.functions.clock import Minutes
from millwright.operators.rollups import sensor_rollup
from millwright.plans import live
from millwright.plans.plant import PlantTables
from millwright.plans.sql import load_query, load_query_over_records
from millwright.sources.tables import Table, collect_affected_minutes
from millwright.streaming import runner
from millwright.streaming.runner import LateDataBatcher, StreamOptions
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    at,
    broker_record,
    event,
    frame,
    inspection,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)
from tests.comparison import assert_same_rows

# The interval is long enough that only idle input can trigger a catch-up during a test.
LONG_CATCH_UP_OPTIONS = StreamOptions(every="1 second", catch_up_seconds=DAY)


def delivery(*entries: tuple[str, float, str]) -> dict:
    """Build an event, overheated reading and reject per (machine, time, status) as rows and broker records."""
    tables = {
        "machine_events": [
            event(s, status, int(s), machine_id=name) for name, s, status in entries
        ],
        "sensor_metrics": [
            reading(s, machine_id=name, temperature=99.0) for name, s, _ in entries
        ],
        "quality_events": [
            inspection(s, "nok", int(s), machine_id=name) for name, s, _ in entries
        ],
    }
    return tables | {
        "topic_records": [
            broker_record(row, 0) for feed in tables.values() for row in feed
        ]
    }


@contextmanager
def running(spark, job: Callable) -> Iterator[Callable]:
    """Run a job in a new session until the block exits. Yield a function that polls until a check passes."""
    session = spark.newSession()

    def eventually(check: Callable[[], None]) -> None:
        deadline = time.monotonic() + 240
        while True:
            try:
                return check()
            except Exception:
                assert not future.done(), future.exception()
                if time.monotonic() > deadline:
                    raise
                time.sleep(1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, session)
        try:
            yield eventually
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_late_rows_are_detected_per_machine_and_deferred_until_catch_up(
    spark, tmp_path, monkeypatch
):
    def make_batch(**hours: tuple[int, ...]):
        rows = [
            {"machine_id": m, "hour": n, "ts": at(n * HOUR)}
            for m in hours
            for n in hours[m]
        ]
        return frame(spark, "machine_id string, hour int, ts timestamp", rows)

    def make_batcher() -> LateDataBatcher:
        options = StreamOptions(every="1 minute", catch_up_seconds=300)
        return LateDataBatcher(
            make_batch(),
            f"{tmp_path}/late",
            options,
            lambda df: processed.append(collect_sorted_rows(df, "hour")),
        )

    processed, clock = [], [0]
    monkeypatch.setattr(runner, "monotonic", lambda: clock[0])
    batcher = make_batcher()
    for clock[0], hours in [
        (0, {"M1": (1, 9)}),
        (60, {"M1": (9,), "M2": (9000, 9000, 9000), "M3": (-50,)}),
        (120, {"M1": (2, 9), "M3": (-50,)}),
        (300, {"M1": (3, 9)}),
        (360, {"M1": (4, 9)}),
    ]:
        batcher(make_batch(**hours))
    for _ in range(2):
        make_batcher().catch_up()
    expected = [[1, 9], [-50, 9, 9000, 9000, 9000], [-50, 9], [2, 3, 9], [9], [4]]
    assert [[hour for (hour,) in rows] for rows in processed] == expected


def test_rollup_batch_needs_only_readings_from_affected_minutes(spark, tmp_path):
    write_plant(
        tmp_path,
        0,
        sensor_metrics=[reading(s, pressure=float(s)) for s in range(0, HOUR, 20)],
    )
    live.stream_sensor_rollup(spark, str(tmp_path), f"{tmp_path}/out")
    path = f"{tmp_path}/out/live/sensor_rollup/readings"
    schema = spark.read.parquet(path).drop("event_date", "utc_hour").schema
    readings_table = Table(spark, path, schema, "event_date", "ts")
    readings_table.update(
        lambda df: df.filter(F.col("ts").between(at(41 * MINUTE), at(42 * MINUTE - 1)))
    )

    write_plant(tmp_path, 1, sensor_metrics=[reading(41 * MINUTE + 1)])
    rollup_df = live.stream_sensor_rollup(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(rollup_df, sensor_rollup(PlantTables(spark, tmp_path).readings))


def test_minute_lookup_skips_files_outside_requested_minutes(spark, tmp_path):
    def make_df(*seconds: int):
        return frame(spark, "ts timestamp", [{"ts": at(second)} for second in seconds])

    table = Table(spark, f"{tmp_path}/table", "ts timestamp", "day", "ts")
    for minute in (0, 20, 21, 59):
        table.append(make_df(*range(minute * MINUTE, (minute + 1) * MINUTE)))
    result_df = table.during(collect_affected_minutes(make_df(5, HOUR - 1)))
    assert len(result_df.collect()) == 120
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 120


@given(st.sets(st.integers(-2000, 2000), max_size=300))
def test_minute_ranges_cover_input_without_adding_hours(minutes):
    def flatten(ranges: Minutes) -> list[int]:
        return [minute for run in ranges.runs for minute in run]

    covered = Minutes.covering(minutes)
    assert set(flatten(covered)) >= minutes and covered.hours == {
        minute // 60 for minute in minutes
    }
    assert len(minutes) > 17 or flatten(covered) == sorted(minutes)
    assert flatten(covered.aligned(5)) == sorted(
        {m - m % 5 + n for m in flatten(covered) for n in range(5)}
    )
    assert flatten(covered.widened(2, 1)) == sorted(
        {m + n for m in flatten(covered) for n in range(-2, 2)}
    )
