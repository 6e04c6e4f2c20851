"""One small plant per job, made up for the test, with the result worked out by hand."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from millwright.lake.layout import Lake
from millwright.plans import (
    faults,
    layers,
)
from tests.builders import (
    HOUR,
    at,
    broker_record,
    event,
    inspection,
    log_line,
    machine,
    payload,
    reading,
    collect_sorted_rows,
    write_plant,
)


class Case(NamedTuple):
    job: Callable
    columns: str
    expected: list[tuple]
    tables: dict[str, list[dict]]


def make_case(
    job: Callable, columns: str, *expected: tuple, **tables: list[dict]
) -> Case:
    return Case(
        job, columns, list(expected), {"machine_registry": [machine()]} | tables
    )


def fault(seconds: int, duration: int, fault_type: str = "power_surge") -> dict:
    return log_line(seconds, f"[ANOMALY INJECTED] M1: {fault_type} for {duration}s")


def make_export_rows(*lines: str) -> list[dict]:
    return [
        {"file_name": "a.jsonl", "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


RUNNING = [event(0, "running")]
SHIFT = 6 * HOUR


def test_consolidation_deduplicates_by_route_priority_and_quarantines_invalid_records(
    spark, tmp_path
):
    in_two_routes = reading(1)
    in_three_routes = reading(2)
    corrupt_record = broker_record(in_two_routes, 6, payload="")
    lake = Lake(spark, f"{tmp_path}/lake")
    data_dir = write_plant(
        tmp_path / "in",
        machine_registry=[machine()],
        machine_events=[event(SHIFT, "running", 0), event(0, "jammed")],
        sensor_metrics=[in_three_routes],
        topic_records=[
            broker_record(in_two_routes, 5),
            broker_record(in_three_routes, 5),
            corrupt_record,
        ],
        export_lines=make_export_rows(
            *(payload(row) for row in (in_two_routes, in_three_routes, reading(3))),
            "{cut",
        ),
        console_logs=[log_line(SHIFT + 60.000001, "[06:01:00] M1: Cycle #5 completed")],
    )
    consolidated_df = layers.consolidate_plant_events(spark, data_dir, lake.root)
    expected_routes = [
        (1, "broker"),
        (2, "table"),
        (3, "export"),
        (SHIFT, "table"),
        (SHIFT + 60.000001, "console"),
    ]
    assert collect_sorted_rows(consolidated_df, "ts", "route") == [
        (at(second), route) for second, route in expected_routes
    ]
    assert collect_sorted_rows(lake.gold.read(), "run_s", "cycles") == [(60.000001, 5)]
    expected_causes = [
        ("broker", "corrupt_payload"),
        ("export", "malformed_line"),
        ("table", "unknown_status"),
    ]
    assert (
        collect_sorted_rows(lake.rejected_by_route.read(), "route", "cause")
        == expected_causes
    )


def test_invalid_export_lines_are_quarantined(spark, tmp_path):
    lines = make_export_rows(
        payload(reading(0)), "{cut", " ", payload(reading(1, event_time="soon"))
    )
    data_dir = write_plant(tmp_path, export_lines=lines)
    assert (
        faults.labelled_sensor_dataset(spark, data_dir, f"{tmp_path}/out").count() == 1
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/export_lines")
    assert collect_sorted_rows(quarantine_df, "line_no", "cause") == [
        (2, "malformed_line"),
        (4, "bad_time"),
    ]
