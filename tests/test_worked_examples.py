"""Hand-computed test cases that catch logic errors shared by a job and its reference SQL."""

from datetime import UTC, date, datetime

import pytest

from millwright.plans import effectiveness, fleet_reports, ingestion, layers, upkeep
from millwright.plans.sensor_health import sensor_alerts
from millwright.rules import (
    LEGAL_TRANSITIONS,
    STATUSES,
    TIMED_TRANSITIONS,
    TRANSITION_REASONS,
)
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    START,
    at,
    event,
    inspection,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)


def parse_time_of_day(text: str) -> int:
    hours, minutes = text.split(":")
    return int(hours) * HOUR + int(minutes) * MINUTE


@pytest.fixture(scope="module")
def evening(tmp_path_factory):
    """Write two shifts for one machine, with a break, a missing status change, a failure and a repair."""
    history = [
        ("20:00", "idle", "warmup", 0),
        ("20:10", "warmup", "running", 0),
        ("21:00", None, "running", 270),
        ("21:10", "running", "planned_downtime", 324),
        ("21:40", "planned_downtime", "warmup", 324),
        ("21:50", None, "running", 325),
        ("22:50", "running", "unplanned_downtime", 613),
        ("23:20", "unplanned_downtime", "maintance", 613),
        ("24:20", "maintance", "warmup", 613),
        ("24:30", "warmup", "running", 613),
        ("25:00", None, "running", 733),
    ]
    inspections = [
        ("20:30", "ok", 108),
        ("20:45", "ok", 189),
        ("21:00", "ok", 270),
        ("21:05", "nok", 297),
    ]
    return write_plant(
        tmp_path_factory.mktemp("evening"),
        machine_registry=[machine()],
        machine_events=[
            event(
                parse_time_of_day(time), status, count, previous_status=previous_status
            )
            | ({} if previous_status else {"event_type": "cycle_complete"})
            for time, previous_status, status, count in history
        ],
        quality_events=[
            inspection(parse_time_of_day(time), result, count)
            for time, result, count in inspections
        ],
    )


def test_oee_for_two_shifts(spark, evening):
    gold_df = layers.gold_oee_by_shift(spark, evening)
    assert collect_sorted_rows(
        gold_df, "shift_date", "shift_no", "scheduled_s", "run_s", "cycles", "inspected"
    ) == [
        (START.date(), 2, 5400, 4200, 325, 4),
        (START.date(), 3, 10800, 4800, 408, 0),
    ]
    assert collect_sorted_rows(
        gold_df, "shift_no", "availability", "performance", "quality", "oee"
    ) == [
        pytest.approx((2, 0.777778, 0.773810, 0.75, 0.451389), abs=1e-6),
        pytest.approx((3, 0.444444, 0.85, 1.0, 0.377778), abs=1e-6),
    ]


def test_repair_counts_towards_mttr_and_resets_running_hours(spark, evening):
    reliability_df = upkeep.reliability_vs_targets(spark, evening)
    assert collect_sorted_rows(
        reliability_df, "failures", "mtbf_hours", "mttr_hours"
    ) == [(1, 2.5, 1.5)]
    running_hours = collect_sorted_rows(
        upkeep.hours_since_maintenance(spark, evening), "seq", "running_hours"
    )
    assert [value for _, value in running_hours] == [0, 1, 1, 1, 2, 2, 0, 0, 0.5]


def test_statistics_use_defaults_for_machines_without_data(spark, tmp_path):
    results = ["ok"] * 90 + ["nok"] * 10
    data_dir = write_plant(
        tmp_path,
        machine_registry=[machine(), machine("M2", line_name="B")],
        machine_events=[event(0, "running", 7)],
        sensor_metrics=[
            reading(1, operating_hours=84.004),
            reading(2, operating_hours=None),
        ],
        quality_events=[inspection(n, result, n) for n, result in enumerate(results)],
    )
    report_df = fleet_reports.machine_statistics(spark, data_dir)
    assert collect_sorted_rows(report_df, *report_df.columns) == [
        ("M1", "running", 99, 90, 10, 90.0, 84.0, 50.0),
        ("M2", "idle", 0, 0, 0, 100.0, 0.0, 0.0),
    ]
    totals_df = fleet_reports.fleet_summary(spark, data_dir).filter(
        "level <> 'line_type'"
    )
    assert collect_sorted_rows(totals_df, "line_name", "quality_rate") == [
        (None, 90.0),
        ("A", 90.0),
        ("B", 0.0),
    ]


def test_alert_levels_at_threshold_boundaries(spark, tmp_path):
    readings = [
        reading(n, temperature=t)
        for n, t in enumerate([72.24, 72.25, 85.0, 85.01, None])
    ]
    data_dir = write_plant(
        tmp_path, machine_registry=[machine()], sensor_metrics=readings * 2
    )
    assert collect_sorted_rows(
        sensor_alerts(spark, data_dir), "sensor_value", "alert_level"
    ) == [
        (72.25, "warning"),
        (85.0, "warning"),
        (85.01, "critical"),
    ]


@pytest.mark.parametrize(
    "night, hours", [(date(2025, 3, 29), 7), (date(2025, 10, 25), 9)]
)
def test_night_shift_duration_reflects_dst_transitions(spark, tmp_path, night, hours):
    start_seconds = (night - START.date()).days * DAY
    events = [
        event(start_seconds, "running"),
        event(start_seconds + 2 * DAY, "running"),
    ]
    data_dir = write_plant(
        tmp_path, machine_registry=[machine()], machine_events=events
    )
    shifts_df = effectiveness.oee_local_shifts(spark, data_dir)
    assert (night, 3, hours * HOUR) in collect_sorted_rows(
        shifts_df, "shift_date", "shift_no", "run_s"
    )


def test_normalizes_nonexistent_and_ambiguous_local_times(spark, tmp_path):
    local_times = ["2025-03-30T02:30:00.000Z", "2025-10-26T02:30:00.000Z"]
    data_dir = write_plant(
        tmp_path, machine_events=[event(0, None, event_time=t) for t in local_times]
    )
    assert collect_sorted_rows(
        ingestion.normalize_local_events(spark, data_dir), "ts", "status", "cycle_count"
    ) == [
        (datetime(2025, 3, 30, 1, 30, tzinfo=UTC), "idle", 0),
        (datetime(2025, 10, 26, 0, 30, tzinfo=UTC), "idle", 0),
    ]


def test_state_graph_is_consistent():
    edges = {
        (source, target)
        for source, targets in LEGAL_TRANSITIONS.items()
        for target in targets
    }
    assert len(edges) == 16
    assert (
        {source for source, _ in edges}
        == {target for _, target in edges}
        == set(STATUSES)
    )
    assert set(TIMED_TRANSITIONS.items()) < set(TRANSITION_REASONS) < edges
