"""Tests that loads, refreshes and merges keep the data lake layers consistent."""

from datetime import date

import pytest
from millwright.lake.layout import Lake
from millwright.operators.rollups import sensor_rollup
from millwright.plans import faults, fleet_reports, layers
from millwright.plans.sql import load_query, load_query_over_records
from millwright.schemas import EVENTS, INSPECTIONS
from tests.builders import (
    DAY,
    HOUR,
    broker_record,
    event,
    inspection,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)
from tests.comparison import assert_same_rows, connect_duckdb


def test_reloading_rows_is_idempotent(spark, tmp_path):
    initial_events = [
        event(0, "idle"),
        event(1, "jammed"),
        event(2, "idle", machine_id=None),
    ]
    new_events = [event(DAY, "warmup"), event(3, "idle", event_time="soon")]
    lake = Lake(spark, f"{tmp_path}/lake")
    for name, events in [
        ("first", initial_events),
        ("second", initial_events + new_events),
    ]:
        input_dir = write_plant(tmp_path / name, machine_events=events)
        silver = layers.silver_machine_events(spark, input_dir, lake.root)
    assert collect_sorted_rows(silver, "status") == [("idle",), ("warmup",)]
    causes = collect_sorted_rows(lake.rejected_rows(EVENTS).read(), "cause")
    assert causes == [("bad_time",), ("no_machine",), ("unknown_status",)]


def test_reports_match_between_lake_and_raw_tables(spark, awkward_dir, tmp_path):
    layers.refresh_lake(spark, awkward_dir, str(tmp_path))
    layers.silver_fault_episodes(spark, awkward_dir, str(tmp_path))
    for job in (fleet_reports.fleet_summary, faults.detector_evaluation):
        expected = (
            connect_duckdb(awkward_dir).sql(load_query(job.__name__)).to_arrow_table()
        )
        assert_same_rows(job(spark, str(tmp_path)), expected)


@pytest.fixture
def merge(spark, tmp_path_factory):
    """Provide a function that merges records into the same lake and returns Gold rows with their change type."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))

    def merge_batch(*records):
        input_dir = tmp_path_factory.mktemp("delivery")
        write_plant(
            input_dir, machine_registry=[machine()], topic_records=list(records)
        )
        return layers.merge_records(spark, str(input_dir), lake.root)

    merge_batch.lake = lake
    return merge_batch


def test_late_event_updates_shifts_up_to_next_event(merge):
    on_time_events = [event(hour * HOUR, "running", hour) for hour in (7, 23, 31)]
    merge(*(broker_record(row, 0) for row in on_time_events))
    late_events = [
        event(15 * HOUR, "setup", 15),
        event(39 * HOUR, "running", 39),
        on_time_events[0],
    ]
    gold = merge(*(broker_record(row, 9 * DAY) for row in late_events))
    changes = collect_sorted_rows(
        gold, "shift_date", "shift_no", "change_kind", "run_s", "cycles"
    )
    assert [(kind, run_s / HOUR, cycles) for *_, kind, run_s, cycles in changes] == [
        ("unchanged", 7, 7),
        ("updated", 1, 8),
        ("updated", 7, 8),
        ("updated", 8, 8),
        ("inserted", 1, 8),
    ]


def test_deduplication_keeps_earliest_record_regardless_of_arrival_order(merge):
    row = inspection(7 * HOUR, "ok", 4)
    merge(broker_record(row, 20))
    gold = merge(broker_record(row | {"result": "nok"}, 10), broker_record(row, 30))
    assert collect_sorted_rows(gold, "good", "inspected", "change_kind") == [
        (0, 1, "updated")
    ]
    assert collect_sorted_rows(merge.lake.silver(INSPECTIONS).read(), "result") == [
        ("nok",)
    ]
    assert merge.lake.bronze.read().count() == 3


def test_merge_raises_when_gold_cannot_be_recomputed(spark, merge, tmp_path):
    events = [event(hour * HOUR, "running", hour) for hour in (7, 9)]
    input_dir = write_plant(
        tmp_path, machine_registry=[machine()], machine_events=events
    )
    layers.gold_oee_by_shift(spark, input_dir, merge.lake.root)
    with pytest.raises(ValueError, match="no Silver events"):
        merge(broker_record(event(8 * HOUR, "setup", 8), DAY))
    assert collect_sorted_rows(merge.lake.gold.read(), "run_s") == [(2 * HOUR,)]
