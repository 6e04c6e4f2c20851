"""Tests that jobs over all readings minimize shuffles and do not buffer rows in scan tasks."""

from uuid import uuid4

import pytest

from millwright.lake.layout import Lake
from millwright.operators import crowds, shards
from millwright.operators.cleaning import clean_rows
from millwright.operators.rollups import sensor_rollup
from millwright.operators.series import SLICE, machine_series
from millwright.plans import faults, ingestion, layers, live, sensor_health
from millwright.plans.plant import PlantTables
from millwright.plans.sql import load_query
from millwright.schemas import EVENTS, READINGS
from tests.builders import MINUTE, at, event, machine, reading, write_plant
from tests.comparison import assert_same_rows, connect_duckdb

MACHINE_IDS = [f"M{number}" for number in range(40)]
# A ten-hour range that spans midnight.
MINUTES = range(1140, 1740)
DISTINCT_READINGS = len(MACHINE_IDS) * len(MINUTES)


@pytest.fixture(scope="module")
def plant_dir(tmp_path_factory) -> str:
    """Write a plant with one reading per machine per minute, periodic failures and some duplicate readings."""
    readings = [
        reading(n * MINUTE + 7, machine_id=name, temperature=50.0 + n % 17)
        for n in MINUTES
        for name in MACHINE_IDS
    ]
    events = [
        event((start + offset) * MINUTE, status, machine_id=name)
        for name in MACHINE_IDS
        for start in MINUTES[::200]
        for offset, status in ((0, "running"), (190, "unplanned_downtime"))
    ]
    return write_plant(
        tmp_path_factory.mktemp("steady"),
        machine_registry=list(map(machine, MACHINE_IDS)),
        sensor_metrics=readings + readings[::97],
        machine_events=events,
    )


@pytest.fixture
def session(spark):
    """Create a session with two shuffle partitions, so each machine is a small share of a task, as in a large plant."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


def run_with_stage_metrics(spark, job):
    """Run a job and return its rows and the metrics of all its stages, including those from other threads."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        context.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        return tracker.getJobIdsForGroup(group_id)[0]

    start_job_id = run_marker_job()
    rows = job().toArrow()
    end_job_id = run_marker_job()
    stage_ids = {
        stage_id
        for n in range(start_job_id + 1, end_job_id)
        for stage_id in tracker.getJobInfo(n).stageIds
    }
    status_store = context._jsc.sc().statusStore()
    return rows, [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def shuffle_records_per_reading(stages) -> float:
    return sum(stage.shuffleWriteRecords() for stage in stages) / DISTINCT_READINGS


def count_large_shuffles(stages) -> int:
    return sum(stage.shuffleWriteRecords() > DISTINCT_READINGS / 2 for stage in stages)


def expected(input_dir: str, query_name: str):
    return connect_duckdb(input_dir).sql(load_query(query_name)).to_arrow_table()


def test_refresh_shuffles_readings_once_for_silver_and_once_for_rollup(
    session, plant_dir, tmp_path
):
    _, stages = run_with_stage_metrics(
        session, lambda: layers.refresh_lake(session, plant_dir, str(tmp_path))
    )
    assert_same_rows(
        Lake(session, str(tmp_path)).sensor_rollup.read(),
        expected(plant_dir, "sensor_rollup"),
    )
    assert shuffle_records_per_reading(stages) < 2.5


@pytest.mark.parametrize("largest, is_sharded", [(100, True), (50, False)])
def test_rollup_is_unaffected_by_small_shards_or_oversized_machine_hours(
    session, plant_dir, monkeypatch, largest, is_sharded
):
    monkeypatch.setattr(shards, "_SHARD_ROWS", 500)
    monkeypatch.setattr(shards, "_LARGEST_MACHINE_HOUR", largest)
    readings = clean_rows(
        PlantTables(session, plant_dir).table(READINGS.table), READINGS, in_shards=True
    )
    assert (shards.SHARD in readings.columns) == is_sharded
    assert_same_rows(
        sensor_rollup(readings).drop(shards.SHARD), expected(plant_dir, "sensor_rollup")
    )
    assert sensor_rollup(readings, minutes=[24 * 60]).count() == 2 * len(MACHINE_IDS)


def check_failure_examples(
    session, input_dir: str, monkeypatch, build_examples, features_col: str
) -> None:
    def run_job():
        plant = PlantTables(session, input_dir)
        df = build_examples(
            plant.accepted(READINGS), plant.accepted(EVENTS), plant.machines
        )
        return df.withColumn(features_col, df[features_col].cast("string"))

    # The registry fits under this broadcast threshold, but exceeds it when replicated for every salt.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    daily_slice_result, stages = run_with_stage_metrics(session, run_job)
    assert shuffle_records_per_reading(stages) < 1.4
    # One row per running minute, excluding the 30 minutes before each machine's last event.
    assert daily_slice_result.num_rows == len(MACHINE_IDS) * (3 * 190 - 30)
    monkeypatch.setattr(crowds, "_QUIET_PER_TASK", 1000)
    assert_same_rows(daily_slice_result, run_job())


def test_hot_key_in_another_table_keeps_narrow_time_slices(session, plant_dir):
    readings = PlantTables(session, plant_dir).accepted(READINGS)
    skewed_df = session.range(5000).selectExpr(
        "'M1' AS machine_id", "timestamp_seconds(id) AS ts"
    )
    sliced_df = crowds.balance_slices(
        readings, machine_series("ts", READINGS.id), widen=True, beside=[skewed_df]
    ).rows
    slice_counts = dict(
        sliced_df.select("machine_id", SLICE)
        .distinct()
        .groupBy("machine_id")
        .count()
        .collect()
    )
    assert slice_counts == dict.fromkeys(MACHINE_IDS, 2) | {"M1": len(MINUTES) // 10}


def test_consolidation_shuffles_readings_once_for_silver_and_once_for_rollup(
    session, plant_dir, tmp_path
):
    root = str(tmp_path)
    rows, stages = run_with_stage_metrics(
        session, lambda: layers.consolidate_plant_events(session, plant_dir, root)
    )
    assert_same_rows(rows, expected(plant_dir, "consolidated_events"))
    assert shuffle_records_per_reading(stages) < 2.5


def test_features_for_low_volume_machines_shuffle_few_rows_between_slices(
    session, plant_dir
):
    rows, stages = run_with_stage_metrics(
        session, lambda: faults.sensor_features(session, plant_dir)
    )
    assert_same_rows(rows, expected(plant_dir, "sensor_features"))
    assert shuffle_records_per_reading(stages) < 1.3


def test_publishing_does_not_buffer_records_in_memory(session, plant_dir, tmp_path):
    rows, stages = run_with_stage_metrics(
        session, lambda: ingestion.publish_topics(session, plant_dir, str(tmp_path))
    )
    assert rows.num_rows == sum(
        feed.count() for feed in PlantTables(session, plant_dir).feeds().values()
    )
    assert_same_rows(
        session.read.parquet(f"{tmp_path}/json_topics").select(*rows.column_names), rows
    )
    assert not any(stage.peakExecutionMemory() for stage in stages)


def test_resampling_shuffles_readings_and_grid_once_each(session, plant_dir):
    rows, stages = run_with_stage_metrics(
        session, lambda: sensor_health.resample_readings(session, plant_dir)
    )
    assert_same_rows(rows, expected(plant_dir, "resampled_readings"))
    assert count_large_shuffles(stages) == 2


def test_status_lookup_and_deduplication_share_one_shuffle(session, plant_dir):
    rows, stages = run_with_stage_metrics(
        session, lambda: sensor_health.readings_with_status(session, plant_dir)
    )
    assert_same_rows(rows, expected(plant_dir, "readings_with_status"))
    assert count_large_shuffles(stages) == 1


def test_streaming_backlog_is_shuffled_once_for_storage_and_once_for_windowing(
    session, plant_dir
):
    rows, stages = run_with_stage_metrics(
        session, lambda: live.stream_sensor_rollup(session, plant_dir)
    )
    assert_same_rows(rows, expected(plant_dir, "sensor_rollup"))
    assert shuffle_records_per_reading(stages) < 2.5


def test_rollup_uses_one_shuffle_from_raw_readings_to_partitioned_output(
    session, plant_dir
):
    rows, stages = run_with_stage_metrics(
        session, lambda: layers.silver_sensor_rollup(session, plant_dir)
    )
    assert_same_rows(rows, expected(plant_dir, "sensor_rollup"))
    assert shuffle_records_per_reading(stages) < 1.2


def test_fault_injection_and_deduplication_share_one_shuffle(session, plant_dir):
    rows, stages = run_with_stage_metrics(
        session, lambda: faults.inject_faults(session, plant_dir)
    )
    assert rows.num_rows == DISTINCT_READINGS
    assert count_large_shuffles(stages) == 1
