"""The alerting service publishes each notice change once, regardless of arrival order and restarts."""

import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millwright.plans import live
from millwright.plans.plant import PlantTables
from millwright.plans.sql import load_query_over_records
from millwright.streaming.notices import publish_alert_notices
from millwright.streaming.runner import DRAIN, StreamOptions
from tests import awkward_plant
from tests.builders import (
    DAY,
    broker_record,
    machine,
    reading,
    collect_sorted_rows,
    format_timestamp,
    write_plant,
)
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("plant", ["awkward", "sample", "empty"])
def test_compacted_topic_matches_batch_query(
    spark, sample_dir, empty_dir, tmp_path, side_by_side, plant
):
    def check(plant):
        output_dir = tempfile.mkdtemp(dir=tmp_path)
        data_dir = {"awkward": output_dir, "sample": sample_dir, "empty": empty_dir}[
            plant
        ]
        tables = {
            name: awkward_plant.tables()[name]
            for name in ("machine_registry", "topic_records")
        }
        for part in range(3):
            write_plant(
                output_dir,
                part,
                **{name: rows[part::3] for name, rows in tables.items()},
            )
        notices_df = live.broker_alert_notices(
            spark, data_dir, output_dir, StreamOptions(files_per_batch=1)
        )
        expected = (
            connect_duckdb(data_dir)
            .sql(load_query_over_records("alert_notices"))
            .to_arrow_table()
        )
        assert_same_rows(notices_df.drop("payload"), expected)
        if plant != "empty":
            records = pq.read_table(
                f"{output_dir}/live/alert_notices/records"
            ).to_pylist()
            records.sort(key=lambda row: row["revision"])
            compacted_topic = {row["record_key"]: row["payload"] for row in records}
            assert sorted(filter(None, compacted_topic.values())) == [
                text for (text,) in collect_sorted_rows(notices_df, "payload")
            ]

    side_by_side(check)


def test_late_readings_add_correct_and_withdraw_notices_despite_sink_failure(
    spark, tmp_path
):
    def flaky_sink(records_df, revision):
        if pending_errors:
            raise pending_errors.pop()
        changes = [
            (json.loads(row.record_key)["ts"], row.change)
            for row in records_df.collect()
        ]
        published.append((revision, sorted(changes)))

    def run_stream(part: int, *records: dict):
        plant = PlantTables(
            spark, write_plant(tmp_path, part, topic_records=list(records))
        )
        stream_df = plant.stream("topic_records", DRAIN)
        return publish_alert_notices(
            stream_df, plant.machines, f"{tmp_path}/out", sink=flaky_sink
        )

    published, pending_errors = [], []
    write_plant(tmp_path, 9, machine_registry=[machine()])
    overheated = reading(100, temperature=90.0)
    normal = reading(3 * DAY)
    non_alerting = [
        reading(200, temperature=None),
        reading(300, machine_id="unregistered", temperature=90.0),
    ]
    invalid_records = [
        broker_record(overheated, 0, payload="{"),
        broker_record(reading(5, event_time="soon"), 0),
    ]
    run_stream(
        0,
        *(broker_record(row, 50) for row in (overheated, normal, *non_alerting)),
        *invalid_records,
    )

    pending_errors.append(ConnectionError("made up for the test"))
    with pytest.raises(StreamingQueryException):
        run_stream(
            1,
            *(
                broker_record(reading(s, temperature=value), 60)
                for s, value in ((0, 99.0), (DAY, 80.0))
            ),
        )
    run_stream(2, broker_record(normal | {"temperature": 20.0}, 70))
    notices_df = run_stream(3, broker_record(normal | {"temperature": 30.0}, 40))

    late_changes = [
        (0, "added"),
        (100, "withdrawn"),
        (DAY, "added"),
        (3 * DAY, "corrected"),
    ]
    expected = [
        [(100, "added"), (3 * DAY, "added")],
        late_changes,
        [(3 * DAY, "corrected")],
    ]
    assert published == [
        (n, [(format_timestamp(s), change) for s, change in changes])
        for n, changes in enumerate(expected, 1)
    ]
    assert json.loads(collect_sorted_rows(notices_df, "ts", "payload")[-1][1]) == {
        "metric_id": normal["metric_id"],
        "machine_id": "M1",
        "ts": format_timestamp(3 * DAY),
        "sensor": "temperature",
        "previous_level": "warning",
        "alert_level": "info",
        "sensor_value": 30.0,
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/records")
    assert collect_sorted_rows(quarantine_df, "cause") == [
        ("bad_time",),
        ("corrupt_payload",),
    ]
