"""Tests for JSON and Avro serialization, event IDs, exports, YAML registries and Kafka row conversion."""

import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from millwright.plans import ingestion, layers
from millwright.schemas import FEEDS, READINGS, wire_name
from millwright.sources import kafka, topics
from millwright.sources.exports import read_export
from millwright.streaming.runner import DRAIN, run_batches
from tests import awkward_plant
from tests.builders import (
    at,
    broker_record,
    collect_dicts,
    event,
    frame,
    inspection,
    payload,
    reading,
    collect_sorted_rows,
    write_plant,
)
from tests.comparison import assert_same_rows


def test_json_records_round_trip(spark, awkward_dir, tmp_path):
    def to_json_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    expected = Counter(
        (
            feed.topic,
            row["machine_id"],
            row[feed.id],
            tuple(
                (wire_name(name), to_json_value(row.get(name)))
                for name in feed.schema.names
            ),
        )
        for feed in FEEDS
        for row in awkward_plant.tables()[feed.table]
    )
    records = collect_dicts(ingestion.publish_topics(spark, awkward_dir, str(tmp_path)))
    assert expected == Counter(
        (r["topic"], r["record_key"], r["id"], tuple(json.loads(r["payload"]).items()))
        for r in records
    )
    assert not any("\n" in record["payload"] for record in records)
    assert len(list(tmp_path.glob("json_topics/topic=*"))) == len(FEEDS)


def test_avro_records_decode_with_apache_avro(spark, tmp_path):
    valid_tables = {
        "machine_events": [
            event(0, "", -(2**63), reason="主軸 🔧\n" * 3000, operator_id=""),
            event(1, "maintance", 2**63 - 1, previous_status="idle"),
            *(event(2, "idle", count) for count in (0, -1, 63, 64, -65, 8192)),
        ],
        "sensor_metrics": [
            reading(0, temperature=math.nan, pressure=-math.inf, speed_rpm=-(2**31))
        ],
        "quality_events": [
            inspection(0, "nok", 1, defect_severity=0),
            inspection(0, "ok", 2),
        ],
    }
    tables = {name: rows + rows[:1] for name, rows in valid_tables.items()}
    expected = sorted(
        (row[feed.id], repr([row.get(name) for name in feed.schema.names]))
        for feed in FEEDS
        for row in tables[feed.table]
    )
    tables["machine_events"].append(event(3, None, None, event_time=None))
    tables["sensor_metrics"].append(reading(3, pressure=None, operating_hours=None))
    output_dir = tmp_path / "out"
    records = collect_dicts(
        ingestion.publish_avro_topics(
            spark, write_plant(tmp_path, **tables), str(output_dir)
        )
    )
    avro = spark._jvm.org.apache.avro

    def decode(record):
        schema_json = (
            output_dir / "avro_schemas" / f"{record['topic']}.avsc"
        ).read_text()
        decoder = avro.io.DecoderFactory.get().binaryDecoder(record["payload"], None)
        datum = avro.generic.GenericDatumReader(
            avro.Schema.Parser().parse(schema_json)
        ).read(None, decoder)
        assert decoder.isEnd()
        values = [
            datum.get(field["name"]) for field in json.loads(schema_json)["fields"]
        ]
        return repr(
            [v if isinstance(v, int | float | None) else v.toString() for v in values]
        )

    assert (
        sorted((r["id"], decode(r)) for r in records if not r["failed_field"])
        == expected
    )
    failures = sorted(
        (r["failed_field"], r["payload"]) for r in records if r["failed_field"]
    )
    assert failures == [("pressure", None), ("timestamp", None)]
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/avro/sensor-metrics")
        .first()
        .speed_rpm
        == 940
    )


# Synthetic malformed payloads, mapped to the expected (is_corrupt, machine_id, pressure, speed_rpm).
CORRUPT_RESULT = (True, None, None, None)
PAYLOAD_CASES = {
    '{"machine_id": 12, "pressure": 0, "speed_rpm": 5}': (False, "12", 0.0, 5),
    '{"machine_id": "a", "pressure": "1.5", "speed_rpm": 2.5}': (
        False,
        "a",
        None,
        None,
    ),
    '{"pressure": 1e999, "speed_rpm": 2147483648, "machine_id": "a"}': (
        False,
        "a",
        None,
        None,
    ),
    '{"pressure": "NaN", "x": {"machine_id": "b"}, "speed_rpm": [1]}': (
        False,
        None,
        None,
        None,
    ),
    " \n{}\t": (False, None, None, None),
    '{"pressure": NaN}': CORRUPT_RESULT,
    "{'machine_id': 'a'}": CORRUPT_RESULT,
    '{"machine_id": "a"} trailing': CORRUPT_RESULT,
    '{"machine_id": "a"}, {}': CORRUPT_RESULT,
    '{"machine_id": "a"}]': CORRUPT_RESULT,
    '[{"machine_id": "a"}]': CORRUPT_RESULT,
    '{"machine_id": "a", "pressure": "n/a"': CORRUPT_RESULT,
    "null": CORRUPT_RESULT,
    None: CORRUPT_RESULT,
}


def test_decoding_requires_a_json_object_and_nulls_only_invalid_fields(spark):
    records = [broker_record(reading(0), 0, payload=text) for text in PAYLOAD_CASES]
    decoded = topics.decode_records(frame(spark, "topic_records", records))
    actual = collect_sorted_rows(
        decoded, "payload", "is_corrupt", "machine_id", "pressure", "speed_rpm"
    )
    assert {text: tuple(values) for text, *values in actual} == PAYLOAD_CASES


def test_assigned_ids_depend_only_on_content(spark, tmp_path):
    row_without_id = reading(0, metric_id=None, pressure=0.0)
    reformatted = " " + payload(
        dict(reversed((row_without_id | {"pressure": 0, "note": "x"}).items()))
    )
    equivalent_payloads = [
        payload(row_without_id),
        reformatted,
        payload(row_without_id | {"pressure": -0.0}),
    ]
    distinct_rows = [
        row_without_id | {"pressure": None},
        row_without_id | {"temperature": None, "vibration": 47.0},
        row_without_id | {"temperature": 47.0, "vibration": None},
        event(0, "idle", event_id=""),
        inspection(0, "ok", inspection_id=None),
    ]
    records = [
        broker_record(row_without_id, 0, payload=text)
        for text in [*equivalent_payloads, "{broken"]
    ]
    records += [
        broker_record(row, 0)
        for row in [*distinct_rows, reading(0, metric_id="odd shape")]
    ]
    result = ingestion.assign_event_ids(
        spark, write_plant(tmp_path, topic_records=records * 2)
    )

    assigned_flags_by_id = defaultdict(list)
    for _, event_id, is_assigned in collect_sorted_rows(
        result, "record_offset", "id", "is_assigned"
    ):
        assigned_flags_by_id[event_id].append(is_assigned)
    assert list(assigned_flags_by_id.values()) == [[True] * 3, *[[True]] * 5, [False]]
    *assigned_ids, existing_id = assigned_flags_by_id
    assert existing_id == "odd shape"
    assert [text[:4] for text in assigned_ids] == ["met_"] * 4 + ["evt-", "qlt_"]
    assert all(f"{int(text[4:], 16):012x}" == text[4:] for text in assigned_ids)


def test_decoding_quarantines_raw_payloads(spark, tmp_path):
    row = reading(0)
    records = [
        broker_record(row, 0),
        broker_record(row, 0, payload="{cut"),
        broker_record(row, 0, topic="x"),
    ]
    ingestion.decode_topics(
        spark, write_plant(tmp_path, topic_records=records), f"{tmp_path}/out"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine/undecodable")
    assert collect_sorted_rows(quarantine, "cause", "payload") == [
        ("corrupt_payload", "{cut"),
        ("other_topic", payload(row)),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/decoded/sensor_metrics").count() == 1


def test_rerun_overwrites_export(spark, tmp_path):
    for name, row in [("first", event(0, "idle")), ("second", reading(0))]:
        input_dir = write_plant(tmp_path / name, topic_records=[broker_record(row, 0)])
        lines = ingestion.export_topics_jsonl(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(lines, "topic", "line_text") == [
        ("sensor-metrics", payload(row))
    ]


def test_export_reads_are_consistent_across_batch_stream_and_feed(spark, tmp_path):
    export_dir = Path(tmp_path, "sensor_metrics.jsonl")
    export_dir.mkdir()
    line = payload(reading(5))
    (export_dir / "monday.jsonl").write_text(f"{line}\n \t\n{line}\r\n{line[:9]}")
    batch = read_export(spark, str(export_dir), READINGS)
    assert collect_sorted_rows(batch, "file_name", "speed_rpm", "corrupt_line") == [
        ("monday.jsonl", None, line[:9]),
        ("monday.jsonl", 940, None),
        ("monday.jsonl", 940, None),
    ]
    stream = read_export(spark, str(export_dir), READINGS, streaming=True)
    run_batches(
        stream,
        f"{tmp_path}/job",
        DRAIN,
        lambda df, _: df.write.parquet(f"{tmp_path}/lines"),
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/lines"), batch)
    assert collect_sorted_rows(
        layers.silver_sensor_metrics(spark, str(tmp_path)), "ts"
    ) == [(at(5),)]


def test_registry_loads_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    Path(tmp_path, "machine_registry.yaml").write_text("""
        machines:
          - id: K7
            type: grinder
            location: Hall 2
            specs: {optimal_rpm: 700, cycle_time: 12, max_vibration: 3}
            shift_schedule:
              - {start: "22:00", end: "06:00", efficiency: 0.8}
          - id: K8
        """)
    machines = layers.load_machine_registry(spark, str(tmp_path), f"{tmp_path}/lake")
    columns = [
        "machine_type",
        "line_name",
        "cycle_time",
        "max_vibration",
        "max_pressure",
    ]
    assert collect_sorted_rows(machines, *columns) == [
        ("GRINDER", "Hall 2", 12.0, 3.0, 8.0)
    ]
    stored = spark.read.parquet(f"{tmp_path}/lake/silver/machines").first()
    assert tuple(stored.shift_schedule[0]) == ("22:00", "06:00", 0.8)
    assert (
        spark.read.parquet(f"{tmp_path}/lake/quarantine/machine_registry").count() == 3
    )


def test_records_round_trip_through_kafka_schema(spark):
    records = frame(
        spark, "topic_records", [broker_record(event(0, "idle", reason="größer"), 7)]
    )
    offset = records.first().record_offset
    consumed_records = kafka.to_kafka(records).selectExpr(
        "*",
        "0 AS partition",
        f"{offset}L AS offset",
        f"TIMESTAMP '{at(7)}' AS timestamp",
    )
    assert_same_rows(kafka.from_kafka(consumed_records), records)
