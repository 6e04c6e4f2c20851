"""Explicit schemas for all inputs. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millwright.rules import DEFAULT_SHIFT, SENSORS

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def wire_name(column: str) -> str:
    """Return a raw column's field name in JSON and Avro payloads."""
    return "timestamp" if column == "event_time" else column


@dataclass(frozen=True, eq=False)
class Feed:
    """The source table, topic and raw schema of one of the three event feeds."""

    kind: str
    table: str
    topic: str
    id_prefix: str
    schema: StructType
    optional: tuple[str, ...]
    defaults: Mapping[str, object]

    @property
    def id(self) -> str:
        """The name of the ID column."""
        return self.schema.names[0]

    @property
    def key(self) -> list[str]:
        """The composite key of a cleaned event. IDs are only 48 bits, so they can collide on their own."""
        return [self.id, "machine_id", "ts"]

    @property
    def clean_schema(self) -> StructType:
        """The raw schema with the ``event_time`` string replaced by the ``ts`` timestamp."""
        ts_field = StructField("ts", TIMESTAMP)
        return StructType(
            [ts_field if f.name == "event_time" else f for f in self.schema]
        )


EVENTS = Feed(
    kind="machine",
    table="machine_events",
    topic="machine-events",
    id_prefix="evt-",
    schema=record(
        event_id=STRING,
        machine_id=STRING,
        event_time=STRING,
        event_type=STRING,
        status=STRING,
        previous_status=STRING,
        cycle_count=LONG,
        shift=STRING,
        operator_id=STRING,
        reason=STRING,
    ),
    optional=("previous_status", "operator_id", "reason"),
    defaults={
        "machine_id": "",
        "event_type": "status_change",
        "status": "idle",
        "cycle_count": 0,
        "shift": DEFAULT_SHIFT,
    },
)

READINGS = Feed(
    kind="sensor",
    table="sensor_metrics",
    topic="sensor-metrics",
    id_prefix="met_",
    schema=record(
        metric_id=STRING,
        machine_id=STRING,
        event_time=STRING,
        temperature=DOUBLE,
        vibration=DOUBLE,
        speed_rpm=INT,
        pressure=DOUBLE,
        power_consumption=DOUBLE,
        operating_hours=DOUBLE,
    ),
    optional=(),
    defaults={"machine_id": "", **dict.fromkeys(SENSORS, 0), "operating_hours": 0},
)

INSPECTIONS = Feed(
    kind="quality",
    table="quality_events",
    topic="quality-events",
    id_prefix="qlt_",
    schema=record(
        inspection_id=STRING,
        machine_id=STRING,
        event_time=STRING,
        cycle_count=LONG,
        result=STRING,
        defect_type=STRING,
        defect_severity=INT,
        inspector_id=STRING,
        batch_id=STRING,
    ),
    optional=("defect_type", "defect_severity", "inspector_id", "batch_id"),
    defaults={"machine_id": "", "cycle_count": 0, "result": "ok"},
)

FEEDS = (EVENTS, READINGS, INSPECTIONS)

REGISTRY_SCHEMA = record(
    machine_id=STRING,
    machine_name=STRING,
    machine_type=STRING,
    line_name=STRING,
    specs=record(
        max_temperature=DOUBLE,
        optimal_temperature=DOUBLE,
        max_vibration=DOUBLE,
        optimal_vibration=DOUBLE,
        max_rpm=INT,
        optimal_rpm=INT,
        max_pressure=DOUBLE,
        optimal_pressure=DOUBLE,
        cycle_time=DOUBLE,
    ),
    reliability=record(
        base_uptime=DOUBLE,
        mtbf_hours=DOUBLE,
        mttr_hours=DOUBLE,
        failure_injection_rate=DOUBLE,
    ),
    degradation=record(
        temperature_increase_rate=DOUBLE,
        vibration_increase_rate=DOUBLE,
        quality_degradation_rate=DOUBLE,
    ),
    shift_schedule=ArrayType(
        record(start_time=STRING, end_time=STRING, efficiency=DOUBLE)
    ),
)

# The composite key that uniquely identifies a broker record.
RECORD_KEY = ["topic", "partition_no", "record_offset"]

INPUT_TABLES = {
    "machine_registry": REGISTRY_SCHEMA,
    **{feed.table: feed.schema for feed in FEEDS},
    "topic_records": record(
        topic=STRING,
        partition_no=INT,
        record_offset=LONG,
        broker_ts=TIMESTAMP,
        record_key=STRING,
        payload=STRING,
    ),
    "export_lines": record(file_name=STRING, line_no=LONG, line_text=STRING),
    "console_logs": record(
        log_id=LONG, logged_at=TIMESTAMP, container_name=STRING, message=STRING
    ),
    "fault_plans": record(
        plan_id=LONG,
        machine_id=STRING,
        anomaly_type=STRING,
        start_ts=TIMESTAMP,
        duration_s=INT,
    ),
}
