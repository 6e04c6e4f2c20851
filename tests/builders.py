"""Builders for the rows of the input tables. Everything they produce is made up for the tests."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.schemas import FEEDS, INPUT_TABLES, wire_name

START = datetime(2025, 3, 28, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86400
THREE_SHIFTS = (("06:00", "14:00"), ("14:00", "22:00"), ("22:00", "06:00"))

_id_counter = itertools.count(1)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after START."""
    return START + timedelta(seconds=seconds)


def format_timestamp(seconds: float) -> str:
    """Format the timestamp ``seconds`` after START in the producers' ISO 8601 format."""
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def machine(
    name: str = "M1", shifts=THREE_SHIFTS, specs: dict | None = None, **fields
) -> dict:
    schedule = [
        {"start_time": start, "end_time": end, "efficiency": 0.6}
        for start, end in shifts or ()
    ]
    return {
        "machine_id": name,
        "machine_type": "press",
        "line_name": "A",
        "specs": {"optimal_rpm": 1000, "cycle_time": 10.0, **(specs or {})},
        "shift_schedule": None if shifts is None else schedule,
        **fields,
    }


def event(
    seconds: float, status: str | None, cycles: int | None = None, **fields
) -> dict:
    return {
        "event_id": f"evt-{next(_id_counter):012x}",
        "machine_id": "M1",
        "event_time": format_timestamp(seconds),
        "event_type": "status_change",
        "status": status,
        "cycle_count": cycles,
        "shift": "day",
        **fields,
    }


def reading(seconds: float, **fields) -> dict:
    """Build a sensor reading for a healthy running machine; ``fields`` override the defaults."""
    return {
        "metric_id": f"met_{next(_id_counter):012x}",
        "machine_id": "M1",
        "event_time": format_timestamp(seconds),
        "temperature": 47.0,
        "vibration": 2.5,
        "speed_rpm": 940,
        "pressure": 6.0,
        "power_consumption": 15.0,
        "operating_hours": 0.0,
        **fields,
    }


def inspection(
    seconds: float, result: str | None, cycles: int | None = None, **fields
) -> dict:
    return {
        "inspection_id": f"qlt_{next(_id_counter):012x}",
        "machine_id": "M1",
        "event_time": format_timestamp(seconds),
        "cycle_count": cycles,
        "result": result,
        **fields,
    }


def payload(row: dict) -> str:
    return json.dumps({wire_name(name): value for name, value in row.items()})


def broker_record(row: dict, arrival_seconds: float, **fields) -> dict:
    """Wrap an event, reading or inspection in a broker record."""
    return {
        "topic": next(feed.topic for feed in FEEDS if feed.id in row),
        "partition_no": 0,
        "record_offset": next(_id_counter),
        "broker_ts": at(arrival_seconds),
        "record_key": row["machine_id"],
        "payload": payload(row),
        **fields,
    }


def log_line(seconds: float, message: str | None) -> dict:
    return {"log_id": next(_id_counter), "logged_at": at(seconds), "message": message}


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, table_or_schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows, given an input table name or a DDL schema string."""
    schema = INPUT_TABLES.get(table_or_schema) or StructType.fromDDL(table_or_schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_plant(data_dir: Path, part: int = 0, **tables: list[dict]) -> str:
    """Write one Parquet file per input table under ``data_dir``, with no rows for omitted tables."""
    for name, schema in INPUT_TABLES.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Rename atomically so that a running stream never reads a partially written file.
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_dir / "_incoming"
        )
        Path(table_dir, "_incoming").replace(table_dir / f"{part}.parquet")
    return str(data_dir)


def list_data_files(root: str) -> set[Path]:
    """Return the Parquet files in the date and hour partitions of all tables under ``root``."""
    return {
        path for path in Path(root).rglob("*=*/*.parquet") if ".next" not in str(path)
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
