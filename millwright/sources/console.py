"""Parse producer console logs into events and labeled fault episodes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND, add_micros
from millwright.functions.columns import all_of, evaluate_once, is_true
from millwright.functions.numbers import finite_or_null
from millwright.operators.series import machine_series


class LineFormat(NamedTuple):
    """A log line format: its event kind, regex and the output column for each capture group."""

    kind: str
    pattern: str
    columns: tuple[str, ...]


_TIME_PATTERN = r"\[\d\d:\d\d:\d\d\]"
_WORD_PATTERN = r"([^ ]+)"
_INTEGER_PATTERN = r"(-?\d+)"
_DECIMAL_PATTERN = r"(-?\d+(?:\.\d+)?)"

# Log line formats emitted by producers. Only the last capture group of a format may contain spaces.
LINE_FORMATS = (
    LineFormat(
        "transition",
        rf"{_TIME_PATTERN} {_WORD_PATTERN}: {_WORD_PATTERN} -> {_WORD_PATTERN} \(Reason: (.*)\)",
        ("machine_id", "previous_status", "status", "reason"),
    ),
    LineFormat(
        "cycle",
        rf"{_TIME_PATTERN} {_WORD_PATTERN}: Cycle #{_INTEGER_PATTERN} completed",
        ("machine_id", "cycle_count"),
    ),
    LineFormat(
        "inspection",
        rf"\[OK\] {_TIME_PATTERN} {_WORD_PATTERN}: Quality check (OK)",
        ("machine_id", "result"),
    ),
    LineFormat(
        "inspection",
        rf"\[NOK\] {_TIME_PATTERN} {_WORD_PATTERN}: Quality check (NOK) - {_WORD_PATTERN} \(severity: {_INTEGER_PATTERN}\)",
        ("machine_id", "result", "defect_type", "defect_severity"),
    ),
    LineFormat(
        "reading",
        rf"{_WORD_PATTERN} +\| Temp: +{_DECIMAL_PATTERN}C \| Vib: +{_DECIMAL_PATTERN}mm/s \| Press: +{_DECIMAL_PATTERN}bar"
        rf" \| RPM: +{_INTEGER_PATTERN} \| Power: +{_DECIMAL_PATTERN}kW",
        (
            "machine_id",
            "temperature",
            "vibration",
            "pressure",
            "speed_rpm",
            "power_consumption",
        ),
    ),
)

_COLUMN_TYPES = {
    "machine_id": "string",
    "previous_status": "string",
    "status": "string",
    "reason": "string",
    "cycle_count": "bigint",
    "result": "string",
    "defect_type": "string",
    "defect_severity": "int",
    "temperature": "double",
    "vibration": "double",
    "speed_rpm": "int",
    "pressure": "double",
    "power_consumption": "double",
}

# Markers logged at the start and end of a fault.
_START_MARKER_PATTERN = r"\A\[ANOMALY INJECTED\] ([^ :]+): ([^ :]+) for (\d{1,6})s\z"
_END_MARKER_PATTERN = r"\A\[ANOMALY ENDED\] ([^ :]+):"


def parse_console_events(logs: DataFrame) -> DataFrame:
    """Parse lines that fully match a known format into typed events, dropping those with invalid numbers."""
    line = F.trim("message")

    def extract_fields(line_format: LineFormat) -> Column:
        anchored_pattern = rf"(?s)\A{line_format.pattern}\z"
        group_refs = " ".join(
            f"${group}" for group in range(1, len(line_format.columns) + 1)
        )
        delimited = F.regexp_replace(
            line, anchored_pattern, f"{line_format.kind} {group_refs}"
        )
        values = F.split(delimited, " ", len(line_format.columns) + 1)
        return F.when(
            line.rlike(anchored_pattern),
            F.map_from_arrays(F.lit(["kind", *line_format.columns]), values),
        )

    def get_raw_field(column: str) -> Column:
        return F.try_element_at("_texts", F.lit(column))

    def cast_field(column: str, data_type: str) -> Column:
        if data_type == "string":
            return F.nullif(get_raw_field(column), F.lit("None"))
        number = get_raw_field(column).try_cast(data_type)
        return finite_or_null(number) if data_type == "double" else number

    numeric_columns = [
        column for column, data_type in _COLUMN_TYPES.items() if data_type != "string"
    ]
    return (
        logs.withColumn(
            "_texts", evaluate_once(F.coalesce(*map(extract_fields, LINE_FORMATS)))
        )
        .filter(F.col("_texts").isNotNull())
        .withColumns(
            {
                column: cast_field(column, data_type)
                for column, data_type in _COLUMN_TYPES.items()
            }
        )
        .filter(
            all_of(
                get_raw_field(column).isNull() | F.col(column).isNotNull()
                for column in numeric_columns
            )
        )
        .select(
            "log_id", "logged_at", get_raw_field("kind").alias("kind"), *_COLUMN_TYPES
        )
        .withColumn("result", F.lower("result"))
        .dropDuplicates(["log_id"])
    )


def fault_episodes(logs: DataFrame) -> DataFrame:
    """Return one fault episode per start marker. Episodes for the same machine never overlap.

    An episode ends at the machine's next marker if that is an end marker. If the end marker is
    missing, the episode lasts for its stated duration, capped at the next start marker.
    """
    line = F.trim("message")
    is_start = line.rlike(_START_MARKER_PATTERN)
    start_machine_id, anomaly_type, stated_duration = (
        F.regexp_extract(line, _START_MARKER_PATTERN, group) for group in (1, 2, 3)
    )
    end_machine_id = F.regexp_extract(line, _END_MARKER_PATTERN, 1)
    markers = (
        logs.filter(is_start | line.rlike(_END_MARKER_PATTERN))
        .select(
            "log_id",
            F.when(is_start, start_machine_id)
            .otherwise(end_machine_id)
            .alias("machine_id"),
            anomaly_type.alias("anomaly_type"),
            F.col("logged_at").alias("start_ts"),
            stated_duration.try_cast("int").alias("stated_s"),
        )
        .distinct()
    )
    markers_with_next = machine_series("start_ts", "log_id").with_neighbours(
        markers,
        lambda window: {
            "_next": F.lead("start_ts").over(window),
            "is_closed": is_true(F.lead(F.col("stated_s").isNull()).over(window)),
        },
        after=1,
    )
    stated_end_ts = add_micros("start_ts", F.col("stated_s").cast("long") * SECOND)
    end_ts = F.when(F.col("is_closed"), F.col("_next")).otherwise(
        F.least(stated_end_ts, "_next")
    )
    return markers_with_next.filter(F.col("stated_s").isNotNull()).select(
        "log_id",
        "machine_id",
        "anomaly_type",
        "start_ts",
        end_ts.alias("end_ts"),
        "stated_s",
        "is_closed",
    )
