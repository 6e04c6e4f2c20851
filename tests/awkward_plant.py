"""A small random plant, made up for the tests, that is as awkward as the input formats allow.

Instants lie on or a microsecond beside whole minutes, so that rows tie with each other and with the
edges of slices, windows and shifts. Payloads and log lines are corrupted on purpose.
"""

import math
import random
from functools import cache

from millwright.rules import DEFECT_TYPES, FAULT_TYPES, STATUSES
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    at,
    broker_record,
    event,
    inspection,
    log_line,
    machine,
    payload,
    reading,
    format_timestamp,
)

# "busy" is a skewed key with over a third of all rows; "stray" is unregistered and "broken" is rejected.
MACHINE_IDS = ["busy"] * 7 + [
    "calm",
    "calm",
    "night",
    "night",
    "zero",
    "stray",
    "broken",
    "Büsy 🔧",
    "",
    None,
]
BUSY_PERIODS = [
    5 * HOUR + 50 * MINUTE,
    21 * HOUR + 45 * MINUTE,
    DAY - 10 * MINUTE,
    2 * DAY + 50 * MINUTE,
    2 * DAY + 11 * HOUR + 45 * MINUTE,
    3 * DAY - 15 * MINUTE,
    3 * DAY + 7 * HOUR + 45 * MINUTE,
    4 * DAY + 13 * HOUR + 50 * MINUTE,
    -DAY + 3 * HOUR,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00.000Z",
    "2025-03-28T24:00:00.000Z",
    format_timestamp(0) + "\n",
    "28/03/25",
]
REASONS = [None, "", "jam", "Jam", 'said "stop"\nand left', "主軸の異音", "None"]


@cache
def tables() -> dict[str, list[dict]]:
    """Generate rows for all input tables, shuffled and with replayed duplicates."""
    generator = _RowGenerator(random.Random(11), MACHINE_IDS)
    return {
        "machine_registry": _build_registry(),
        "machine_events": generator.many(generator.event, 700),
        "sensor_metrics": generator.many(generator.reading, 2200),
        "quality_events": generator.many(generator.inspection, 400),
        "topic_records": generator.with_replays(generator.records(450)),
        "export_lines": generator.export_lines(200),
        "console_logs": generator.many(generator.log_line, 420),
        "fault_plans": [generator.fault_plan(plan_id) for plan_id in range(150)],
    }


@cache
def sparse_tables() -> dict[str, list[dict]]:
    """Generate many machines with a few rows each, days apart, so that each tests state carry-over."""
    machine_ids = [f"m{i}" for i in range(120)]
    generator = _RowGenerator(random.Random(12), machine_ids)
    schedules = [entry["shift_schedule"] for entry in _build_registry()[:3]]
    return {
        "machine_registry": [
            machine(machine_id, shift_schedule=generator.pick(schedules))
            for machine_id in machine_ids
        ],
        "machine_events": generator.many(generator.event, 1100),
        "sensor_metrics": generator.many(generator.reading, 12_000),
        "quality_events": generator.many(generator.inspection, 600),
        "topic_records": generator.with_replays(generator.records(1800)),
    }


def _build_registry() -> list[dict]:
    reliability_targets = {"base_uptime": 0.9, "mtbf_hours": 5.0, "mttr_hours": 2.0}
    edge_case_shifts = [
        ("00:00", "08:15"),
        ("8:00", "16:00"),
        ("08:00", "08:00"),
        (None, "10:00"),
    ]
    dst_shifts = [("22:00", "02:30"), ("02:30", "03:00"), ("02:00", "06:00")]
    non_positive_specs = {
        "max_temperature": 0.0,
        "optimal_pressure": 0.0,
        "optimal_rpm": -7,
        "cycle_time": 0.0,
    }
    return [
        machine(
            "busy",
            reliability=reliability_targets,
            degradation={"quality_degradation_rate": 0.001},
        ),
        machine(
            "calm",
            edge_case_shifts,
            {"optimal_rpm": 1230},
            machine_type="Press",
            line_name=None,
        ),
        machine("night", dst_shifts, {"max_vibration": 2.5}, machine_type="lathe "),
        machine(
            "zero",
            [],
            non_positive_specs,
            reliability=dict.fromkeys(reliability_targets, 0.0),
        ),
        machine("silent", None, machine_type="mill", line_name="B"),
        machine("broken", machine_type=None) | {"specs": None},
    ]


class _RowGenerator:
    def __init__(self, rng: random.Random, machine_ids: list[str | None]):
        self.chance = rng
        self.senders = machine_ids
        self.pick = rng.choice

    def many(self, make_row, count: int) -> list[dict]:
        return self.with_replays([make_row() for _ in range(count)])

    def with_replays(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.chance.choices(rows, k=len(rows) // 10)
        self.chance.shuffle(rows)
        return rows

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.chance.random() < 0.08 else default

    def seconds(self) -> float:
        step = self.pick([10, 60, 60, 300])
        offset = self.chance.randrange(0, 30 * MINUTE, step)
        return self.pick(BUSY_PERIODS) + offset + self.rarely(0, 1e-6, -1e-6, 0.25)

    def header(self, row: dict) -> dict:
        id_column = next(iter(row))
        event_time = row["event_time"]
        if event_time.endswith("000Z") and self.chance.random() < 0.2:
            event_time = event_time[:-4] + "Z"
        return row | {
            id_column: self.rarely(
                row[id_column], row[id_column].upper(), row[id_column][4:]
            ),
            "machine_id": self.pick(self.senders),
            "event_time": self.rarely(event_time, event_time, *INVALID_TIMESTAMPS),
        }

    def counter(self, seconds: float) -> int | None:
        return self.rarely(
            int(seconds + DAY) // 40, None, -1, 0, 3, int(seconds + DAY) // 39
        )

    def event(self) -> dict:
        seconds = self.seconds()
        statuses = [*STATUSES, "maintance", "maintance", "unplanned_downtime"] + [
            "running"
        ] * 8
        row = event(
            seconds,
            self.rarely(self.pick(statuses), None, "RUNNING", "jammed"),
            self.counter(seconds),
            event_type=self.rarely(
                self.pick(["status_change", "cycle_complete"]), None, "alert", "x"
            ),
            previous_status=self.rarely(self.pick(statuses), None, "jammed"),
            shift=self.rarely("day", None, "night"),
            operator_id=self.pick([None, "", "ana", "bo", "cy"]),
            reason=self.pick(REASONS),
        )
        return self.header(row)

    def number(
        self, low: float, high: float, *boundary_values: float, as_json: bool
    ) -> float | None:
        non_finite_values = () if as_json else (math.nan, math.inf, -math.inf)
        return self.rarely(
            round(self.chance.uniform(low, high), 2),
            None,
            *boundary_values,
            *non_finite_values,
        )

    def reading(self, as_json: bool = False) -> dict:
        row = reading(
            self.seconds(),
            temperature=self.number(
                20, 95, 85.0, 72.25, 47.005, 47.01, as_json=as_json
            ),
            vibration=self.number(0, 5.5, 5.0, 4.0, 2.5, as_json=as_json),
            speed_rpm=self.rarely(
                self.pick([0, 0, 900, 940, 980, 981, 1107, 1205]), None, -5
            ),
            pressure=self.pick(
                [3.0, 3.0, 3.0, self.number(0, 7, 3.9, as_json=as_json)]
            ),
            power_consumption=self.number(0, 22, 20.0, as_json=as_json),
            operating_hours=self.number(
                0, 180, 159.6, 168.0, 24.0, 16.8, -3.0, as_json=as_json
            ),
        )
        return self.header(row)

    def inspection(self) -> dict:
        seconds = self.seconds()
        passed = self.chance.random() < 0.75
        row = inspection(
            seconds,
            self.rarely("ok" if passed else "nok", None, "OK"),
            self.counter(seconds),
            defect_type=self.rarely(
                None if passed else self.pick(DEFECT_TYPES), None, "dent"
            ),
            defect_severity=self.rarely(
                None if passed else self.chance.randint(1, 5), None, 0, 6
            ),
            inspector_id=self.pick([None, "", "qa-1", "qa-2"]),
            batch_id=self.pick([None, "", "batch_1", "batch_484205"]),
        )
        return self.header(row)

    def sent(self, row: dict) -> str | None:
        """Serialize the row as a JSON payload, occasionally corrupting it."""
        id_column = next(iter(row))
        last_column = list(row)[-1]
        numeric_column = "cycle_count" if "cycle_count" in row else "pressure"
        overrides = self.rarely(
            {}, {id_column: None}, {id_column: 12}, {numeric_column: "7"}, {"x": [{}]}
        )
        text = payload(row | overrides)
        without_last_column = payload(
            {name: row[name] for name in reversed(row) if name != last_column}
        )
        malformed = [
            None,
            "",
            " ",
            "{}",
            "null",
            "ping",
            text[:40],
            f"[{text}]",
            f"{text} x",
            text * 2,
        ]
        return self.rarely(text, *malformed, f"  {text}\t", without_last_column)

    def records(self, count: int) -> list[dict]:
        records = []
        for _ in range(count):
            row = self.pick(
                [self.event, self.event, self.inspection, lambda: self.reading(True)]
            )()
            conflicting_row = row | {
                "cycle_count": self.pick([None, 5]),
                "status": "setup",
                "result": "nok",
            }
            for version in (
                [row, conflicting_row] if self.chance.random() < 0.15 else [row]
            ):
                record = broker_record(
                    version, self.seconds(), payload=self.sent(version)
                )
                record["topic"] = self.rarely(
                    record["topic"], record["topic"], "gateway"
                )
                record["partition_no"] = self.chance.randrange(2)
                record["record_offset"] *= 1999
                records.append(record)
        return records + [
            broker_record(reading(0), 1, payload='{\r\n"machine_id":\n"busy"}')
        ]

    def export_lines(self, count: int) -> list[dict]:
        rows = [self.reading(as_json=True) for _ in range(count)]
        files = {
            "take 1.jsonl": rows[: count // 2],
            "007": [row | {"speed_rpm": 1} for row in rows],
        }
        return [
            {
                "file_name": file_name,
                "line_no": line_no,
                "line_text": self.sent(row) or "",
            }
            for file_name, file_rows in files.items()
            for line_no, row in enumerate(file_rows, 1)
        ]

    def log_line(self) -> dict:
        machine_id = self.pick(self.senders)
        fault_type = self.rarely(self.pick(FAULT_TYPES), "gremlins")
        start_message = f"[ANOMALY INJECTED] {machine_id}: {fault_type} for {self.pick([0, 30, 60, 180, 90000])}s"
        end_message = f"[ANOMALY ENDED] {machine_id}:{self.pick(['', ' over'])}"
        telemetry_messages = [
            f"[10:00:01] {machine_id}: None -> maintance (Reason: {self.pick(REASONS)} (again))",
            f"[10:00:01] {machine_id}: idle -> warmup (Reason: {self.pick(REASONS)})",
            f"[10:00:02] {machine_id}: Cycle #{self.pick([7, -1, 10**20, None])} completed",
            f"[OK] [10:00:03] {machine_id}: Quality check {self.pick(['OK', 'NOK'])}",
            f"[NOK] [10:00:04] {machine_id}: Quality check NOK - None (severity: {self.pick([3, 2.5, 2**31])})",
            f"  {machine_id}    | Temp:  -4.5C | Vib: 2mm/s | Press:  0.81bar | RPM:    0 | Power:   1.5kW",
        ]
        line = self.pick(
            [start_message, start_message, end_message, self.pick(telemetry_messages)]
        )
        return log_line(
            self.seconds(),
            self.rarely(line, None, f" {line}  ", line[:25], f"saw {line}"),
        )

    def fault_plan(self, plan_id: int) -> dict:
        return {
            "plan_id": plan_id,
            "machine_id": self.pick(self.senders),
            "anomaly_type": self.rarely(self.pick(FAULT_TYPES), None, "POWER_SURGE"),
            "start_ts": self.rarely(at(self.seconds()), None),
            "duration_s": self.rarely(
                self.pick([30, 60, 180, 700]), None, 0, -30, 4000
            ),
        }
