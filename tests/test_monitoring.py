"""Hand-computed test cases for control charts, input drift, inferred statuses and lake reconciliation."""

from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from millwright.lake.layout import Lake
from millwright.plans import layers, sensor_health
from millwright.plans.sql import prepend_ctes
from millwright.schemas import READINGS
from tests.builders import (
    DAY,
    HOUR,
    at,
    broker_record,
    list_data_files,
    event,
    log_line,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)

STATUS_ROWS_SQL = """
SELECT 'table' AS route, metric_id, machine_id, ts, if(status LIKE '%downtime', 'downtime', status) AS status
FROM readings_with_status WHERE ts >= TIMESTAMP '2025-03-31'
UNION ALL SELECT 'export', metric_id, machine_id, ts, NULL FROM labelled_export
"""


def test_cusum_carries_across_slices_skips_faults_and_floors_at_zero(spark, tmp_path):
    z_scores = {
        0: 3,
        10: -1e18,
        20: 3,
        700: -1e18,
        1400: 4,
        2100: 50,
        2800: 0,
        3500: 3,
        3510: 2,
        4200: -9,
    }
    points = [*z_scores.items(), (6000, 2)]
    data_dir = write_plant(
        tmp_path,
        machine_events=[
            event(0, "running"),
            event(5000, "unplanned_downtime"),
            event(6000, "running"),
        ],
        sensor_metrics=[
            reading(s, temperature=None, vibration=2.5 + z / sqrt(12))
            for s, z in points
        ],
        console_logs=[
            log_line(2090, "[ANOMALY INJECTED] M1: vibration_anomaly for 60s")
        ],
    )
    charts_df = sensor_health.sensor_control_chart(
        spark, data_dir, allowance=1.0, limit=4.0
    )
    actual = collect_sorted_rows(
        charts_df,
        "seq",
        "points",
        "peak_sum",
        "alarm_ts",
        "ended_in_failure",
        "notice_s",
    )
    assert actual == [
        (1, 9, pytest.approx(5), at(3510), True, 1490.0),
        (3, 1, pytest.approx(1), None, False, None),
    ]


def test_drift_is_measured_against_baseline_deciles(spark, tmp_path):
    def make_readings(day: int, values: range) -> list[dict]:
        return [
            reading(day * DAY + n, pressure=float(value))
            for n, value in enumerate(values)
        ]

    readings = (
        make_readings(0, range(20))
        + make_readings(1, range(1, 20, 2))
        + make_readings(2, range(10))
    )
    data_dir = write_plant(
        tmp_path,
        machine_registry=[machine(), machine("M2", machine_type="new")],
        machine_events=[event(0, "running"), event(0, "running", machine_id="M2")],
        sensor_metrics=[*readings, reading(DAY, machine_id="M2")],
    )
    drift_df = sensor_health.model_input_drift(
        spark, data_dir, split=at(DAY), limit=3.0
    )
    drift_df = drift_df.filter("sensor = 'pressure'")
    expected_psi = 5 * 0.1 * log(2) + 5 * 0.0999 * log(1000)
    actual = collect_sorted_rows(
        drift_df, "machine_type", "value_mean", "baseline_count", "psi", "has_drifted"
    )
    assert actual == [
        ("NEW", 6.0, 0, None, None),
        ("PRESS", 4.5, 20, pytest.approx(expected_psi), True),
        ("PRESS", 10.0, 20, 0.0, False),
    ]


def test_reconciliation_classifies_all_records_and_detects_each_discrepancy_type(
    spark, tmp_path
):
    rows = [
        reading(7 * HOUR),
        reading(8 * HOUR),
        reading(20 * HOUR),
        reading(0, machine_id="M9"),
    ]
    records = [
        broker_record(row, 0) for row in (*rows, rows[0], reading(0, machine_id=""))
    ]
    extra_records = [
        records[0],
        broker_record(rows[0], 0, topic="other"),
        broker_record(rows[0], 0, payload="{"),
    ]
    registry = [machine(shifts=[("06:00", "14:00")])]
    data_dir = write_plant(
        tmp_path / "in",
        machine_registry=registry,
        topic_records=records + extra_records,
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    layers.merge_records(spark, data_dir, lake.root)

    def collect_discrepancies() -> list[tuple]:
        files_before = list_data_files(lake.root)
        counts_df = layers.reconcile_layers(spark, data_dir, lake.root)
        assert collect_sorted_rows(counts_df, *counts_df.columns[2:]) == [
            (1, 0, 1, *[0] * 6),
            (8, 1, 0, 1, 1, 1, 4, 1, 1),
        ]
        assert list_data_files(lake.root) == files_before
        return collect_sorted_rows(
            spark.read.parquet(f"{lake.root}/audit/discrepancies"),
            "layer",
            "problem",
            "id",
        )

    assert collect_discrepancies() == []
    ids = [row["metric_id"] for row in rows]
    corrupted_columns = {
        "metric_id": F.when(F.col("metric_id") == ids[0], "forged").otherwise(
            F.col("metric_id")
        ),
        "pressure": F.when(F.col("metric_id") != ids[1], F.col("pressure")),
    }
    lake.silver(READINGS).update(
        lambda df: df.withColumns(corrupted_columns).union(
            df.filter("machine_id = 'M9'")
        )
    )
    lake.bronze.update(lambda df: df.filter("topic <> 'other'"))
    expected_silver = [
        ("altered", ids[1]),
        ("doubled", ids[3]),
        ("missing", ids[0]),
        ("unexpected", "forged"),
    ]
    assert collect_discrepancies() == [
        ("bronze", "missing", None),
        *(("silver", *row) for row in expected_silver),
    ]
