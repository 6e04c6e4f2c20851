"""Tests for sketch-based, randomized and numerical jobs against brute-force results on small datasets."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from millwright.operators.labels import inject_faults
from millwright.plans import faults, fleet_reports, sensor_health, upkeep
from millwright.plans.plant import PlantTables
from millwright.plans.sql import load_query, prepend_ctes
from millwright.rules import FAULT_TYPES, SENSORS
from tests import awkward_plant
from tests.builders import (
    HOUR,
    at,
    collect_dicts,
    event,
    machine,
    reading,
    collect_sorted_rows,
    write_plant,
)
from tests.comparison import assert_same_rows, connect_duckdb


def test_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(1)
    tables = dict(awkward_plant.tables())
    bulk_readings = [
        reading(n, machine_id="new", temperature=rng.expovariate(1))
        for n in range(30_000)
    ]
    tables["sensor_metrics"] = tables["sensor_metrics"] + bulk_readings
    input_dir = write_plant(tmp_path, **tables)
    query = prepend_ctes(
        "SELECT machine_type, status, sensor, list(sensor_value ORDER BY sensor_value) "
        "FROM sensor_values LEFT JOIN registered_machines USING (machine_id) GROUP BY ALL"
    )
    exact = {
        tuple(key): values
        for *key, values in connect_duckdb(input_dir).sql(query).fetchall()
    }
    result = collect_dicts(sensor_health.sensor_quantiles(spark, input_dir))
    assert len(result) == len(exact)
    for row in result:
        values = exact[row["machine_type"], row["status"], row["sensor"]]
        count = row["value_count"]
        assert count == len(values)
        for name, quantile in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_activity_estimates_are_within_five_percent(spark, tmp_path, empty_dir):
    bulk_events = [
        event(n % 7200, "idle", machine_id=f"m{n}", operator_id=f"o{n // 3}")
        for n in range(20_000)
    ]
    input_dir = write_plant(
        tmp_path, machine_events=awkward_plant.tables()["machine_events"] + bulk_events
    )
    query = prepend_ctes(
        "SELECT ['hour', 'day', '', 'all'][grouping(d, h) + 1], epoch(coalesce(h, d)), count(*), "
        "count(DISTINCT machine_id), count(DISTINCT machine_id) FILTER (status = 'unplanned_downtime'), "
        "count(DISTINCT operator_id) FROM (SELECT *, date_trunc('day', ts) AS d, "
        "date_trunc('hour', ts) AS h FROM clean_events) GROUP BY ROLLUP (d, h)"
    )
    exact = {
        row[:2]: row[2:] for row in connect_duckdb(input_dir).sql(query).fetchall()
    }
    result = fleet_reports.fleet_activity_estimates(spark, input_dir)
    estimates = collect_sorted_rows(result, *result.columns)
    assert len(estimates) == len(exact)
    for level, start, event_count, *distinct_counts in estimates:
        exact_event_count, *exact_distinct_counts = exact[
            level, start and start.timestamp()
        ]
        assert event_count == exact_event_count
        assert distinct_counts == pytest.approx(exact_distinct_counts, rel=0.05)
    empty_input_result = fleet_reports.fleet_activity_estimates(spark, empty_dir)
    assert collect_sorted_rows(empty_input_result, *result.columns) == [
        ("all", None, 0, 0, 0, 0)
    ]


def test_fault_injection_applies_earliest_active_plan(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    readings = connection.sql(load_query("clean_readings")).to_arrow_table().to_pylist()
    machines = (
        connection.sql(load_query("registered_machines")).to_arrow_table().to_pylist()
    )
    specs = {row["machine_id"]: row for row in machines}
    plans = [
        plan
        for plan in awkward_plant.tables()["fault_plans"]
        if None not in plan.values()
        and plan["anomaly_type"] in FAULT_TYPES
        and plan["machine_id"] in specs
    ]
    plans.sort(key=lambda plan: (plan["start_ts"], plan["plan_id"]))

    def applies_to(plan, row):
        elapsed = row["ts"] - plan["start_ts"]
        is_active = timedelta(0) <= elapsed < timedelta(seconds=plan["duration_s"])
        return is_active and plan["machine_id"] == row["machine_id"]

    result = {
        row["metric_id"]: row
        for row in collect_dicts(faults.inject_faults(spark, awkward_dir))
    }
    assert len(result) == len(readings)
    assert {row["anomaly_type"] for row in result.values()} == {None, *FAULT_TYPES}
    for original in readings:
        actual, spec = result[original["metric_id"]], specs.get(
            original["machine_id"], {}
        )
        plan = next((plan for plan in plans if applies_to(plan, actual)), {})
        assert (actual["plan_id"], actual["anomaly_type"]) == (
            plan.get("plan_id"),
            plan.get("anomaly_type"),
        )
        sensor, base, *factors = {
            "temperature_spike": (
                "temperature",
                spec.get("max_temperature"),
                1.05,
                1.25,
            ),
            "vibration_anomaly": ("vibration", spec.get("max_vibration"), 1.1, 1.5),
            "pressure_drop": ("pressure", spec.get("optimal_pressure"), 0.3, 0.6),
            "power_surge": (
                "power_consumption",
                original["power_consumption"],
                1.5,
                2.5,
            ),
            "speed_fluctuation": ("speed_rpm", None),
        }.get(actual["anomaly_type"], (None, None))
        for name in (*SENSORS, "operating_hours"):
            if name != sensor or original[name] is None:
                assert actual[name] == original[name]
            elif factors:
                assert (
                    base * factors[0] - 0.0051
                    <= actual[name]
                    <= base * factors[1] + 0.0051
                )
                assert actual[name] == round(actual[name], 2)
            else:
                deltas = [
                    sign * magnitude
                    for sign in (1, -1)
                    for magnitude in range(200, 501)
                ]
                assert actual[name] in {
                    max(0, original[name] + delta) for delta in deltas
                }


def test_injected_faults_are_uniform_and_deterministic_per_seed(spark, tmp_path):
    plan = {"plan_id": 1, "machine_id": "M1", "anomaly_type": "speed_fluctuation"}
    input_dir = write_plant(
        tmp_path,
        machine_registry=[machine()],
        sensor_metrics=[reading(n) for n in range(12_000)],
        fault_plans=[plan | {"start_ts": at(0), "duration_s": 12_000}],
    )
    plant = PlantTables(spark, input_dir)

    def run_injection(readings, seed):
        return inject_faults(
            readings, plant.table("fault_plans"), plant.machines, seed
        ).toArrow()

    baseline = run_injection(plant.readings, 3)
    deltas = baseline["speed_rpm"].to_numpy() - 940
    assert set(deltas) == {*range(-500, -199), *range(200, 501)}
    assert abs(deltas.mean()) < 12 and abs(abs(deltas).mean() - 350) < 3
    assert_same_rows(run_injection(plant.readings.repartition(5), 3), baseline)
    assert run_injection(plant.readings, 4).sort_by("ts") != baseline.sort_by("ts")


def history(machine_id: str, intervals: list[tuple[str, float]]) -> list[dict]:
    """Build events from consecutive (status, hours) intervals, leaving the last interval open."""
    starts = np.cumsum([0, *(hours * HOUR for _, hours in intervals)]).tolist()
    statuses = [status for status, _ in intervals] + [intervals[-1][0]]
    return [
        event(start, status, machine_id=machine_id)
        for start, status in zip(starts, statuses)
    ]


def test_time_to_failure_is_null_when_failure_is_not_certain(spark, tmp_path):
    failing = [
        ("warmup", 1),
        ("running", 4),
        ("unplanned_downtime", 1),
        ("idle", 2),
        ("warmup", 3),
    ]
    never_failing = [("idle", 1), ("setup", 1), ("cooldown", 1), ("setup", 1)]
    input_dir = write_plant(
        tmp_path, machine_events=history("a", failing) + history("b", never_failing)
    )
    assert collect_sorted_rows(
        upkeep.expected_time_to_failure(spark, input_dir), "status", "hours_to_failure"
    ) == [
        ("cooldown", None),
        ("idle", None),
        ("running", 4.0),
        ("setup", None),
        ("warmup", 5.0),
    ]


def fit_weibull_by_bisection(
    failed: list[float], censored: list[float]
) -> tuple[float, float]:
    lifetimes_us = np.round(np.array(failed + censored) * 3.6e9)
    log_ratios = np.log1p((lifetimes_us - lifetimes_us.max()) / lifetimes_us.max())
    low, high = 1e-6, 1e15
    for _ in range(200):
        shape = math.sqrt(low * high)
        weights = np.exp(shape * log_ratios)
        score = (
            weights @ log_ratios / weights.sum()
            - 1 / shape
            - log_ratios[: len(failed)].mean()
        )
        low, high = (shape, high) if score < 0 else (low, shape)
    return shape, lifetimes_us.max() / 3.6e9 * (weights.sum() / len(failed)) ** (
        1 / shape
    )


def test_weibull_fit_matches_maximum_likelihood_estimate(spark, tmp_path):
    rng = random.Random(5)
    fittable = {
        "AGEING": ([round(rng.weibullvariate(9, 3), 2) for _ in range(150)], [4.0]),
        "INFANT": ([0.0025, 0.01, 0.5, 90.0, 2000.0], []),
        "CENSORED": ([1.0, 1.01], [5000.0]),
        "CLOCKWORK": ([1.0, 1.0 + 1 / 3.6e9], []),
    }
    unfittable = {"EQUAL": ([2.0, 2.0], [3.0]), "SOUND": ([], [7.0])}
    events = []
    for machine_type, (failed, censored) in (fittable | unfittable).items():
        intervals = [
            interval
            for hours in failed
            for interval in [("running", hours), ("unplanned_downtime", 1)]
        ]
        for hours in censored:
            intervals += [
                ("running", hours / 2),
                ("maintenance", 3),
                ("running", hours / 2),
            ]
        events += history(machine_type, [("unplanned_downtime", 1), *intervals])
    registry = [
        machine(machine_type, machine_type=machine_type)
        for machine_type in fittable | unfittable
    ]
    result = upkeep.failure_life_fit(
        spark, write_plant(tmp_path, machine_registry=registry, machine_events=events)
    )
    actual = {
        machine_type: tuple(values)
        for machine_type, *values in collect_sorted_rows(result, *result.columns)
    }
    assert actual.keys() == (fittable | unfittable).keys()
    for machine_type, (failed, censored) in fittable.items():
        fit = fit_weibull_by_bisection(failed, censored)
        assert actual[machine_type] == pytest.approx(
            (len(failed), len(censored), *fit), rel=1e-9
        ), machine_type
    for machine_type, (failed, censored) in unfittable.items():
        assert actual[machine_type] == (len(failed), len(censored), None, None)
