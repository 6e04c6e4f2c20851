"""Fault labels for readings: from logged episodes, or by injecting planned faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND, add_micros
from millwright.functions.columns import is_true
from millwright.functions.numbers import deterministic_uniform
from millwright.operators.asof import asof_join
from millwright.operators.frames import join_lookup
from millwright.operators.series import machine_series
from millwright.operators.states import status_lookup
from millwright.rules import FAULT_EFFECTS, FAULT_TYPES, SENSORS, FaultEffect
from millwright.schemas import READINGS

_MAX_INT = 2**31 - 1


def episode_starts(episodes: DataFrame) -> DataFrame:
    """Return the episodes with a positive duration as an as-of join lookup."""
    non_empty_episodes = episodes.filter(F.col("end_ts") > F.col("start_ts"))
    return non_empty_episodes.select(
        "machine_id", F.col("start_ts").alias("ts"), "log_id", "anomaly_type", "end_ts"
    )


def with_labels(
    readings: DataFrame,
    episodes: DataFrame,
    events: DataFrame | None = None,
    first_slice: Column | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add ``is_anomaly`` and the type, id and start of the logged episode covering each reading.

    A machine's episodes must not overlap. If ``events`` is given, the same pass adds ``status``.
    ``first_slice`` and ``row_id`` are passed to ``asof_join``.
    """
    lookups = {"episode": episode_starts(episodes)}
    is_in_episode = F.col("ts") < F.col("episode.end_ts")
    label_columns = {
        "is_anomaly": is_true(is_in_episode),
        "anomaly_type": F.when(is_in_episode, F.col("episode.anomaly_type")),
        "episode_log_id": F.when(is_in_episode, F.col("episode.log_id")),
        "episode_start": F.when(is_in_episode, F.col("episode.ts")),
    }
    if events is not None:
        lookups["report"] = status_lookup(events)
        label_columns["status"] = F.col("report.status")
    return (
        asof_join(readings, first_slice, row_id, **lookups)
        .withColumns(label_columns)
        .drop(*lookups)
    )


def inject_faults(
    readings: DataFrame, plans: DataFrame, machines: DataFrame, seed: int = 0
) -> DataFrame:
    """Apply each planned fault's effect to the readings it covers, and label them.

    Where plans overlap, the earliest takes precedence. Random values are a hash of the seed and the
    reading key, so the result does not depend on partitioning or task retries. Duplicate readings
    do not affect the result.
    """
    limit_columns = sorted(
        {e.base for e in FAULT_EFFECTS.values() if e.base and e.base not in SENSORS}
    )
    plan_intervals = join_lookup(
        _resolve_plan_overlaps(plans), machines.select("machine_id", *limit_columns)
    )
    is_in_plan = F.col("ts") < F.col("plan.end_ts")
    labeled_df = asof_join(
        readings, row_id=READINGS.id, plan=plan_intervals
    ).withColumns(
        {
            name: F.when(is_in_plan, F.col(f"plan.{name}"))
            for name in ("plan_id", "anomaly_type", *limit_columns)
        }
    )
    random_value = deterministic_uniform(seed, *READINGS.key)
    sensor_updates = {}
    for fault_type, effect in FAULT_EFFECTS.items():
        value = F.col(effect.sensor)
        is_affected = (F.col("anomaly_type") == fault_type) & value.isNotNull()
        sensor_updates[effect.sensor] = F.when(
            is_affected, _apply_fault_effect(effect, random_value)
        ).otherwise(value)
    return labeled_df.withColumns(sensor_updates).select(
        *READINGS.key, "plan_id", "anomaly_type", *SENSORS, "operating_hours"
    )


def _resolve_plan_overlaps(plans: DataFrame) -> DataFrame:
    """Return the valid plans, delaying each start ``ts`` until the machine's earlier plans have ended."""
    valid_plans = (
        plans.dropna()
        .filter(F.col("anomaly_type").isin(*FAULT_TYPES) & (F.col("duration_s") > 0))
        .withColumn(
            "end_ts", add_micros("start_ts", F.col("duration_s").cast("long") * SECOND)
        )
    )
    return (
        machine_series("start_ts", "plan_id")
        .with_previous_max(valid_plans, "_taken_until", F.col("end_ts"))
        .withColumn("ts", F.greatest("start_ts", "_taken_until"))
        .filter(F.col("ts") < F.col("end_ts"))
        .select("machine_id", "ts", "plan_id", "anomaly_type", "end_ts")
    )


def _apply_fault_effect(effect: FaultEffect, random_value: Column) -> Column:
    if effect.base:
        return F.round(
            F.col(effect.base)
            * (effect.low + (effect.high - effect.low) * random_value),
            2,
        )
    num_magnitudes = int(effect.high - effect.low) + 1
    offset_index = F.floor(random_value * 2 * num_magnitudes)
    offset = F.when(offset_index < num_magnitudes, 1).otherwise(-1) * (
        int(effect.low) + offset_index % num_magnitudes
    )
    shifted_value = F.greatest(F.col(effect.sensor) + offset, F.lit(0))
    return F.least(shifted_value, F.lit(_MAX_INT)).cast("int")
