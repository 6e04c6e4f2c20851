"""Overall equipment effectiveness (OEE): availability x performance x quality.

Ratios are always computed from summed measures, never by averaging ratios. Produced parts are
attributed to the bucket of the event that reported them, so performance can exceed 1 in a short
bucket; it is not capped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import MINUTE, SECOND
from millwright.functions.columns import any_of, grouping_level, alias_columns
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.frames import union_all, with_buckets
from millwright.operators.production import COUNT_COLUMNS, production_facts
from millwright.operators.series import cumulative_frame
from millwright.operators.shifts import (
    SHIFT_KEY,
    UTC,
    daily_shifts,
    with_overlapping_shifts,
)
from millwright.operators.states import (
    is_failure,
    is_running,
    is_scheduled,
    sum_duration_us_if,
)

TIME_COLUMNS = ("scheduled_s", "run_s")
ADDITIVE_COLUMNS = (*TIME_COLUMNS, *COUNT_COLUMNS)
MEASURES_SCHEMA = (
    "scheduled_s double, run_s double, cycles bigint, good bigint, inspected bigint, "
    "availability double, performance double, quality double, oee double"
)


def oee_by_window(
    signals: DataFrame, machines: DataFrame, minutes: int = 60
) -> DataFrame:
    """Compute OEE per machine and UTC window.

    Unregistered machines have no cycle time, so their performance is null.
    """
    width_us = minutes * MINUTE
    return (
        with_buckets(
            production_facts(signals), "opens_us", "start_us", "end_us", width_us
        )
        .withColumn("closes_us", F.col("opens_us") + width_us)
        .groupBy("machine_id", F.timestamp_micros("opens_us").alias("window_start"))
        .agg(*_bucket_aggregates())
        .join(machines.select("machine_id", "cycle_time"), "machine_id", "left")
        .select(
            "machine_id", "window_start", *ADDITIVE_COLUMNS, *_oee_ratios(_ideal_s())
        )
    )


def oee_by_shift(
    signals: DataFrame,
    machines: DataFrame,
    time_zone: str = UTC,
    with_bounds: bool = False,
) -> DataFrame:
    """Compute OEE per registered machine and shift occurrence, with shifts in ``time_zone``.

    Time outside all shifts is dropped, and overlapping shifts each count in full.
    """
    schedules = machines.select(
        "machine_id", "cycle_time", daily_shifts().alias("shifts")
    )
    shift_bounds = [
        F.timestamp_micros("opens_us").alias("shift_start"),
        F.timestamp_micros("closes_us").alias("shift_end"),
    ]
    return (
        with_overlapping_shifts(
            production_facts(signals).join(schedules, "machine_id"), time_zone
        )
        .groupBy(*SHIFT_KEY, "target_efficiency", "cycle_time", "opens_us", "closes_us")
        .agg(*_bucket_aggregates())
        .select(
            *SHIFT_KEY,
            *ADDITIVE_COLUMNS,
            *_oee_ratios(_ideal_s()),
            "target_efficiency",
            *(shift_bounds if with_bounds else []),
        )
    )


def line_rollup(shift_oee: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate ``oee_by_shift`` output per line and day, with line, day and plant totals."""
    level = grouping_level({0: "line_day", 1: "line", 2: "day", 3: "plant"})
    sum_aggs = [F.sum(name).alias(name) for name in ADDITIVE_COLUMNS]
    return (
        shift_oee.groupBy("machine_id", "shift_date")
        .agg(*sum_aggs)
        .join(machines.select("machine_id", "line_name", "cycle_time"), "machine_id")
        .cube("line_name", "shift_date")
        .agg(
            level.alias("level"),
            F.count_distinct("machine_id").alias("machines"),
            F.sum(_ideal_s()).alias("_ideal_s"),
            *sum_aggs,
        )
        .select(
            "level",
            "line_name",
            "shift_date",
            "machines",
            *ADDITIVE_COLUMNS,
            *_oee_ratios(F.col("_ideal_s")),
        )
    )


def loss_breakdown(
    intervals: DataFrame, deltas: DataFrame, inspections: DataFrame, machines: DataFrame
) -> DataFrame:
    """Split each registered machine's scheduled time into six losses and productive time."""
    status = F.col("status")
    duration_conditions = {
        "scheduled_s": is_scheduled(),
        "breakdown_s": is_failure() | F.col("is_repair"),
        "setup_s": status == "setup",
        "ramp_s": status.isin("warmup", "cooldown"),
        "idle_s": status == "idle",
    }
    durations = intervals.groupBy("machine_id").agg(
        (sum_duration_us_if(is_running()) / SECOND).alias("run_s"),
        *(
            (sum_duration_us_if(condition) / SECOND).alias(name)
            for name, condition in duration_conditions.items()
        ),
    )
    production_counts = (
        union_all(
            [
                deltas.select("machine_id", "delta"),
                inspections.select("machine_id", "result"),
            ]
        )
        .groupBy("machine_id")
        .agg(
            F.sum("delta").alias("cycles"),
            F.count_if(F.col("result") == "ok").alias("good"),
            F.count("result").alias("inspected"),
        )
    )
    ideal_s = null_to_zero("cycles") * F.col("cycle_time")
    quality = safe_divide("good", "inspected", empty=1)
    return (
        durations.join(machines.select("machine_id", "cycle_time"), "machine_id")
        .join(production_counts, "machine_id", "left")
        .select(
            "machine_id",
            *duration_conditions,
            (F.col("run_s") - ideal_s).alias("speed_loss_s"),
            (ideal_s * (1 - quality)).alias("quality_loss_s"),
            (ideal_s * quality).alias("productive_s"),
        )
    )


def machines_below_target(
    shift_oee: DataFrame, machines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` machines per line by missed shift targets, then longest miss streak."""
    is_below_target = F.round("oee", 9) < F.col("target_efficiency")
    cumulative_window = cumulative_frame(
        Window.partitionBy("machine_id").orderBy("shift_date", "shift_no")
    )
    rank_window = Window.partitionBy("line_name").orderBy(
        F.desc("missed"), F.desc("longest_streak"), "machine_id"
    )
    return (
        shift_oee.select(*SHIFT_KEY, is_below_target.alias("_missed"))
        .filter(F.col("_missed").isNotNull())
        .withColumn("_streak", F.count_if(~F.col("_missed")).over(cumulative_window))
        .groupBy("machine_id", "_streak")
        .agg(F.count("*").alias("shifts"), F.count_if("_missed").alias("missed"))
        .groupBy("machine_id")
        .agg(
            F.sum("shifts").alias("shifts"),
            F.sum("missed").alias("missed"),
            F.max("missed").alias("longest_streak"),
        )
        .filter(F.col("missed") > 0)
        .join(machines.select("machine_id", "line_name"), "machine_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "line_name", "place", "machine_id", "shifts", "missed", "longest_streak"
        )
    )


def with_change_type(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Mark each shift row as inserted, updated or unchanged relative to a previous version."""
    previous_measures = previous.select(
        *SHIFT_KEY, F.struct(*ADDITIVE_COLUMNS).alias("_before")
    )
    has_changed = any_of(
        F.col(name) != F.col(f"_before.{name}") for name in ADDITIVE_COLUMNS
    )
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return current.join(previous_measures, SHIFT_KEY, "left").select(
        *current.columns, change_type.alias("change_kind")
    )


def _bucket_aggregates() -> list[Column]:
    """Build expressions that aggregate production facts over the bucket ``[opens_us, closes_us)``."""
    overlap_us = F.least("end_us", "closes_us") - F.greatest("start_us", "opens_us")
    return [
        (F.sum(F.least("scheduled_us", overlap_us)) / SECOND).alias("scheduled_s"),
        (F.sum(F.least("run_us", overlap_us)) / SECOND).alias("run_s"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    ]


def _ideal_s() -> Column:
    return F.col("cycles") * F.col("cycle_time")


def _oee_ratios(ideal_s: Column) -> list[Column]:
    """Build the three OEE ratios and their product. Uninspected output counts as good."""
    availability = safe_divide("run_s", "scheduled_s")
    performance = safe_divide(ideal_s, "run_s")
    quality = safe_divide("good", "inspected", empty=1)
    oee = F.when(availability == 0, 0.0).otherwise(availability * performance * quality)
    return alias_columns(
        {
            "availability": availability,
            "performance": performance,
            "quality": quality,
            "oee": oee,
        }
    )
