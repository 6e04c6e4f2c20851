"""Fleet-wide views: latest state, running totals, timelines and activity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import DAY, HOUR, bucket_start
from millwright.functions.columns import (
    ColumnOrName,
    grouping_level,
    message,
    alias_columns,
)
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.functions.wear import wear
from millwright.operators.counters import has_counter
from millwright.operators.crowds import balance_slices
from millwright.operators.frames import union_all
from millwright.operators.quality import is_reject
from millwright.operators.series import machine_series
from millwright.operators.states import is_failure
from millwright.operators.transitions import is_status_change, is_cycle_complete
from millwright.rules import MAINTENANCE_INTERVAL_HOURS, SENSORS
from millwright.schemas import EVENTS, INSPECTIONS, READINGS, Feed

# Per-machine stats: the latest values, each with the timestamp used to order it, plus part counts.
LATEST_VALUE_COLUMNS = ("state", "counter", "hours")
MACHINE_STATS_SCHEMA = (
    "machine_id string, state struct<ts: timestamp, event_id: string, status: string>, "
    "counter struct<ts: timestamp, cycle_count: bigint>, "
    "hours struct<ts: timestamp, metric_id: string, operating_hours: double>, "
    "good_parts bigint, bad_parts bigint"
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def build_partial_stats(
    events: DataFrame, readings: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Map each input row to partial stats for its machine. Only inspections must be deduplicated."""
    counter = F.when(has_counter(), F.struct("ts", "cycle_count")).alias("counter")
    state = F.struct("ts", "event_id", "status").alias("state")
    hours = F.when(
        F.col("operating_hours").isNotNull(),
        F.struct("ts", "metric_id", "operating_hours"),
    )
    part_counts = {
        "good_parts": (~is_reject()).cast("long"),
        "bad_parts": is_reject().cast("long"),
    }
    return union_all(
        [
            events.select("machine_id", state, counter),
            readings.select("machine_id", hours.alias("hours")),
            inspections.select(*INSPECTIONS.key, counter, *alias_columns(part_counts)),
        ]
    )


def merge_machine_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial stats into one row per machine. The merge is associative and commutative."""
    return partial_stats.groupBy("machine_id").agg(
        *(F.max(name).alias(name) for name in LATEST_VALUE_COLUMNS),
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in ("good_parts", "bad_parts")
        ),
    )


def build_statistics_report(
    machine_stats: DataFrame,
    *extra_columns: ColumnOrName,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Build the per-machine report, with quality and wear as percentages, plus any ``extra_columns``."""
    hours = null_to_zero("hours.operating_hours")
    good_parts = F.col("good_parts")
    bad_parts = F.col("bad_parts")
    return machine_stats.select(
        "machine_id",
        F.coalesce("state.status", F.lit("idle")).alias("current_state"),
        null_to_zero("counter.cycle_count").alias("total_cycles"),
        good_parts,
        bad_parts,
        F.bround(
            safe_divide(100 * good_parts, good_parts + bad_parts, empty=100), 2
        ).alias("quality_rate"),
        F.bround(hours, 2).alias("operating_hours"),
        F.bround(100 * wear(hours, interval_hours), 2).alias("wear_factor"),
        *extra_columns,
    )


def machine_statistics(
    events: DataFrame,
    readings: DataFrame,
    inspections: DataFrame,
    machines: DataFrame,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Return the state, cycles, parts, quality, hours and wear of each registered or reporting machine."""
    partial_stats = [
        build_partial_stats(events, readings, inspections),
        machines.select("machine_id"),
    ]
    return build_statistics_report(
        merge_machine_stats(union_all(partial_stats)), interval_hours=interval_hours
    )


def fleet_summary(statistics: DataFrame, machines: DataFrame) -> DataFrame:
    """Roll up ``machine_statistics`` by line and type, by line, and for the whole fleet."""
    enriched_df = statistics.join(
        machines.select("machine_id", "line_name", "machine_type"), "machine_id", "left"
    )
    good_parts = null_to_zero(F.sum("good_parts"))
    bad_parts = null_to_zero(F.sum("bad_parts"))
    totals = {
        "machines": F.count("machine_id"),
        "total_cycles": null_to_zero(F.sum("total_cycles")),
        "inspected": good_parts + bad_parts,
        "good_parts": good_parts,
        "bad_parts": bad_parts,
        "quality_rate": safe_divide(100 * good_parts, good_parts + bad_parts, empty=0),
    }
    return (
        _append_null_row(enriched_df)
        .rollup("line_name", "machine_type")
        .agg(
            grouping_level({0: "line_type", 1: "line", 3: "fleet"}).alias("level"),
            *alias_columns(totals),
        )
        .filter((F.col("machines") > 0) | (F.col("level") == "fleet"))
        .select("level", "line_name", "machine_type", *totals)
    )


def fleet_snapshot(
    events: DataFrame, readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each machine's latest event and reading from a batch or stream. Tolerates duplicates."""
    value_columns = [*SENSORS, "operating_hours"]
    event = F.struct("ts", "event_id", "status", "operator_id").alias("_event")
    reading = F.struct("ts", "metric_id", *value_columns).alias("_reading")
    combined_df = union_all(
        [
            events.select("machine_id", "ts", event),
            readings.select("machine_id", "ts", reading),
        ]
    )
    if as_of is not None:
        combined_df = combined_df.filter(F.col("ts") <= F.lit(as_of))
    return (
        combined_df.groupBy("machine_id")
        .agg(F.max("_event").alias("_event"), F.max("_reading").alias("_reading"))
        .select(
            "machine_id",
            "_event.status",
            "_event.operator_id",
            F.col("_event.ts").alias("status_ts"),
            F.col("_reading.ts").alias("reading_ts"),
            *(f"_reading.{name}" for name in value_columns),
        )
    )


def event_timeline(
    events: DataFrame, readings: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Merge all three feeds into one deduplicated, numbered, human-readable timeline per machine."""

    def build_entries(
        df: DataFrame, feed: Feed, text: Column, *value_columns: str
    ) -> DataFrame:
        entry_columns = {
            "kind": F.lit(feed.kind),
            "id": F.col(feed.id),
            "message": text,
        }
        return df.select(
            "machine_id", "ts", *alias_columns(entry_columns), *value_columns
        )

    change_text = message(
        "{} -> {} (Reason: {})", "previous_status", "status", "reason"
    )
    cycle_text = message("Cycle #{} completed", "cycle_count")
    reject_text = message(
        "Quality check NOK - {} (severity: {})", "defect_type", "defect_severity"
    )
    inspection_text = F.when(is_reject(), reject_text).otherwise("Quality check OK")
    timeline = union_all(
        [
            build_entries(
                events,
                EVENTS,
                F.when(is_status_change(), change_text).when(
                    is_cycle_complete(), cycle_text
                ),
            ),
            build_entries(inspections, INSPECTIONS, inspection_text),
            build_entries(readings, READINGS, F.lit("Sensor reading"), *SENSORS),
        ]
    )
    series = machine_series("ts", "kind", "id")
    numbered_df = series.with_row_number(
        series.without_replays(balance_slices(timeline, series).rows), "seq"
    )
    return numbered_df.select(
        "machine_id", "seq", "ts", "kind", "id", "message", *SENSORS
    )


def activity_estimates(events: DataFrame) -> DataFrame:
    """Estimate distinct counts of machines, failing machines and operators per hour, day and overall.

    HyperLogLog sketches are built per hour, then unioned for the daily and overall counts.
    """
    distinct_count_columns = {
        "machines": F.col("machine_id"),
        "failing_machines": F.when(is_failure(), F.col("machine_id")),
        "operators": F.col("operator_id"),
    }

    def build_sketch(column: Column) -> Column:
        # Hash the values first, since HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    hourly_df = events.groupBy(bucket_start("ts", HOUR).alias("_hour")).agg(
        F.count("*").alias("event_count"),
        *(
            build_sketch(column).alias(name)
            for name, column in distinct_count_columns.items()
        ),
    )
    return (
        _append_null_row(hourly_df.withColumn("_day", bucket_start("_hour", DAY)))
        .rollup("_day", "_hour")
        .agg(
            grouping_level({0: "hour", 1: "day", 3: "all"}).alias("level"),
            null_to_zero(F.sum("event_count")).alias("event_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in distinct_count_columns
            ),
        )
        .filter((F.col("event_count") > 0) | (F.col("level") == "all"))
        .select(
            "level",
            F.coalesce("_hour", "_day").alias("period_start"),
            "event_count",
            *distinct_count_columns,
        )
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup produces a grand total even for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
