"""Build machine status intervals and report on the time spent in each status."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from millwright.functions.columns import ColumnOrName, as_column, map_lookup
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.asof import asof_join
from millwright.operators.crowds import balance_slices
from millwright.operators.frames import join_lookup, union_all, with_buckets
from millwright.operators.series import (
    CARRY,
    SLICE,
    preceding_frame,
    machine_series,
    with_slice,
    unbounded_frame,
)
from millwright.operators.shifts import (
    SHIFT_KEY,
    UTC,
    daily_shifts,
    with_overlapping_shifts,
)

EVENT_SERIES = machine_series("ts", "event_id")


def duration_us() -> Column:
    """Return the interval duration in integer microseconds, so that sums are exact."""
    return micros_between("start_ts", "end_ts")


def sum_duration_us_if(condition: Column) -> Column:
    """Sum the durations, in microseconds, of the intervals that match the condition."""
    return F.sum(F.when(condition, duration_us()).otherwise(0))


def is_running(status: ColumnOrName = "status") -> Column:
    """Return whether the machine is running."""
    return as_column(status) == "running"


def is_failure(status: ColumnOrName = "status") -> Column:
    """Return whether the machine is in unplanned downtime."""
    return as_column(status) == "unplanned_downtime"


def is_repair(status: ColumnOrName, previous_status: ColumnOrName) -> Column:
    """Return whether the status is maintenance directly following a failure."""
    after_failure = as_column(previous_status).eqNullSafe("unplanned_downtime")
    return (as_column(status) == "maintenance") & after_failure


def is_scheduled(
    status: ColumnOrName = "status", repair_flag: ColumnOrName = "is_repair"
) -> Column:
    """Return whether production was scheduled, which excludes planned downtime and planned maintenance."""
    return ~as_column(status).isin("planned_downtime", "maintenance") | as_column(
        repair_flag
    )


def extend_status_until(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return events up to ``as_of``, plus a synthetic event extending each machine's last status to it."""
    observed_events = events.filter(F.col("ts") <= F.lit(as_of))
    synthetic_events = (
        observed_events.groupBy("machine_id")
        .agg(F.max(F.struct("ts", "event_id", "status")).alias("_last"))
        .filter(F.col("_last.ts") < F.lit(as_of))
        .select(
            "machine_id", F.lit(as_of).alias("ts"), "_last.event_id", "_last.status"
        )
    )
    return union_all([observed_events, synthetic_events])


def state_intervals(
    events: DataFrame, carried: Sequence[str] = ("reason",)
) -> DataFrame:
    """Collapse each machine's consecutive events with the same status into intervals numbered by ``seq``.

    All event types are used, because a cycle event can reveal a missing status change. The last
    interval is open and ends at the machine's last event, as the status after that is unknown.
    The ``carried`` columns are taken from the first event of each interval.

    Runs of equal status are detected within each time slice, which discards most events after a
    single shuffle. A slice's first run is then dropped if it continues the previous slice's last run.
    Duplicate events do not affect the result, as they never change the status.
    """
    slice_window = EVENT_SERIES.inside
    run_start = F.struct("ts", "status")
    status_changed = ~F.col("_before").eqNullSafe(F.col("status"))
    runs = (
        with_slice(events)
        .select("machine_id", SLICE, "ts", "event_id", "status", *carried)
        .withColumns(
            {
                "_before": F.lag("status").over(slice_window),
                "_seen": F.max("ts").over(unbounded_frame(slice_window)),
            }
        )
        .filter(status_changed)
        .withColumns(
            {
                "_run": F.row_number().over(slice_window),
                "_after": F.lead(run_start).over(slice_window),
            }
        )
    )

    def compute_carry(cross_slice_window: WindowSpec) -> Column:
        previous_status = F.lag("_closing_status").over(cross_slice_window)
        is_continuation = previous_status.eqNullSafe(F.col("status"))
        first_change = F.when(is_continuation, F.col("_after")).otherwise(run_start)
        following_slices = preceding_frame(cross_slice_window.orderBy(F.desc(SLICE)))
        prior_run_count = F.sum(F.col("_runs") - is_continuation.cast("int")).over(
            preceding_frame(cross_slice_window)
        )
        return F.struct(
            previous_status.alias("before"),
            (null_to_zero(prior_run_count) - is_continuation.cast("int")).alias(
                "offset"
            ),
            F.last(first_change, ignorenulls=True)
            .over(following_slices)
            .alias("after"),
            F.max("_seen").over(unbounded_frame(cross_slice_window)).alias("seen"),
        )

    carry = F.col(CARRY)
    end_ts = F.coalesce("_after.ts", carry["seen"])
    return (
        EVENT_SERIES.with_carry(
            runs,
            {"_runs": F.count("*"), "_closing_status": F.last("status")},
            compute_carry,
        )
        .withColumns(
            {
                "_before": F.coalesce("_before", carry["before"]),
                "_after": F.coalesce("_after", carry["after"]),
            }
        )
        .filter(status_changed)
        .select(
            "machine_id",
            (carry["offset"] + F.col("_run")).alias("seq"),
            "status",
            F.col("ts").alias("start_ts"),
            end_ts.alias("end_ts"),
            seconds_between("ts", end_ts).alias("duration_s"),
            *carried,
            F.col("_after").isNull().alias("is_open"),
            is_repair("status", "_before").alias("is_repair"),
            F.col("_after.status").alias("next_status"),
        )
    )


def balanced_intervals(
    events: DataFrame, carried: Sequence[str] = ("reason",)
) -> DataFrame:
    """Run ``state_intervals`` after a narrow counting scan to avoid skew from stuck clocks or duplicates."""
    return state_intervals(balance_slices(events, EVENT_SERIES).rows, carried)


def split_intervals(intervals: DataFrame, window_us: int = HOUR) -> DataFrame:
    """Split intervals into UTC windows of ``window_us`` microseconds, preserving total duration."""
    start_us = F.unix_micros("start_ts")
    end_us = F.unix_micros("end_ts")
    segment_start = F.timestamp_micros(F.greatest(start_us, "_window"))
    segment_end = F.timestamp_micros(F.least(end_us, F.col("_window") + window_us))
    return with_buckets(
        intervals.filter(end_us > start_us), "_window", start_us, end_us, window_us
    ).select(
        "machine_id",
        "seq",
        F.timestamp_micros("_window").alias("window_start"),
        "status",
        "is_repair",
        segment_start.alias("start_ts"),
        segment_end.alias("end_ts"),
        seconds_between(segment_start, segment_end).alias("duration_s"),
    )


def time_in_state(intervals: DataFrame) -> DataFrame:
    """Return seconds per machine, UTC date and status, with their share of the day's observed time."""
    segments = split_intervals(intervals, DAY).withColumn(
        "state_date", utc_date("window_start")
    )
    return _aggregate_time_by_status(
        segments, ["machine_id", "state_date"], duration_us()
    )


def time_in_state_by_shift(
    intervals: DataFrame, machines: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return seconds per registered machine, shift and status, with their share of the shift's observed time."""
    nonempty_intervals = intervals.withColumns(
        {"start_us": F.unix_micros("start_ts"), "end_us": F.unix_micros("end_ts")}
    ).filter(duration_us() > 0)
    schedules = machines.select("machine_id", daily_shifts().alias("shifts"))
    segments = with_overlapping_shifts(
        join_lookup(nonempty_intervals, schedules, spread_by="start_us"), zone
    )
    overlap_us = F.least("end_us", "closes_us") - F.greatest("start_us", "opens_us")
    return _aggregate_time_by_status(segments, SHIFT_KEY, overlap_us)


def dwell_conformance(
    intervals: DataFrame, bounds: Mapping[str, tuple[int, int]] = rules.DWELL_SECONDS
) -> DataFrame:
    """Classify each interval as short, ok or long. Open intervals may still grow, so they are never short."""
    min_duration = map_lookup(
        "status", {status: F.lit(low) for status, (low, _) in bounds.items()}
    )
    max_duration = map_lookup(
        "status", {status: F.lit(high) for status, (_, high) in bounds.items()}
    )
    verdict = (
        F.when(F.col("duration_s") > max_duration, "long")
        .when((F.col("duration_s") < min_duration) & ~F.col("is_open"), "short")
        .otherwise("ok")
    )
    return intervals.select(
        "machine_id", "seq", "status", "duration_s", "is_open"
    ).withColumns({"min_s": min_duration, "max_s": max_duration, "verdict": verdict})


def downtime_pareto(intervals: DataFrame, top: int = 5) -> DataFrame:
    """Return each machine's ``top`` downtime causes, with their share of its total downtime.

    The machine total is computed as an extra grouping set and ranked first. This lets Spark limit
    each task to ``top + 1`` rows per machine before the shuffle, regardless of reason cardinality.
    """
    group_cols = ["machine_id", "status", "reason"]
    rank_window = Window.partitionBy("machine_id").orderBy(
        F.desc("_is_total"), F.desc("_us"), "status", "reason"
    )
    cumulative_window = Window.partitionBy("machine_id").orderBy("place")
    total_us = F.first("_us").over(cumulative_window)
    return (
        intervals.filter(~is_running())
        .groupingSets([group_cols, ["machine_id"]], *group_cols)
        .agg(
            F.grouping("status").alias("_is_total"),
            F.count("*").alias("stops"),
            F.sum(duration_us()).alias("_us"),
        )
        .filter(F.col("_us") > 0)
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") <= top + 1)
        .withColumn("place", F.col("_rank") - 1)
        .select(
            "machine_id",
            "place",
            "status",
            "reason",
            "stops",
            (F.col("_us") / SECOND).alias("lost_s"),
            (F.col("_us") / total_us).alias("share"),
            ((F.sum("_us").over(cumulative_window) - total_us) / total_us).alias(
                "cumulative_share"
            ),
        )
        .filter(F.col("place") > 0)
    )


def status_lookup(events: DataFrame) -> DataFrame:
    """Build a ``status`` lookup for as-of joins. Timestamp ties resolve to the highest event ID."""
    return events.select("machine_id", "ts", "event_id", "status")


def deduplicated_status_lookup(events: DataFrame) -> DataFrame:
    """Return ``status_lookup`` deduplicated by machine and timestamp, to avoid shuffling many tied rows."""
    latest_event = F.max(F.struct("event_id", "status")).alias("_winner")
    return (
        events.groupBy("machine_id", "ts")
        .agg(latest_event)
        .select("machine_id", "ts", "_winner.*")
    )


def with_status(
    df: DataFrame, events: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Add the ``status`` as of each row's ``ts`` and the time it was reported.

    If ``row_id`` is given, rows are deduplicated as in ``asof_join``.
    """
    return asof_join(df, row_id=row_id, report=status_lookup(events)).select(
        *df.columns, "report.status", F.col("report.ts").alias("status_ts")
    )


def with_progress(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add each row's enclosing interval, the time elapsed since its start, and the fraction completed."""
    interval_lookup = intervals.select(
        "machine_id",
        F.col("start_ts").alias("ts"),
        "seq",
        "status",
        "is_open",
        "duration_s",
    )
    elapsed = seconds_between("stay.ts", "ts")
    progress = F.least(F.lit(1.0), safe_divide(elapsed, "stay.duration_s", empty=0))
    return asof_join(df, stay=interval_lookup).select(
        *df.columns,
        "stay.seq",
        "stay.status",
        "stay.is_open",
        elapsed.alias("time_in_state_s"),
        F.when(F.col("stay").isNotNull(), progress).alias("progress"),
    )


def _aggregate_time_by_status(
    segments: DataFrame, group_cols: list[str], segment_duration_us: Column
) -> DataFrame:
    share = F.col("_us") / F.sum("_us").over(Window.partitionBy(*group_cols))
    return (
        segments.groupBy(*group_cols, "status")
        .agg(F.sum(segment_duration_us).alias("_us"))
        .select(
            *group_cols,
            "status",
            (F.col("_us") / SECOND).alias("duration_s"),
            share.alias("share"),
        )
    )
