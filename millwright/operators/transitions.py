"""Validation and statistics for status transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import HOUR
from millwright.functions.columns import (
    ColumnOrName,
    as_column,
    first_true_name,
    is_true,
    map_lookup,
    message,
)
from millwright.functions.numbers import safe_divide
from millwright.operators.series import machine_series
from millwright.operators.states import duration_us, is_running
from millwright.schemas import EVENTS


def is_status_change() -> Column:
    """Return whether an event reports a status change."""
    return F.col("event_type") == "status_change"


def is_cycle_complete() -> Column:
    """Return whether an event reports a completed cycle."""
    return F.col("event_type") == "cycle_complete"


def is_legal(from_status: ColumnOrName, to_status: ColumnOrName) -> Column:
    """Return whether the state machine allows this transition. False for null or unknown statuses."""
    allowed_targets = {
        status: F.lit(list(targets))
        for status, targets in rules.LEGAL_TRANSITIONS.items()
    }
    return is_true(
        F.array_contains(map_lookup(from_status, allowed_targets), as_column(to_status))
    )


def is_timed(from_status: ColumnOrName, to_status: ColumnOrName) -> Column:
    """Return whether this transition occurs automatically when ``from_status`` times out."""
    successors = {
        status: F.lit(successor)
        for status, successor in rules.TIMED_TRANSITIONS.items()
    }
    return is_true(map_lookup(from_status, successors) == as_column(to_status))


def check_transitions(events: DataFrame) -> DataFrame:
    """Validate each status change event using its own ``previous_status`` and ``status``."""
    return events.filter(is_status_change()).select(
        *EVENTS.key,
        "previous_status",
        "status",
        is_legal("previous_status", "status").alias("is_legal"),
        is_timed("previous_status", "status").alias("is_timed"),
    )


def transition_reasons(events: DataFrame) -> DataFrame:
    """Return the standard reason for each status change and cycle, ignoring operator-entered text."""
    reason_lookup = {
        f"{old}>{new}": F.lit(text)
        for (old, new), text in rules.TRANSITION_REASONS.items()
    }
    change_reason = F.coalesce(
        map_lookup(F.concat("previous_status", F.lit(">"), "status"), reason_lookup),
        message("Transition from {} to {}", "previous_status", "status"),
    )
    cycle_reason = message("Cycle {} completed", "cycle_count")
    reason = F.when(is_cycle_complete(), cycle_reason).otherwise(change_reason)
    return events.filter(is_status_change() | is_cycle_complete()).select(
        *EVENTS.key, "event_type", reason.alias("standard_reason")
    )


def sequence_breaks(events: DataFrame) -> DataFrame:
    """Find events that are inconsistent with the previous event, indicating missing events in between."""
    lagged_events = machine_series("ts", "event_id").with_neighbours(
        events.select(*EVENTS.key, "event_type", "previous_status", "status"),
        lambda window: {
            "last_status": F.lag("status").over(window),
            "last_ts": F.lag("ts").over(window),
        },
        before=1,
    )
    previous_status_matches = F.col("previous_status").eqNullSafe(F.col("last_status"))
    break_kind = first_true_name(
        {
            "previous_mismatch": is_status_change() & ~previous_status_matches,
            "cycle_outside_running": is_cycle_complete() & ~is_running("last_status"),
        }
    )
    return lagged_events.filter(
        F.col("last_ts").isNotNull() & break_kind.isNotNull()
    ).select(
        *EVENTS.key,
        break_kind.alias("break_kind"),
        "previous_status",
        "status",
        "last_status",
        "last_ts",
    )


def transition_totals(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Return interval counts and hours per machine type, status and next status (null for open intervals)."""
    return (
        intervals.groupBy("machine_id", "status", "next_status")
        .agg(F.count("*").alias("stays"), F.sum(duration_us()).alias("_us"))
        .join(machines.select("machine_id", "machine_type"), "machine_id", "left")
        .groupBy("machine_type", "status", "next_status")
        .agg(F.sum("stays").alias("stays"), F.sum(F.col("_us") / HOUR).alias("hours"))
    )


def transition_matrix(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the count, probability and hourly rate of each observed transition, per machine type."""
    from_status_window = Window.partitionBy("machine_type", "status")
    is_closed = F.col("next_status").isNotNull()
    outgoing_count = F.sum(F.when(is_closed, F.col("stays"))).over(from_status_window)
    return (
        transition_totals(intervals, machines)
        .select(
            "machine_type",
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
            F.col("stays").alias("transitions"),
            safe_divide("stays", outgoing_count).alias("probability"),
            safe_divide("stays", F.sum("hours").over(from_status_window)).alias(
                "rate_per_hour"
            ),
        )
        .filter(F.col("to_status").isNotNull())
    )
