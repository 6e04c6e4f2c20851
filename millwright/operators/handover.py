"""Shift handover report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import MINUTE, bucket_start
from millwright.functions.columns import is_true, alias_columns
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.functions.wear import wear
from millwright.operators.frames import union_all
from millwright.operators.maintenance import is_maintenance_due
from millwright.operators.quality import is_reject
from millwright.operators.series import cumulative_frame
from millwright.operators.shifts import SHIFT_KEY, covering_shifts, daily_shifts
from millwright.operators.states import is_failure


def shift_handover(
    events: DataFrame,
    readings: DataFrame,
    inspections: DataFrame,
    deltas: DataFrame,
    alerts: DataFrame,
    intervals: DataFrame,
    machines: DataFrame,
    min_yield: float = rules.WARNING_YIELD,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Summarize each registered machine's activity and closing state for every shift in which it reported.

    The closing status and hours are the latest before the shift's end, however old. Inputs are
    pre-aggregated per machine and minute, as shifts begin and end on whole minutes. Events and readings may
    contain duplicates.
    """
    hours = F.when(
        F.col("operating_hours").isNotNull(),
        F.struct("ts", "metric_id", "operating_hours"),
    )
    source_dfs = [
        events.select(
            "machine_id", "ts", F.struct("ts", "event_id", "status").alias("state")
        ),
        readings.select("machine_id", "ts", hours.alias("hours")),
        intervals.filter(is_failure()).select(
            "machine_id", F.col("start_ts").alias("ts"), "seq"
        ),
        inspections,
        deltas,
        alerts,
    ]
    counts = {
        "pieces": null_to_zero(F.sum("delta")),
        "inspected": F.count("result"),
        "rejects": F.count_if(is_reject()),
        "warnings": F.count_if(F.col("alert_level") == "warning"),
        "criticals": F.count_if(F.col("alert_level") == "critical"),
        "stops": F.count("seq"),
    }
    latest_values = {name: F.max(name) for name in ("state", "hours")}
    cumulative_window = cumulative_frame(
        Window.partitionBy("machine_id").orderBy("_minute")
    )
    is_low_yield = is_true(
        safe_divide(F.col("inspected") - F.col("rejects"), "inspected") < min_yield
    )
    return (
        union_all(source_dfs)
        .groupBy("machine_id", bucket_start("ts", MINUTE).alias("_minute"))
        .agg(*alias_columns(counts | latest_values))
        .withColumns(
            {
                name: value.over(cumulative_window)
                for name, value in latest_values.items()
            }
        )
        .join(
            machines.select("machine_id", daily_shifts().alias("shifts")), "machine_id"
        )
        .select("*", F.inline(covering_shifts("_minute")))
        .groupBy(*SHIFT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in counts), *alias_columns(latest_values)
        )
        .withColumn("operating_hours", F.col("hours.operating_hours"))
        .select(
            *SHIFT_KEY,
            "pieces",
            "inspected",
            "rejects",
            is_low_yield.alias("low_yield"),
            "warnings",
            "criticals",
            "stops",
            F.col("state.status").alias("closing_status"),
            "operating_hours",
            wear(interval_hours=interval_hours).alias("wear"),
            is_maintenance_due(interval_hours=interval_hours).alias(
                "needs_maintenance"
            ),
        )
    )
