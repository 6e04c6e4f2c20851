"""Additive OEE measures, computed in a single pass over events and inspections.

Window and shift boundaries are minute-aligned, so each machine-minute is aggregated independently
and in parallel into one summary row. A window over each machine's summaries (at most one row per
minute, regardless of event volume) then fills the gaps between them: the time from one minute's
last event to the next event, and the counter increment across that gap.

The totals equal those of ``state_intervals`` and ``cycle_deltas`` with a third of their shuffles.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import MINUTE
from millwright.functions.columns import alias_columns
from millwright.functions.numbers import null_to_zero, round_down
from millwright.operators.counters import has_counter, counter_increment
from millwright.operators.frames import union_all
from millwright.operators.series import preceding_frame, slice_width
from millwright.operators.states import (
    is_failure,
    is_repair,
    is_running,
    is_scheduled,
    extend_status_until,
)

SIGNAL_KEY = ["machine_id", "ts", "is_inspection", "id"]
SIGNAL_SCHEMA = (
    "machine_id string, ts timestamp, is_inspection boolean, id string, counter bigint, "
    "status string, is_good boolean"
)
COUNT_COLUMNS = ("cycles", "good", "inspected")


def production_signals(
    events: DataFrame, inspections: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Union cleaned events and inspections into one narrow batch or streaming DataFrame.

    The inputs need not be deduplicated. In batch mode, ``as_of`` drops later rows and extends each
    machine's last status up to that time.
    """
    if as_of is not None:
        events = extend_status_until(events, as_of)
        inspections = inspections.filter(F.col("ts") <= F.lit(as_of))
    counter = F.when(has_counter(), F.col("cycle_count")).alias("counter")

    def to_signals(
        df: DataFrame, id_column: str, is_inspection: bool, value: Column
    ) -> DataFrame:
        inspection_flag = F.lit(is_inspection).alias("is_inspection")
        return df.select(
            "machine_id",
            "ts",
            inspection_flag,
            F.col(id_column).alias("id"),
            counter,
            value,
        )

    is_good = (F.col("result") == "ok").alias("is_good")
    return union_all(
        [
            to_signals(events, "event_id", False, F.col("status")),
            to_signals(inspections, "inspection_id", True, is_good),
        ]
    )


def production_facts(signals: DataFrame) -> DataFrame:
    """Compute ``scheduled_us``, ``run_us`` and ``COUNT_COLUMNS`` per machine and time span.

    A span ``[start_us, end_us)`` either lies within one minute, or has a constant status and zero
    counts. In both cases, a minute-aligned bucket receives all counts, and each duration capped at
    the bucket's overlap with the span.
    """
    bucket_width_us = math.gcd(MINUTE, slice_width(signals))
    buckets = _aggregate_time_buckets(
        signals.dropDuplicates(SIGNAL_KEY), bucket_width_us
    )
    preceding_window = preceding_frame(
        Window.partitionBy("machine_id").orderBy("cell_us")
    )
    with_previous = buckets.withColumns(
        {
            f"carried_{name}": F.last(f"last_{name}", ignorenulls=True).over(
                preceding_window
            )
            for name in ("event", "cause", "counter")
        }
    )

    carried_repair_us = F.when(
        is_failure("carried_cause"), F.col("undecided_us")
    ).otherwise(0)
    bucket_fact = _fact_struct(
        F.col("cell_us"),
        F.col("cell_us") + bucket_width_us,
        scheduled_us=F.col("scheduled_us") + carried_repair_us,
        run_us=F.col("run_us"),
        cycles=F.col("cycles")
        + null_to_zero(counter_increment("first_counter", "carried_counter")),
        good=F.col("good"),
        inspected=F.col("inspected"),
    )
    has_activity = (
        (F.col("last_event.at") > F.col("first_event_at"))
        | F.col("first_counter").isNotNull()
        | (F.col("inspected") > 0)
    )

    previous_status = F.col("carried_event.status")
    gap_us = F.col("first_event_at") - F.col("carried_event.at")
    gap_fact = _fact_struct(
        F.col("carried_event.at"),
        F.col("first_event_at"),
        scheduled_us=_value_or_zero(
            is_scheduled(previous_status, is_repair(previous_status, "carried_cause")),
            gap_us,
        ),
        run_us=_value_or_zero(is_running(previous_status), gap_us),
        **dict.fromkeys(COUNT_COLUMNS, F.lit(0).cast("long")),
    )

    facts = F.array(F.when(has_activity, bucket_fact), F.when(gap_us > 0, gap_fact))
    return with_previous.select("machine_id", F.inline(facts)).filter(
        F.col("start_us").isNotNull()
    )


def _aggregate_time_buckets(signals: DataFrame, width_us: int) -> DataFrame:
    """Aggregate signals into totals and first/last values per machine and time bucket.

    ``cause`` is the latest non-maintenance status, which distinguishes repairs from planned
    maintenance. Maintenance time with no cause in the bucket is reported as ``undecided_us``, to be
    resolved from preceding buckets.
    """
    bucket_window = Window.partitionBy("cell_us", "machine_id")
    preceding_window = preceding_frame(bucket_window.orderBy("at", "id"))
    same_ts_window = bucket_window.orderBy("at").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    event = F.when(~F.col("is_inspection"), F.struct("at", "id", "status"))
    cause = F.when(F.col("status") != "maintenance", event)
    counter_reading = F.when(F.col("counter").isNotNull(), F.struct("at", "counter"))
    ts_us = F.unix_micros("ts")
    with_previous = (
        signals.withColumns({"at": ts_us, "cell_us": round_down(ts_us, width_us)})
        .withColumn("counter", F.max("counter").over(same_ts_window))
        .withColumns(
            {
                "_event": F.last(event, ignorenulls=True).over(preceding_window),
                "_cause": F.last(cause["status"], ignorenulls=True).over(
                    preceding_window
                ),
                "_counter": F.last("counter", ignorenulls=True).over(preceding_window),
            }
        )
    )

    previous_status = F.col("_event.status")

    def sum_elapsed_us_if(condition: Column) -> Column:
        return F.sum(
            _value_or_zero(
                ~F.col("is_inspection") & condition, F.col("at") - F.col("_event.at")
            )
        )

    cycle_delta = F.when(
        F.col("_counter").isNotNull(), counter_increment("counter", "_counter")
    )
    return with_previous.groupBy("cell_us", "machine_id").agg(
        sum_elapsed_us_if(
            is_scheduled(previous_status, is_repair(previous_status, "_cause"))
        ).alias("scheduled_us"),
        sum_elapsed_us_if(is_running(previous_status)).alias("run_us"),
        sum_elapsed_us_if(
            (previous_status == "maintenance") & F.col("_cause").isNull()
        ).alias("undecided_us"),
        null_to_zero(F.sum(cycle_delta)).alias("cycles"),
        F.count_if("is_good").alias("good"),
        F.count_if("is_inspection").alias("inspected"),
        F.min(event["at"]).alias("first_event_at"),
        F.min(counter_reading)["counter"].alias("first_counter"),
        F.max(event).alias("last_event"),
        F.max(cause)["status"].alias("last_cause"),
        F.max(counter_reading)["counter"].alias("last_counter"),
    )


def _fact_struct(start_us: Column, end_us: Column, **measures: Column) -> Column:
    return F.struct(
        *alias_columns({"start_us": start_us, "end_us": end_us, **measures})
    )


def _value_or_zero(condition: Column, value: Column) -> Column:
    return F.when(condition, value).otherwise(0)
