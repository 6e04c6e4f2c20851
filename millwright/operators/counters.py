"""Production counts derived from the cumulative cycle counter.

Only some cycles are reported or inspected, so row counts are never used to measure production.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.columns import ColumnOrName, as_column, is_true
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.frames import union_all
from millwright.operators.series import machine_series
from millwright.operators.transitions import is_cycle_complete


def has_counter() -> Column:
    """Return whether ``cycle_count`` is non-null and non-negative."""
    return F.col("cycle_count") >= 0


def counter_increment(counter: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the counter's increase, counting from zero after a reset or if there is no previous value."""
    counter = as_column(counter)
    previous = as_column(previous)
    return F.when(counter >= previous, counter - previous).otherwise(counter)


def cycle_deltas(
    events: DataFrame, inspections: DataFrame, from_start: bool = True
) -> DataFrame:
    """Return the parts produced between a machine's consecutive counter values across both feeds.

    A machine's first value counts in full if ``from_start``. Otherwise it only sets the baseline, which
    suits counters that ran before recording began. Duplicate input rows do not affect the result.
    """
    counters = (
        union_all(
            df.select("machine_id", "ts", "cycle_count") for df in (events, inspections)
        )
        .filter(has_counter())
        .groupBy("machine_id", "ts")
        .agg(F.max("cycle_count").alias("cycle_count"))
    )
    lagged_df = machine_series("ts").with_neighbours(
        counters,
        lambda window: {"_previous": F.lag("cycle_count").over(window)},
        before=1,
    )
    baseline = (
        F.col("_previous") if from_start else F.coalesce("_previous", "cycle_count")
    )
    return lagged_df.select(
        *counters.columns,
        counter_increment("cycle_count", baseline).alias("delta"),
        is_true(F.col("cycle_count") < F.col("_previous")).alias("is_restart"),
    )


def inspection_coverage(
    events: DataFrame, inspections: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Compare each machine's inspection and cycle reporting rates with the nominal rates."""
    facts = union_all(
        [
            deltas.select("machine_id", "delta"),
            inspections.select("machine_id", F.lit(True).alias("_is_inspection")),
            events.select("machine_id", is_cycle_complete().alias("_is_cycle")),
        ]
    )
    inspection_rate = safe_divide("inspections", "cycles")
    event_rate = safe_divide("cycle_events", "cycles")
    return (
        facts.groupBy("machine_id")
        .agg(
            null_to_zero(F.sum("delta")).alias("cycles"),
            F.count_if("_is_inspection").alias("inspections"),
            F.count_if("_is_cycle").alias("cycle_events"),
        )
        .withColumns(
            {
                "inspection_rate": inspection_rate,
                "event_rate": event_rate,
                "inspection_vs_nominal": inspection_rate / rules.INSPECTED_SHARE,
                "event_vs_nominal": event_rate / rules.REPORTED_SHARE,
            }
        )
    )
