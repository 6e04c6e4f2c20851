"""CUSUM control charts that detect gradual drift long before any single reading is out of range."""

from math import sqrt

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.clock import seconds_between
from millwright.functions.columns import is_true
from millwright.functions.numbers import null_to_zero
from millwright.functions.wear import wear
from millwright.operators.asof import asof_join
from millwright.operators.crowds import balance_slices
from millwright.operators.labels import episode_starts
from millwright.operators.series import (
    CARRY,
    SLICE,
    Series,
    preceding_frame,
    machine_series,
    cumulative_frame,
)
from millwright.operators.states import is_failure, is_running
from millwright.rules import ENVELOPES, SENSORS
from millwright.schemas import READINGS

_CHARTED_SENSORS = ("temperature", "vibration")
_CHART_SERIES = Series(("machine_id", "seq", "sensor"), ("ts", "metric_id"))


def control_charts(
    readings: DataFrame,
    intervals: DataFrame,
    episodes: DataFrame,
    allowance: float = 0.5,
    limit: float = 5.0,
) -> DataFrame:
    """Return the peak CUSUM, first alarm and lead time to failure per production run and sensor.

    Each reading outside a logged fault gets a z-score against the wear-adjusted healthy baseline.
    The CUSUM accumulates the z-scores minus ``allowance``, is floored at zero, and alarms above ``limit``.
    """
    cusum_df = _with_cusum(
        _compute_z_scores(readings, intervals, episodes), F.col("z") - allowance
    )
    alarm_ts = F.min(F.when(F.round("chart", 6) > limit, F.col("ts")))
    failure_ts = F.min("failure_ts")
    return cusum_df.groupBy(*_CHART_SERIES.keys).agg(
        F.sum("points").alias("points"),
        F.max("chart").alias("peak_sum"),
        alarm_ts.alias("alarm_ts"),
        failure_ts.isNotNull().alias("ended_in_failure"),
        seconds_between(alarm_ts, failure_ts).alias("notice_s"),
    )


def _compute_z_scores(
    readings: DataFrame, intervals: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return the z-score ``z`` of each wear-dependent sensor, with its run's ``seq`` and ``failure_ts``."""

    def build_z_score_struct(sensor: str) -> Column:
        # Healthy values are uniformly distributed over their range.
        low, high, wear_slope = ENVELOPES["running"][SENSORS.index(sensor)]
        z = (
            (F.col(sensor) - (low + high) / 2 - wear_slope * wear())
            * sqrt(12)
            / (high - low)
        )
        return F.struct(F.lit(sensor).alias("sensor"), z.alias("z"))

    failure_ts = F.when(is_failure("next_status"), F.col("end_ts")).alias("failure_ts")
    interval_lookup = intervals.select(
        "machine_id", F.col("start_ts").alias("ts"), "seq", "status", failure_ts
    )
    projected_df = readings.select(*READINGS.key, *_CHARTED_SENSORS, "operating_hours")
    z_scores = F.inline(F.array(*map(build_z_score_struct, _CHARTED_SENSORS)))
    return (
        asof_join(
            *balance_slices(projected_df, machine_series(*_CHART_SERIES.order)),
            stay=interval_lookup,
            episode=episode_starts(episodes),
        )
        .filter(
            is_running("stay.status") & ~is_true(F.col("ts") < F.col("episode.end_ts"))
        )
        .select(SLICE, *READINGS.key, "stay.seq", "stay.failure_ts", z_scores)
        .filter(F.col("z").isNotNull())
    )


def _with_cusum(df: DataFrame, increment: Column) -> DataFrame:
    """Add the CUSUM as ``chart``, keeping the candidate peaks; ``points`` sums to the input row count.

    Within a slice, the CUSUM is the greater of the slice-local CUSUM and the running sum plus the carry
    from earlier slices. It can therefore only peak at rows where one of the two reaches a new maximum.
    """
    slice_window = _CHART_SERIES.inside
    sums = {
        "_plain": F.sum(increment).over(cumulative_frame(slice_window)),
        "_own": _floored_cumsum(increment, F.lit(0.0), slice_window),
    }
    is_last = F.lead(F.lit(False), default=True).over(slice_window)
    summed_df = df.withColumns(
        {**sums, "points": F.when(is_last, F.row_number().over(slice_window))}
    )
    not_new_max = [
        is_true(F.col(name) <= F.max(name).over(preceding_frame(slice_window)))
        for name in sums
    ]
    peak_candidates = summed_df.withColumn(
        "_is_lower", not_new_max[0] & not_new_max[1]
    ).filter("points > 0 OR NOT _is_lower")

    def compute_carry(window: WindowSpec) -> Column:
        return null_to_zero(
            F.lag(_floored_cumsum(F.col("_plain_end"), F.col("_own_end"), window)).over(
                window
            )
        )

    carry_df = _CHART_SERIES.with_carry(
        peak_candidates, {f"{name}_end": F.last(name) for name in sums}, compute_carry
    )
    return carry_df.withColumn(
        "chart", F.greatest("_own", F.col(CARRY) + F.col("_plain"))
    )


def _floored_cumsum(increment: Column, floor: Column, window: WindowSpec) -> Column:
    """Compute the recurrence s = max(floor, s + increment) from s = 0. ``floor`` must be non-negative."""
    cumulative_window = cumulative_frame(window)
    # Clamp drops that exceed all gains so far: the result is the same, and later increments keep their precision.
    total = F.sum(
        F.greatest(
            increment, -F.sum(F.greatest(increment, floor)).over(cumulative_window)
        )
    ).over(cumulative_window)
    return total + F.greatest(F.max(floor - total).over(cumulative_window), F.lit(0.0))
