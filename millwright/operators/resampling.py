"""Resample irregular readings onto a regular time grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND
from millwright.functions.numbers import round_down
from millwright.operators.crowds import slice_for_aggregation
from millwright.operators.frames import with_buckets
from millwright.operators.series import CARRY, SLICE, preceding_frame, machine_series
from millwright.rules import SENSORS
from millwright.schemas import READINGS


def resample_readings(
    readings: DataFrame, step_seconds: int = 60, max_gap_seconds: int = 600
) -> DataFrame:
    """Resample each machine's sensors at multiples of ``step_seconds``, dropping all-null grid points.

    Sensors are resampled independently. Values that share a timestamp are averaged, then interpolated
    linearly across gaps of at most ``max_gap_seconds``, but never extrapolated. Duplicate readings
    do not affect the result.
    """
    series = machine_series("ts")
    step_us = step_seconds * SECOND
    ts_us = F.unix_micros("ts")
    grid_us = F.col("_grid")
    slice_keys = [SLICE, "machine_id"]
    points = (
        slice_for_aggregation(readings, series)
        .dropDuplicates([SLICE, *READINGS.key])
        .groupBy(*slice_keys, "ts")
        .agg(*(F.avg(sensor).alias(sensor) for sensor in SENSORS))
    )

    def latest_point(sensor: str) -> Column:
        value = F.col(sensor)
        return F.max(
            F.when(value.isNotNull(), F.struct(ts_us.alias("at"), value.alias("value")))
        )

    # Carry only each slice's last points forward, so the other points are not shuffled again.
    last_points = points.groupBy(*slice_keys).agg(
        *(latest_point(s).alias(f"_last_{s}") for s in SENSORS)
    )
    preceding_slices = preceding_frame(Window.partitionBy("machine_id").orderBy(SLICE))
    carry = F.struct(
        *(F.max(f"_last_{s}").over(preceding_slices).alias(s) for s in SENSORS)
    )
    carry_df = last_points.select(*slice_keys, carry.alias(CARRY))

    def interpolation_start(sensor: str) -> Column:
        prev = F.coalesce(
            latest_point(sensor).over(preceding_frame(series.inside)),
            F.col(CARRY)[sensor],
        )
        return F.when(
            F.col(sensor).isNotNull()
            & (ts_us - prev["at"] <= max_gap_seconds * SECOND),
            prev,
        )

    def interpolate(sensor: str) -> Column:
        value = F.col(sensor)
        prev = F.col(f"_before_{sensor}")
        estimate = prev["value"] + (value - prev["value"]) * (
            (grid_us - prev["at"]) / (ts_us - prev["at"])
        )
        return F.max(
            F.when(grid_us == ts_us, value).when(grid_us > prev["at"], estimate)
        ).alias(sensor)

    # Each row generates the grid points after its earliest interpolation start, up to its own timestamp.
    grid_start = (
        round_down(F.least(ts_us - 1, *(f"_before_{s}.at" for s in SENSORS)), step_us)
        + step_us
    )
    segments = (
        points.join(carry_df.hint("merge"), slice_keys, "left")
        .withColumns(
            {f"_before_{sensor}": interpolation_start(sensor) for sensor in SENSORS}
        )
        .filter(grid_start <= ts_us)
    )
    return (
        with_buckets(segments, "_grid", grid_start, ts_us + 1, step_us)
        .groupBy("machine_id", F.timestamp_micros(grid_us).alias("grid_ts"))
        .agg(*map(interpolate, SENSORS))
        .dropna("all", subset=SENSORS)
    )
