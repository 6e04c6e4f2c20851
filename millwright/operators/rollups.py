"""Sensor statistics per machine and time window."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, MINUTE, Minutes, bucket_start
from millwright.functions.columns import any_of
from millwright.functions.numbers import safe_divide
from millwright.operators.frames import union_all
from millwright.operators.shards import keys_with_shard, repartition_by_shard
from millwright.rules import SENSORS

WINDOW_MINUTES = (1, 5, 60)
SLIDING_MINUTES = 5
ROLLUP_KEY = ["window_minutes", "machine_id", "window_start"]
_STATISTIC_TYPES = {
    "count": "bigint",
    "sum": "double",
    "mean": "double",
    "min": "double",
    "max": "double",
}
_MEASURE_TYPES = {
    f"{s}_{name}": dtype for s in SENSORS for name, dtype in _STATISTIC_TYPES.items()
}
ROLLUP_SCHEMA = ", ".join(
    [
        "window_minutes int, machine_id string, window_start timestamp, readings bigint",
        *(f"{name} {dtype}" for name, dtype in _MEASURE_TYPES.items()),
    ]
)


def sensor_rollup(
    readings: DataFrame, minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of each sensor per machine and window.

    Each window length must divide the next. All lengths are aggregated in one pass. If they all divide an
    hour, readings from ``repartition_by_shard`` need no shuffle and the result keeps their shard column.
    """
    lengths = sorted(set(minutes))
    if any(longer % shorter for shorter, longer in zip(lengths, lengths[1:])):
        raise ValueError(f"Each window length must divide the next: {lengths}")
    input_cols = ["machine_id", *SENSORS]
    selected_cols = (
        input_cols
        if HOUR % (lengths[-1] * MINUTE)
        else keys_with_shard(readings, input_cols)
    )
    windowed = readings.select(*selected_cols, _explode_enclosing_windows(lengths))
    return _with_means(
        windowed.groupBy(*keys_with_shard(windowed, ROLLUP_KEY)).agg(
            *_reading_aggregates()
        )
    )


def recomputed_windows(
    stored: DataFrame, readings: DataFrame, touched: Minutes
) -> DataFrame:
    """Recompute the ``sensor_rollup`` windows that overlap the ``touched`` minutes.

    ``readings`` must contain every reading in those minutes; no others are needed. Each window length is
    rolled up from the next shorter one, combining recomputed windows with unaffected ``stored`` ones.
    If ``stored`` is empty, as in a backfill, there is nothing to merge: the only shuffle is
    ``repartition_by_shard``, and the result stays partitioned by shard.
    """
    if stored.isEmpty():
        return sensor_rollup(repartition_by_shard(readings))
    levels = [_aggregate_base_windows(readings, WINDOW_MINUTES[0])]
    for shorter, length in pairwise(WINDOW_MINUTES):
        is_stale, is_needed = (
            touched.aligned(n).hold("window_start") for n in (shorter, length)
        )
        unchanged = stored.filter(
            (F.col("window_minutes") == shorter) & is_needed & ~is_stale
        )
        levels.append(_roll_up_windows(union_all([levels[-1], unchanged]), [length]))
    return _with_means(union_all(levels))


def is_recomputed(touched: Minutes) -> Column:
    """Return a predicate matching the stored windows that ``recomputed_windows`` replaces."""
    length = F.col("window_minutes")
    return any_of(
        (length == n) & touched.aligned(n).hold("window_start") for n in WINDOW_MINUTES
    )


def sliding_means(
    readings: DataFrame, minutes: int = SLIDING_MINUTES, step_minutes: int = 1
) -> DataFrame:
    """Compute the sliding-window mean of each sensor per machine."""
    means = {f"{sensor}_mean": F.avg(sensor) for sensor in SENSORS}
    window = F.window("ts", f"{minutes} minutes", f"{step_minutes} minutes")
    return (
        readings.groupBy("machine_id", window)
        .agg(
            F.count("*").alias("readings"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .select(
            "machine_id",
            F.col("window.start").alias("window_start"),
            "readings",
            *means,
        )
    )


def _aggregate_base_windows(readings: DataFrame, length: int) -> DataFrame:
    return (
        readings.groupBy(
            "machine_id", bucket_start("ts", length * MINUTE).alias("window_start")
        )
        .agg(*_reading_aggregates())
        .withColumn("window_minutes", F.lit(length))
    )


def _roll_up_windows(windows: DataFrame, lengths: list[int]) -> DataFrame:
    return (
        windows.drop("window_minutes")
        .withColumnRenamed("window_start", "ts")
        .select("*", _explode_enclosing_windows(lengths))
        .groupBy(*ROLLUP_KEY)
        .agg(*_rollup_aggregates())
    )


def _with_means(windows: DataFrame) -> DataFrame:
    means = {f"{s}_mean": safe_divide(f"{s}_sum", f"{s}_count") for s in SENSORS}
    return windows.withColumns(means).select(
        *keys_with_shard(windows, ROLLUP_KEY), "readings", *_MEASURE_TYPES
    )


def _explode_enclosing_windows(lengths: list[int]) -> Column:
    def window_struct(minutes: int) -> Column:
        start = bucket_start("ts", minutes * MINUTE)
        return F.struct(
            F.lit(minutes).alias("window_minutes"), start.alias("window_start")
        )

    return F.inline(F.array(*(window_struct(minutes) for minutes in lengths)))


def _reading_aggregates() -> list[Column]:
    agg_funcs = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    return [F.count("*").alias("readings")] + [
        agg_func(F.col(sensor).cast("double")).alias(f"{sensor}_{name}")
        for sensor in SENSORS
        for name, agg_func in agg_funcs.items()
    ]


def _rollup_aggregates() -> list[Column]:
    agg_funcs = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    return [F.sum("readings").alias("readings")] + [
        agg_func(f"{sensor}_{name}").alias(f"{sensor}_{name}")
        for sensor in SENSORS
        for name, agg_func in agg_funcs.items()
    ]
