"""Skew handling for time slices that are oversized due to a burst of duplicates or a stuck clock.

A column-pruned scan counts the rows per slice. Usually none exceeds the target rows per task, and no extra
shuffle is needed. Otherwise duplicates are reduced map-side, and skewed slices are split at sampled
boundaries, as in range partitioning. Results do not depend on the boundaries.

The same scan identifies the few high-volume series. A low-volume series has only a handful of rows per slice,
so nearly all of them would have to be passed across a slice boundary. It can be sliced by day instead.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millwright.functions.clock import DAY, bucket_index
from millwright.functions.columns import all_of, alias_columns
from millwright.functions.numbers import deterministic_uniform
from millwright.operators.frames import union_all
from millwright.operators.series import SLICE, Series, slice_width
from millwright.operators.shards import choose_partition_count

_MIN_SKEW_ROWS = 1000
_SPLITS_PER_TASK = 4
_SAMPLES_PER_BOUNDARY = 8
# A series is low-volume if at least this many of its size fit in one task.
_QUIET_PER_TASK = 16


class BalancedSlices(NamedTuple):
    """Rows with their ``SLICE``, plus an expression giving other tables the first slice for a key and timestamp."""

    rows: DataFrame
    first_slice: Column


def balance_slices(
    df: DataFrame, series: Series, widen: bool = False, beside: Sequence[DataFrame] = ()
) -> BalancedSlices:
    """Assign the rows of a series to slices so that none greatly exceeds the target rows per task.

    Rows with equal key and ordering columns must be duplicates; some may be dropped. The shuffle partition
    count bounds both the skewed slices, which are broadcast, and the sample, which is collected.
    With ``widen``, low-volume series get one slice per day. DataFrames in ``beside`` will share these
    slices, so their rows also count toward a series' volume.
    """
    ts_column, *tie_breakers = series.order
    time_slice, rows_per_task, is_skewed = _plan_slices(df, series, widen, beside)
    sliced_df = df.withColumn(SLICE, time_slice)
    slice_keys = [*series.keys, SLICE]
    if not is_skewed:
        return BalancedSlices(sliced_df, time_slice)

    slice_counts = sliced_df.groupBy(*slice_keys).count()
    sort_key = {name: F.col(name) for name in (*series.keys, *series.order)} | {
        ts_column: F.unix_micros(ts_column)
    }
    skewed_df = sliced_df.join(
        F.broadcast(slice_counts.filter(F.col("count") > rows_per_task)),
        slice_keys,
        "semi",
    )
    is_sampled = (
        deterministic_uniform(0, *sort_key)
        < _SAMPLES_PER_BOUNDARY * _SPLITS_PER_TASK / rows_per_task
    )
    sample_df = (
        skewed_df.filter(is_sampled)
        .select(*alias_columns(sort_key))
        .distinct()
        .orderBy(*sort_key)
    )
    boundaries = [row.asDict() for row in sample_df.collect()[::_SAMPLES_PER_BOUNDARY]]
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(sample_df.schema)
    )

    def compute_slice_id(key: dict[str, Column]) -> Column:
        return time_slice + _bisect_right(
            F.struct(*alias_columns(key)), boundary_array, len(boundaries)
        )

    null_tie_breakers = {
        name: F.lit(None).cast(sample_df.schema[name].dataType) for name in tie_breakers
    }
    deduplicated_df = df.dropDuplicates(list(sort_key))
    return BalancedSlices(
        deduplicated_df.withColumn(SLICE, compute_slice_id(sort_key)),
        compute_slice_id(sort_key | null_tie_breakers),
    )


def slice_for_aggregation(df: DataFrame, series: Series) -> DataFrame:
    """Add a widened ``SLICE`` that never splits a timestamp, for aggregations that group by timestamp.

    Rows are normally repartitioned by slice, so grouping by it needs no further shuffle. If a slice is
    skewed, repartitioning is skipped, and each aggregation reduces map-side before its own shuffle. Rows
    with a null key or timestamp are dropped.
    """
    time_slice, rows_per_task, is_skewed = _plan_slices(df, series, widen=True)
    slice_keys = [SLICE, *series.keys]
    sliced_df = df.withColumn(SLICE, time_slice).filter(
        all_of(map(F.isnotnull, slice_keys))
    )
    shuffle_partitions = df.sparkSession._jconf.numShufflePartitions()
    num_partitions = max(
        shuffle_partitions,
        choose_partition_count(df, round(rows_per_task * shuffle_partitions)),
    )
    return (
        sliced_df if is_skewed else sliced_df.repartition(num_partitions, *slice_keys)
    )


def _plan_slices(
    df: DataFrame, series: Series, widen: bool, beside: Sequence[DataFrame] = ()
) -> tuple[Column, float, bool]:
    """Return the time slice expression, the target rows per task, and whether any slice exceeds it."""
    narrow_slice, day_index = (
        bucket_index(series.order[0], width) for width in (slice_width(df), DAY)
    )
    shuffle_partitions = df.sparkSession._jconf.numShufflePartitions()
    max_high_volume_series = _QUIET_PER_TASK * shuffle_partitions if widen else 0
    key_hash_sql = f"hash({', '.join(['0', *series.keys])})"
    tagged_df = union_all(
        source_df.select(
            F.expr(key_hash_sql).alias("series"),
            narrow_slice.alias(SLICE),
            F.lit(index == 0).alias("is_own"),
        )
        for index, source_df in enumerate((df, *beside))
    )
    size_stats = (
        tagged_df.groupBy("series", SLICE)
        .agg(F.count("*").alias("size"), F.count_if("is_own").alias("own"))
        .rollup("series")
        .agg(
            F.sum("size").alias("size"),
            F.sum("own").alias("own"),
            F.max("own").alias("largest"),
        )
        .orderBy(F.desc("size"), F.asc_nulls_first("series"))
        .take(1 + max_high_volume_series)
    )
    if not size_stats or not size_stats[0].own:
        return narrow_slice, _MIN_SKEW_ROWS, False
    total, *largest_series = size_stats
    rows_per_task = max(_MIN_SKEW_ROWS, total.own / shuffle_partitions)

    # Build one SQL string, since each separate literal would cost several calls into the JVM.
    high_volume_hashes = ", ".join(
        str(row.series)
        for row in largest_series
        if row.size * max_high_volume_series > total.size
    )
    is_high_volume = F.expr(
        f"{key_hash_sql} IN ({high_volume_hashes})" if high_volume_hashes else "false"
    )
    # Spark sorts fastest when the leading sort key differs, so each low-volume series gets its own slice IDs.
    daily_slice = F.shiftleft(F.expr(key_hash_sql).cast("long"), 24) + day_index
    time_slice = (
        F.when(is_high_volume, narrow_slice).otherwise(daily_slice)
        if widen
        else narrow_slice
    )
    return time_slice, rows_per_task, total.largest > rows_per_task


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance) if steps else F.lit(0)
