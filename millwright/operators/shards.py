"""Shard events so that processing and writing them to an hourly partitioned table takes one shuffle.

A shard holds one hour of data for a subset of machines. This co-locates duplicates of an event and the
readings of a window, and yields reasonably sized files. Steps that group by ``keys_with_shard`` preserve
the shard column, and tables write such rows without repartitioning.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, bucket_index

SHARD = "_shard"

_SHARD_ROWS = 100_000
_LEAST_TASK_ROWS, _TASK_ROWS = 10_000, 250_000
_LARGEST_MACHINE_HOUR = 3 * _TASK_ROWS


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Derive ``SHARD`` from ``machine_id`` and ``ts``, and repartition by it into bounded-size partitions.

    Rows are counted first by scanning only those columns. If one machine-hour would overload a task, as
    with a burst of duplicates or a stuck clock, the input is returned unchanged. Each downstream step
    then partially aggregates before its own shuffle, with the same result.
    """
    hour = bucket_index("ts", HOUR)
    counts = df.groupBy("machine_id", hour.alias("hour")).count()
    hourly = counts.groupBy("hour").agg(
        F.sum("count").alias("size"), F.max("count").alias("busiest")
    )
    total, max_hour_rows, max_group_rows = hourly.agg(
        F.sum("size"), F.max("size"), F.max("busiest")
    ).first()
    if not total or max_group_rows > _LARGEST_MACHINE_HOUR:
        return df
    shards_per_hour = ceil(max_hour_rows / _SHARD_ROWS)
    shard = hour * shards_per_hour + F.pmod(
        F.hash("machine_id"), F.lit(shards_per_hour)
    )
    # Assign shards round-robin, as hash partitioning would give some tasks twice the average load.
    num_tasks = choose_partition_count(df, total)
    return df.withColumn(
        SHARD, F.pmod(shard, F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, SHARD)


def choose_partition_count(df: DataFrame, total: int) -> int:
    """Return the shuffle partition count, clamped to keep task sizes within bounds for ``total`` rows."""
    shuffle_partitions = df.sparkSession._jconf.numShufflePartitions()
    return max(
        1,
        ceil(total / _TASK_ROWS),
        min(shuffle_partitions, ceil(total / _LEAST_TASK_ROWS)),
    )


def keys_with_shard(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys`` plus ``SHARD``, if present, to avoid a shuffle. Keys must determine machine and hour."""
    return [*keys, SHARD] if SHARD in df.columns else list(keys)
