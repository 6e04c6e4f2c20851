"""Shared DataFrame helpers for unions, deduplication, time bucketing and lookup joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, as_column
from millwright.functions.numbers import round_down
from millwright.session import (
    estimate_size_bytes,
    is_broadcastable,
    get_positive_int_setting,
)

SALT_SETTING = "spark.millwright.saltBuckets"

_MIN_SALT_BUCKETS = 32
_BUCKETS_PER_ARRAY = 1 << 15


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given order. Each task shuffles only its own first row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def with_buckets(
    intervals: DataFrame,
    bucket_column: str,
    start_us: ColumnOrName,
    end_us: ColumnOrName,
    width: int,
) -> DataFrame:
    """Explode non-empty half-open intervals into one row per overlapping bucket, with its start in ``bucket_column``.

    Intervals are first split into chunks, so arrays stay bounded even for an interval spanning centuries.
    """
    last_bucket = round_down(as_column(end_us) - 1, width)
    chunk_width = width * _BUCKETS_PER_ARRAY
    chunk_starts = F.sequence(
        round_down(start_us, width), last_bucket, F.lit(chunk_width)
    )
    bucket_starts = F.sequence(
        bucket_column,
        F.least(last_bucket, F.col(bucket_column) + (chunk_width - width)),
        F.lit(width),
    )
    return intervals.withColumn(bucket_column, F.explode(chunk_starts)).withColumn(
        bucket_column, F.explode(bucket_starts)
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("machine_id",),
    spread_by: str = "ts",
    count: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup with one row per key, handling skewed join keys.

    Lookups grow with the fleet, so one is broadcast only while it is under the session's threshold.
    Above that the join is salted: facts are bucketed by a hash of ``spread_by``, and each lookup
    row is replicated to every salt bucket. ``how`` is inner, left, semi or anti.
    With ``count``, a lookup estimated to be too large is counted before falling back to salting.
    """
    if is_broadcastable(lookup, count):
        return facts.join(F.broadcast(lookup), list(keys), how)
    num_buckets = get_positive_int_setting(
        facts.sparkSession, SALT_SETTING, _salt_bucket_count(facts, lookup)
    )
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(num_buckets))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_bucket_count(facts: DataFrame, lookup: DataFrame) -> int:
    """Choose one salt bucket per shuffle partition, or fewer if the replicated lookup would outsize the facts."""
    shuffle_partitions = facts.sparkSession._jconf.numShufflePartitions()
    fact_bytes = estimate_size_bytes(facts)
    lookup_bytes = estimate_size_bytes(lookup)
    max_replicas = (
        fact_bytes // lookup_bytes
        if fact_bytes and lookup_bytes
        else shuffle_partitions
    )
    return max(_MIN_SALT_BUCKETS, min(shuffle_partitions, max_replicas))
