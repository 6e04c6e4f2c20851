"""Range aggregation of a machine's records over given time spans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import round_down
from millwright.operators.frames import union_all, with_buckets
from millwright.operators.series import slice_width, cumulative_frame

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[ColumnOrName], Column], Column]


def aggregate_spans(
    spans: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    start: Column,
    length: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add ``measures`` to each span, aggregated over its machine's records in ``[start, start + length)``.

    ``keys`` identify a span and ``length`` is in microseconds. Measures are null if no records match.

    A range join would repeat each record for every span that covers it, which is quadratic for a busy
    machine. Slices are no longer than a span, so a span consists of a suffix of one slice and prefixes
    of the following ones. Forward and backward running aggregates within each slice compute all
    prefixes and suffixes together, so every record is shuffled once.
    """
    width = min(slice_width(records), length)
    start_us = F.unix_micros(start)
    is_suffix = F.col("_from") <= start_us
    segments = with_buckets(spans, "_from", start_us, start_us + length, width).select(
        "machine_id",
        "_from",
        F.when(is_suffix, start_us).otherwise(start_us + length).alias("_at"),
        F.struct(*keys).alias("_key"),
        F.when(is_suffix, F.struct(*spans.columns)).alias("_span"),
    )
    values = records.select(
        "machine_id",
        round_down(F.unix_micros("ts"), width).alias("_from"),
        F.unix_micros("ts").alias("_at"),
        F.lit(True).alias("_is_row"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )

    slice_window = Window.partitionBy("_from", "machine_id")
    prefix_frame = cumulative_frame(slice_window.orderBy("_at", "_is_row"))
    suffix_frame = cumulative_frame(
        slice_window.orderBy(F.desc("_at"), F.desc("_is_row"))
    )
    partial_aggs = {
        name: F.when(
            F.col("_span").isNull(), agg_func(name).over(prefix_frame)
        ).otherwise(agg_func(name).over(suffix_frame))
        for name, (agg_func, _) in measures.items()
    }
    return (
        union_all([segments, values])
        .withColumns(partial_aggs)
        .filter(F.col("_is_row").isNull())
        .groupBy("_key")
        .agg(
            F.first("_span", ignorenulls=True).alias("_span"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .select("_span.*", *measures)
    )
