"""Skew-resistant window functions over a machine's full history.

A plain ``Window.partitionBy("machine_id")`` sorts a machine's entire history in a single task.
This module splits each series into time slices and evaluates windows per slice. Only a fixed number
of rows per slice enter a per-machine window to carry values across slice boundaries, so that step
scales with the time range, not the reporting rate. Results are exact for any slice width.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.clock import DAY, SECOND, bucket_index
from millwright.functions.columns import all_of
from millwright.functions.numbers import null_to_zero
from millwright.session import get_positive_int_setting

SLICE = "_slice"
CARRY = "_carry"
SLICE_SETTING = "spark.millwright.sliceSeconds"

_CANDIDATE_SLICE_SECONDS = (600, 300, 60, 30, 10, 5, 1)
_WEEK_SECONDS = 7 * DAY // SECOND


def slice_width(df: DataFrame) -> int:
    """Return the session's slice width in microseconds.

    Unless configured, the width shrinks as the shuffle partition count grows: a machine that produces
    a third of a week's rows gets at least a third as many slices as there are partitions.
    """
    spark = df.sparkSession
    max_seconds = 3 * _WEEK_SECONDS / spark._jconf.numShufflePartitions()
    default = next(
        (seconds for seconds in _CANDIDATE_SLICE_SECONDS if seconds <= max_seconds), 1
    )
    return get_positive_int_setting(spark, SLICE_SETTING, default) * SECOND


def with_slice(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the ``SLICE`` index column unless it already exists.

    Ordered operators preserve an existing slice column, so chaining them over sliced input
    reuses the same shuffles.
    """
    if SLICE in df.columns:
        return df
    return df.withColumn(SLICE, bucket_index(ts_col, slice_width(df)))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows in the window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Series:
    """Defines one series per value of ``keys``, totally ordered by ``order``.

    The first ordering column is the timestamp to slice by. For a series that is not ordered by time,
    supply a ``SLICE`` column that is non-decreasing in the sort order.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def inside(self) -> WindowSpec:
        """The ordered window over one slice of a series."""
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)

    def without_replays(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and ordering columns and add ``SLICE``, shuffling only by slice.

        The duplicate that sorts first is kept. Sorting on every column prevents column pruning, so all
        downstream branches reuse the same shuffle. Rows with a null key or timestamp are dropped. Pass the
        output of ``crowds.balance_slices``, which removes any duplicates that would overload a task.
        """
        # Joins would push this filter into only some branches, which would prevent shuffle reuse.
        sliced = with_slice(df, self.order[0]).filter(
            all_of(map(F.isnotnull, (SLICE, *self.keys)))
        )
        other_cols = [
            name
            for name in sliced.columns
            if name not in (SLICE, *self.keys, *self.order)
        ]
        sort_key = F.struct(*self.order)
        is_duplicate = (
            F.lag(sort_key)
            .over(self.inside.orderBy(*self.order, *other_cols))
            .eqNullSafe(sort_key)
        )
        return (
            sliced.withColumn("_is_replay", is_duplicate)
            .filter(~F.col("_is_replay"))
            .drop("_is_replay")
        )

    def with_predecessors(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int,
        input_cols: Sequence[str],
    ) -> DataFrame:
        """Add window columns that read ``input_cols`` from at most ``before`` preceding rows.

        Unlike ``with_neighbours``, this keeps rows partitioned by slice and carries forward only the inputs
        of each slice's last rows. ``df`` is used twice, so pass the output of ``without_replays``.
        """
        sliced = with_slice(df, self.order[0])
        slice_keys = [SLICE, *self.keys]
        carry_cols = [*self.order, *input_cols]
        tails = (
            sliced.withColumn(
                "_is_inner", F.lead(F.lit(True), before, False).over(self.inside)
            )
            .filter(~F.col("_is_inner"))
            .groupBy(*slice_keys)
            .agg(F.sort_array(F.collect_list(F.struct(*carry_cols))).alias("_tail"))
        )
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(-before, -1)
        )
        latest_first = F.reverse(
            F.flatten(F.collect_list("_tail").over(preceding_slices))
        )
        carry_df = tails.select(
            *slice_keys, F.slice(latest_first, 1, before).alias(CARRY)
        )

        current_row = F.array(F.struct(*carry_cols))
        row_with_carry = F.when(
            F.col("_is_first"), F.concat(current_row, CARRY)
        ).otherwise(current_row)
        other_cols = [name for name in sliced.columns if name not in carry_cols]
        window_cols = dict(build_columns(self.inside))
        return (
            sliced.withColumn("_is_first", F.row_number().over(self.inside) == 1)
            .join(carry_df.hint("merge"), slice_keys, "left")
            .select(*other_cols, row_with_carry.alias("_rows"))
            .select(
                *other_cols, F.posexplode_outer("_rows").alias("_steps_back", "_row")
            )
            .select(*other_cols, "_steps_back", "_row.*")
            .withColumns(window_cols)
            .filter(F.col("_steps_back") == 0)
            .select(*df.columns, *window_cols)
        )

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        Rows whose frame crosses a slice boundary are evaluated in a window partition holding the boundary
        rows of all slices; the rest are evaluated within their slice. Rows needed in both partitions are
        duplicated, and the extra copy is dropped afterwards.
        """
        sliced = with_slice(df, self.order[0]).withColumns(
            {
                "_passed": F.row_number().over(self.inside) - 1,
                "_size": F.count("*").over(unbounded_frame(self.inside)),
            }
        )
        rows_before = F.col("_passed")
        rows_after = F.col("_size") - F.col("_passed") - 1
        overlap = before + after
        is_small_slice = F.col("_size") <= 2 * overlap
        boundary_flags = (
            F.when(is_small_slice, F.array(F.lit(True)))
            .when(
                (rows_before < overlap) | (rows_after < overlap),
                F.array(F.lit(True), F.lit(False)),
            )
            .otherwise(F.array(F.lit(False)))
        )
        flagged = sliced.withColumn(
            "_at_edge", is_small_slice | (rows_before < before) | (rows_after < after)
        )
        flagged = flagged.withColumn("_among_edges", F.explode(boundary_flags))
        window_cols = dict(build_columns(self._lanes))
        return (
            _with_window_partition(flagged, F.col("_among_edges"))
            .withColumns(window_cols)
            .filter(F.col("_among_edges") == F.col("_at_edge"))
            .select(*df.columns, *window_cols)
        )

    def with_carry(
        self,
        df: DataFrame,
        slice_aggs: Mapping[str, Column],
        build_carry: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add ``SLICE`` and ``CARRY``, the state that a row's slice needs from other slices.

        ``slice_aggs`` maps column names to per-slice aggregates. ``build_carry`` receives a window over the
        first row of each slice, with those aggregates as columns. Its value is copied to the whole slice.
        """
        agg_cols = {
            name: agg.over(unbounded_frame(self.inside))
            for name, agg in slice_aggs.items()
        }
        summarised = with_slice(df, self.order[0]).withColumns(
            {**agg_cols, "_is_first": F.row_number().over(self.inside) == 1}
        )
        return (
            _with_window_partition(summarised, F.col("_is_first"))
            .withColumn(CARRY, build_carry(self._lanes))
            .withColumn(CARRY, F.first(CARRY).over(unbounded_frame(self.inside)))
            .drop("_is_first", "_lane", *agg_cols)
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` up to and including each row."""
        carried = self.with_carry(
            df,
            {"_sum": F.sum(value)},
            lambda window: F.sum("_sum").over(preceding_frame(window)),
        )
        running_sum = null_to_zero(CARRY) + null_to_zero(
            F.sum(value).over(cumulative_frame(self.inside))
        )
        return carried.select(*df.columns, running_sum.alias(output_col))

    def with_previous_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum of ``value`` over all preceding rows."""
        carried = self.with_carry(
            df,
            {"_max": F.max(value)},
            lambda window: F.max("_max").over(preceding_frame(window)),
        )
        previous_max = F.greatest(
            CARRY, F.max(value).over(preceding_frame(self.inside))
        )
        return carried.select(*df.columns, previous_max.alias(output_col))

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Number the rows of each series from 1. Keys must not be null.

        Slice row counts are aggregated separately and joined back, so wide rows are shuffled only once.
        """
        sliced = with_slice(df, self.order[0])
        preceding_slices = preceding_frame(
            Window.partitionBy(*self.keys).orderBy(SLICE)
        )
        offsets = (
            sliced.groupBy(SLICE, *self.keys)
            .count()
            .select(
                SLICE,
                *self.keys,
                null_to_zero(F.sum("count").over(preceding_slices)).alias("_offset")
            )
        )
        row_number = F.col("_offset") + F.row_number().over(self.inside)
        return sliced.join(offsets, [SLICE, *self.keys]).select(
            *df.columns, row_number.alias(output_col)
        )

    @property
    def _lanes(self) -> WindowSpec:
        return Window.partitionBy("_lane", *self.keys).orderBy(*self.order)


def machine_series(*order_cols: str) -> Series:
    """Return a ``Series`` keyed by machine and ordered by ``order_cols``."""
    return Series(("machine_id",), order_cols)


def _with_window_partition(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Assign the boundary rows of all slices to one window partition and partition the rest by slice."""
    return df.withColumn("_lane", F.when(~is_boundary, F.col(SLICE)))
