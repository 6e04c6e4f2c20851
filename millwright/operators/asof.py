"""As-of join: match each row to its machine's latest record at or before the row's timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import bucket_index
from millwright.functions.columns import all_of, any_of
from millwright.operators.crowds import balance_slices
from millwright.operators.frames import union_all
from millwright.operators.series import (
    SLICE,
    machine_series,
    slice_width,
    with_slice,
    cumulative_frame,
)


def asof_join(
    df: DataFrame,
    first_slice: Column | None = None,
    row_id: str | None = None,
    **lookups: DataFrame
) -> DataFrame:
    """Join each row to its machine's latest row at or before ``ts`` in each lookup.

    All DataFrames need ``machine_id`` and ``ts``. Each match is a struct column named after the lookup,
    containing its ``ts`` followed by its other columns, or null if there is no match. Timestamp ties
    resolve to the greatest struct, so put the tie-breaking column first.

    To avoid a range join, both sides are unioned and sorted per machine and time slice, and each slice
    is seeded with the latest lookup rows from earlier slices. ``df`` is shuffled once for any number
    of lookups. If ``df`` comes from ``crowds.balance_slices``, also pass the ``first_slice`` it returned.

    If ``row_id`` is given, rows are deduplicated on that column, ``machine_id`` and ``ts``. This reuses
    the same sort, avoiding an extra shuffle and a hash table of all keys in each scan task.
    """
    balanced_df = df
    if row_id and first_slice is None:
        balanced_df, first_slice = balance_slices(df, machine_series("ts", row_id))
    probes = with_slice(balanced_df).withColumn("_is_probe", F.lit(True))
    lookup_rows = union_all(
        _pack_lookup(lookup, name) for name, lookup in lookups.items()
    )
    time_slice = bucket_index("ts", slice_width(df))
    lookup_rows = lookup_rows.withColumn(
        SLICE, time_slice if first_slice is None else first_slice
    )
    seeds = _slice_seeds(probes, lookup_rows, list(lookups))
    sort_cols = ["ts", "_is_probe", row_id] if row_id else ["ts", "_is_probe"]
    slice_window = machine_series(*sort_cols).inside
    matches = {
        name: F.max(name).over(cumulative_frame(slice_window)) for name in lookups
    }
    is_duplicate = all_of(
        F.lag(name).over(slice_window).eqNullSafe(F.col(name)) for name in sort_cols
    )
    return (
        union_all([probes, lookup_rows, seeds])
        .withColumns(
            {**matches, "_is_replay": is_duplicate if row_id else F.lit(False)}
        )
        .filter("_is_probe AND NOT _is_replay")
        .select(*df.columns, *lookups)
    )


def _pack_lookup(lookup: DataFrame, name: str) -> DataFrame:
    payload = [
        column for column in lookup.columns if column not in ("machine_id", "ts", SLICE)
    ]
    return lookup.select("machine_id", "ts", F.struct("ts", *payload).alias(name))


def _slice_seeds(
    probes: DataFrame, lookup_rows: DataFrame, names: list[str]
) -> DataFrame:
    """Return the latest lookup rows before each slice that has a probe. Seeds have no ``ts``, so they sort first."""
    probe_slices = probes.select("machine_id", SLICE, "_is_probe").distinct()
    latest_per_slice = lookup_rows.groupBy("machine_id", SLICE).agg(
        *(F.max(n).alias(n) for n in names)
    )
    machine_window = Window.partitionBy("machine_id").orderBy(
        SLICE, F.asc_nulls_last("_is_probe")
    )
    return (
        union_all([probe_slices, latest_per_slice])
        .withColumns(
            {name: F.max(name).over(cumulative_frame(machine_window)) for name in names}
        )
        .filter(F.col("_is_probe") & any_of(F.col(name).isNotNull() for name in names))
        .drop("_is_probe")
    )
