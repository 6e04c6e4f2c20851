"""Populate a lake from raw tables through incremental loads and full or per-date refreshes."""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import (
    ALL_HOURS,
    DAY,
    HOUR,
    DateRange,
    bucket_start,
    dates_to_hours,
    utc_date,
)
from millwright.lake.history import get_closing_signals
from millwright.lake.layout import ORIGIN, Lake
from millwright.operators.cleaning import filter_valid_rows, clean_rows, rejected_rows
from millwright.operators.frames import union_all
from millwright.operators.oee import oee_by_shift
from millwright.operators.production import SIGNAL_KEY, production_signals
from millwright.operators.registry import machine_dimension, rejected_entries
from millwright.operators.rollups import sensor_rollup
from millwright.operators.shards import repartition_by_shard
from millwright.operators.states import split_intervals, state_intervals
from millwright.schemas import EVENTS, INSPECTIONS, READINGS, Feed
from millwright.session import materialize, run_concurrently
from millwright.sources.tables import save


def load_machines(lake: Lake, registry: DataFrame) -> DataFrame:
    """Overwrite and return the machine dimension, quarantining incomplete registry entries."""
    machines, _ = run_concurrently(
        lambda: save(machine_dimension(registry), lake.machines_path),
        lambda: save(
            rejected_entries(registry), f"{lake.root}/quarantine/machine_registry"
        ),
    )
    return machines


def load_feed(lake: Lake, feed: Feed, raw_df: DataFrame) -> None:
    """Append valid rows to Silver and invalid rows to quarantine, skipping rows that already exist.

    The affected hours are recorded so that the next merge updates the tables derived from Silver.
    """
    valid_df = filter_valid_rows(raw_df, feed)
    hours = valid_df.select(bucket_start("ts", HOUR).alias("ts"))
    run_concurrently(
        lambda: lake.unmerged_hours(feed).append_new(hours, ["ts"]),
        lambda: lake.silver(feed).append_new(_with_table_lineage(valid_df), feed.key),
        lambda: lake.rejected_rows(feed).append_new(
            rejected_rows(raw_df, feed), feed.schema.names
        ),
    )


def refresh_layers(
    lake: Lake,
    raw: Mapping[Feed, DataFrame],
    machines: DataFrame,
    dates: Collection[date] | None = None,
) -> None:
    """Rebuild Silver and Gold from the raw feeds for the given dates, or for all dates by default.

    Other dates are left untouched. The result depends only on the input, so the refresh is
    idempotent and can safely be rerun after an interruption.
    """
    if dates is not None and not dates:
        return
    scope = ALL_HOURS if dates is None else dates_to_hours(dates)

    def filter_to_dates(df: DataFrame, date_column: Column) -> DataFrame:
        return df if dates is None else df.filter(date_column.isin(list(dates)))

    def rebuild_feed(feed: Feed) -> None:
        df, date_filter = raw[feed], None
        if dates is not None:
            df = df.filter(DateRange(min(dates), max(dates)).holds_text("event_time"))
            date_filter = utc_date("ts").isin(list(dates))
        lake.silver(feed).replace(
            _with_table_lineage(clean_rows(df, feed, date_filter, in_shards=True)),
            scope,
        )

    def rebuild_readings() -> None:
        rebuild_feed(READINGS)
        lake.sensor_rollup.replace(
            sensor_rollup(repartition_by_shard(lake.silver(READINGS).read(scope))),
            scope,
        )

    def rebuild_signals() -> None:
        run_concurrently(
            lambda: rebuild_feed(EVENTS), lambda: rebuild_feed(INSPECTIONS)
        )
        if dates is None:
            lake.history.close_hours()
            return
        # Closing signals are also stored in later date partitions, so defer updating them to the next merge.
        hours = lake.spark.range(1).select(
            F.explode(F.lit([hour * HOUR for hour in scope])).alias("us")
        )
        for feed in (EVENTS, INSPECTIONS):
            lake.unmerged_hours(feed).append_new(
                hours.select(F.timestamp_micros("us").alias("ts")), ["ts"]
            )

    def rebuild_production() -> None:
        signals = (
            _build_all_signals(raw)
            if dates is None
            else materialize(_build_signals_for_dates(raw, dates))
        )
        intervals = filter_to_dates(
            build_daily_intervals(signals), utc_date("start_ts")
        )
        shift_oee = filter_to_dates(
            oee_by_shift(signals, machines), F.col("shift_date")
        )
        run_concurrently(
            lambda: lake.state_intervals.replace(intervals, scope),
            lambda: lake.gold.replace(shift_oee, scope),
        )

    run_concurrently(rebuild_readings, rebuild_signals, rebuild_production)
    if dates is None:
        for feed in raw:
            lake.unmerged_hours(feed).clear()


def build_daily_intervals(signals: DataFrame) -> DataFrame:
    """Build state intervals from production signals and split them at midnight."""
    events = signals.filter(~F.col("is_inspection")).dropDuplicates(SIGNAL_KEY)
    intervals = state_intervals(events.withColumnRenamed("id", EVENTS.id), carried=())
    return split_intervals(intervals, DAY)


def _build_all_signals(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    return production_signals(
        *(filter_valid_rows(raw[feed], feed) for feed in (EVENTS, INSPECTIONS))
    )


def _build_signals_for_dates(
    raw: Mapping[Feed, DataFrame], dates: Collection[date]
) -> DataFrame:
    """Build the signals needed for shifts on the given dates, reducing other dates to closing signals.

    The next date is included because night shifts cross midnight. Earlier signals provide the initial
    status and counter, and a later event confirms that the final status persisted.
    """
    in_range = DateRange(min(dates), max(dates) + timedelta(days=1)).holds_text(
        "event_time"
    )

    def build_signals(predicate: Column) -> DataFrame:
        return _build_all_signals(
            {feed: df.filter(predicate) for feed, df in raw.items()}
        )

    closing_signals = get_closing_signals(
        build_signals(~in_range), utc_date("ts") < min(dates)
    )
    return union_all([build_signals(in_range), closing_signals])


def _with_table_lineage(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"route": F.lit("table"), ORIGIN.name: F.lit(None).cast(ORIGIN.dataType)}
    )
