"""Merge broker records, including late-arriving ones, into the lake and update the affected tables.

Every step compares against stored data or recomputes from it, so the result is independent of
arrival order and an interrupted merge can safely be rerun.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import DAY, seconds_between, add_micros, utc_date
from millwright.functions.columns import is_true
from millwright.lake.layout import ORIGIN, Lake
from millwright.lake.loads import build_daily_intervals
from millwright.operators.cleaning import filter_valid_rows, rejection_reason
from millwright.operators.frames import first_per_key, join_lookup, union_all
from millwright.operators.oee import oee_by_shift, with_change_type
from millwright.operators.production import production_signals
from millwright.operators.rollups import ROLLUP_KEY, recomputed_windows
from millwright.operators.shifts import covering_shifts, daily_shifts
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, RECORD_KEY, Feed
from millwright.session import materialize, run_concurrently
from millwright.sources.tables import (
    Table,
    collect_distinct_hours,
    collect_affected_minutes,
)
from millwright.sources.topics import (
    decode_records,
    extract_feed_rows,
    record_origin,
    decode_failure_reason,
)


def merge_records(lake: Lake, records: DataFrame, machines: DataFrame) -> None:
    """Merge broker records into the Bronze, Silver and Gold layers."""
    run_concurrently(
        lambda: lake.bronze.append_new(records, RECORD_KEY),
        lambda: merge_events(lake, records, machines),
    )


def merge_events(lake: Lake, records: DataFrame, machines: DataFrame) -> None:
    """Merge the records' events into Silver and update the downstream tables.

    Downstream tables also pick up any data that other jobs have loaded into Silver since the last merge.
    """
    if lake.gold.exists() and not any(
        lake.silver(feed).exists() for feed in (EVENTS, INSPECTIONS)
    ):
        raise ValueError(
            f"Gold in {lake.root} has no Silver events to be recomputed from; refresh it first."
        )
    decoded = materialize(decode_records(records.dropDuplicates(RECORD_KEY)))
    unmerged_logs = {feed: lake.unmerged_hours(feed) for feed in FEEDS}
    loaded_hours = {
        feed: collect_distinct_hours(log.read()) if log.exists() else set()
        for feed, log in unmerged_logs.items()
    }

    def merge_feed(feed: Feed) -> DataFrame:
        """Merge a feed's events into Silver and return all its rows that may be missing downstream."""
        incoming = delivered_events(decoded, feed)
        merge_into_silver(lake.silver(feed), incoming, feed)
        return incoming.unionByName(lake.silver(feed).read(loaded_hours[feed]))

    def merge_production() -> None:
        incoming = production_signals(
            *run_concurrently(
                lambda: merge_feed(EVENTS), lambda: merge_feed(INSPECTIONS)
            )
        )
        signals, restarts = lake.history.replay(
            incoming,
            lambda changes: _with_recompute_start(changes, machines),
            loaded_hours[EVENTS] | loaded_hours[INSPECTIONS],
        )
        signals = materialize(signals)
        run_concurrently(
            lambda: _update_gold(lake, signals, restarts, machines),
            lambda: _update_intervals(
                lake, signals, restarts.select("machine_id", "restart_ts")
            ),
        )

    run_concurrently(
        lambda: lake.rejected_records.append_new(
            get_rejected_records(decoded), RECORD_KEY
        ),
        lambda: _update_rollup(lake, merge_feed(READINGS)),
        merge_production,
    )
    for feed in filter(loaded_hours.get, FEEDS):
        unmerged_logs[feed].clear()


def merge_and_compare(lake: Lake, records: DataFrame, machines: DataFrame) -> DataFrame:
    """Merge records, and return Gold with each row marked inserted, updated or unchanged."""
    previous_gold = materialize(lake.gold.read())
    merge_records(lake, records, machines)
    return with_change_type(lake.gold.read(), previous_gold)


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records that fail decoding or validation, with the reason in ``cause``."""
    rejection_reasons = (
        F.when(F.col("topic") == feed.topic, rejection_reason(feed)) for feed in FEEDS
    )
    with_cause = decoded.withColumn(
        "cause", F.coalesce(decode_failure_reason(), *rejection_reasons)
    )
    return with_cause.filter(F.col("cause").isNotNull())


def delivered_events(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's valid events with their route and origin. Replayed events are not deduplicated."""
    return filter_valid_rows(
        extract_feed_rows(
            decoded, feed, F.lit("broker").alias("route"), record_origin()
        ),
        feed,
    )


def merge_into_silver(table: Table, incoming: DataFrame, feed: Feed) -> None:
    """Append new events. An hour is rewritten only if a record takes precedence over a stored duplicate."""
    events = first_per_key(incoming, feed.key, ORIGIN.name)
    table.apply_pending_update()
    if not table.exists():
        table.append(events)
        return
    stored = table.near(incoming).join(events, feed.key, "semi")
    stored_origins = stored.select(
        *feed.key, F.struct("route", ORIGIN.name).alias("_stored")
    )
    joined = materialize(events.join(stored_origins, feed.key, "left"))
    is_earlier = F.col(ORIGIN.name) < F.col("_stored")[ORIGIN.name]
    updates = joined.filter(
        is_earlier | F.col("_stored.route").isin("export", "console")
    ).drop("_stored")
    if not updates.isEmpty():
        table.upsert(updates, feed.key)
    table.append(joined.filter(F.col("_stored").isNull()))


def _update_rollup(lake: Lake, incoming: DataFrame) -> None:
    """Recompute the minutes with new readings, and re-aggregate longer windows from stored rollups."""
    rollup = lake.sensor_rollup
    affected_minutes = collect_affected_minutes(incoming)
    machine_ids = materialize(incoming.select("machine_id").distinct())
    rollup.apply_pending_update()
    stored = join_lookup(
        rollup.read(affected_minutes.hours),
        machine_ids,
        "semi",
        spread_by="window_start",
        count=True,
    )
    readings = join_lookup(
        lake.silver(READINGS).during(affected_minutes), machine_ids, "semi", count=True
    )
    rollup.upsert(recomputed_windows(stored, readings, affected_minutes), ROLLUP_KEY)


def _with_recompute_start(changes: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``restart_ts``: the start of the earliest shift covering the change, or ``changed_ts`` if none does."""
    schedules = machines.select("machine_id", daily_shifts().alias("shifts"))
    with_shifts = changes.join(schedules, "machine_id", "left")
    shift_start = F.timestamp_micros(
        F.array_min(covering_shifts("changed_ts")["opens_us"])
    )
    return with_shifts.withColumn("restart_ts", F.coalesce(shift_start, "changed_ts"))


def _update_gold(
    lake: Lake, signals: DataFrame, restarts: DataFrame, machines: DataFrame
) -> None:
    """Recompute OEE for each affected machine, skipping shifts that ended at or before ``changed_ts``."""

    def ended_before_change(shift: Column) -> Column:
        shift_end_us = F.unix_date("shift_date") * DAY + shift["end"]
        return (shift["shift_no"] == F.col("shift_no")) & (
            shift_end_us <= F.unix_micros("changed_ts")
        )

    is_recent = F.col("shift_date") >= utc_date("restart_ts")
    needs_recompute = is_true(is_recent & ~F.exists("shifts", ended_before_change))
    recomputed = (
        oee_by_shift(signals, machines)
        .join(restarts, "machine_id")
        .filter(needs_recompute)
    )

    def replace_stale_rows(stored: DataFrame) -> DataFrame:
        return (
            stored.join(restarts, "machine_id", "left")
            .filter(~needs_recompute)
            .unionByName(recomputed)
        )

    lake.gold.update(replace_stale_rows, lake.gold.hours_from(restarts, "restart_ts"))


def _update_intervals(lake: Lake, signals: DataFrame, restarts: DataFrame) -> None:
    """Recompute intervals ending at or after ``restart_ts``. An interval spanning it keeps its start time."""
    table = lake.state_intervals
    is_stale = is_true(F.col("end_ts") >= F.col("restart_ts"))
    starts_before_restart = F.col("start_ts") < F.col("restart_ts")

    def replace_stale_rows(stored: DataFrame) -> DataFrame:
        with_restarts = join_lookup(
            stored, restarts, "left", spread_by="start_ts", count=True
        )
        in_progress = with_restarts.filter(is_stale & starts_before_restart).select(
            "machine_id", "start_ts"
        )
        start_lookup = materialize(
            restarts.join(
                in_progress.toDF("machine_id", "_began"), "machine_id", "left"
            )
        )
        recomputed = join_lookup(
            build_daily_intervals(signals),
            start_lookup,
            spread_by="start_ts",
            count=True,
        ).filter(is_stale)
        start = F.coalesce(F.when(starts_before_restart, F.col("_began")), "start_ts")
        adjusted = recomputed.withColumns(
            {"start_ts": start, "duration_s": seconds_between(start, "end_ts")}
        )
        return union_all([with_restarts.filter(~is_stale), adjusted])

    table.update(
        replace_stale_rows, table.hours_from(restarts, add_micros("restart_ts", -1))
    )
