"""Streaming jobs for machine state intervals and overall equipment effectiveness (OEE).

Both depend on the order of a machine's events, which arrive out of order. Keyed state would have to
buffer each machine's events in one task until the watermark passes. These jobs persist the events
instead, and each batch recomputes only from each machine's earliest timestamp in that batch. Results
are available immediately and corrected by late events, and a busy machine is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, MINUTE, bucket_start, last_hour_start
from millwright.functions.columns import is_true
from millwright.functions.numbers import null_to_zero
from millwright.lake.history import SignalHistory
from millwright.operators.cleaning import filter_valid_rows
from millwright.operators.frames import join_lookup, union_all
from millwright.operators.maintenance import with_running_time
from millwright.operators.oee import MEASURES_SCHEMA, oee_by_window
from millwright.operators.production import (
    SIGNAL_KEY,
    SIGNAL_SCHEMA,
    production_signals,
)
from millwright.operators.states import duration_us, is_running, state_intervals
from millwright.operators.transitions import is_legal
from millwright.schemas import EVENTS, INSPECTIONS
from millwright.session import materialize
from millwright.sources.tables import Table
from millwright.streaming.runner import DRAIN, StreamOptions, run_with_late_batching

INTERVAL_SCHEMA = (
    "machine_id string, seq bigint, status string, start_ts timestamp, end_ts timestamp, "
    "is_repair boolean, next_status string, is_legal_exit boolean, running_hours double, "
    "is_open boolean, running_us bigint"
)


def track_state_intervals(
    raw_events: DataFrame, folder: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Maintain state intervals per machine; return the closed ones with transition validity and running hours."""
    spark = raw_events.sparkSession
    incoming = filter_valid_rows(raw_events, EVENTS).select(*EVENTS.key, "status")
    events = Table(spark, f"{folder}/events", incoming.schema, "event_date", "ts")
    # Store open intervals in the last possible hourly partition, so every batch reads them.
    partition_ts = F.when(F.col("is_open"), last_hour_start()).otherwise(
        F.col("end_ts")
    )
    intervals = Table(
        spark, f"{folder}/intervals", INTERVAL_SCHEMA, "end_date", partition_ts
    )

    def process_batch(batch: DataFrame) -> None:
        events.append_new(batch, EVENTS.key)
        min_ts_by_machine = materialize(
            batch.groupBy("machine_id").agg(F.min("ts").alias("_first"))
        )
        hours = events.hours_from(min_ts_by_machine, "_first")
        recent_events = join_lookup(
            events.read(hours), min_ts_by_machine, count=True
        ).filter(F.col("ts") >= F.col("_first"))
        intervals.update(
            lambda existing: _rebuild_intervals(
                existing, min_ts_by_machine, recent_events
            ),
            hours,
        )

    run_with_late_batching(incoming, folder, options, process_batch, [events])
    return intervals.read().filter(~F.col("is_open")).drop("is_open", "running_us")


def track_oee(
    raw_events: DataFrame,
    raw_inspections: DataFrame,
    machines: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
    window_minutes: int = 5,
) -> DataFrame:
    """Maintain OEE per machine in tumbling windows of ``window_minutes``."""
    spark = raw_events.sparkSession
    incoming = production_signals(
        filter_valid_rows(raw_events, EVENTS),
        filter_valid_rows(raw_inspections, INSPECTIONS),
    )
    signals_table = Table(spark, f"{folder}/signals", SIGNAL_SCHEMA, "event_date", "ts")
    history = SignalHistory(spark, f"{folder}/closings", signals_table.read)
    schema = f"machine_id string, window_start timestamp, {MEASURES_SCHEMA}"
    windows = Table(spark, f"{folder}/windows", schema, "window_date", "window_start")
    restart_columns = {
        "restart_ts": bucket_start("changed_ts", window_minutes * MINUTE)
    }

    def process_batch(batch: DataFrame) -> None:
        signals_table.append_new(batch, SIGNAL_KEY)
        signals, restart_points = history.replay(
            batch, lambda changes: changes.withColumns(restart_columns)
        )
        recomputed = oee_by_window(signals, machines, window_minutes).join(
            restart_points, "machine_id"
        )
        updates = recomputed.filter(F.col("window_start") >= F.col("restart_ts"))
        windows.upsert(
            updates.select(*windows.schema.names), ["machine_id", "window_start"]
        )

    run_with_late_batching(incoming, folder, options, process_batch, [signals_table])
    return windows.read()


def _rebuild_intervals(
    existing: DataFrame, min_ts_by_machine: DataFrame, recent_events: DataFrame
) -> DataFrame:
    """Return the existing intervals, rebuilt from each machine's ``_first`` timestamp using ``recent_events``.

    The interval in progress just before ``_first`` is the anchor. It is replayed as a single event, and
    its sequence number, repair flag and running time are carried forward to the rebuilt intervals.
    """
    min_ts = F.col("_first")
    is_stale = min_ts.isNotNull() & (F.col("is_open") | (F.col("end_ts") >= min_ts))
    joined = join_lookup(
        existing, min_ts_by_machine, "left", spread_by="seq", count=True
    )
    interval_running_us = F.when(is_running(), duration_us()).otherwise(0)
    anchors = joined.filter(is_stale & (F.col("start_ts") < min_ts)).select(
        "machine_id",
        F.col("start_ts").alias("ts"),
        "status",
        (F.col("seq") - 1).alias("_earlier"),
        F.col("is_repair").alias("_was_repair"),
        (F.col("running_us") - interval_running_us).alias("_carried_us"),
    )
    replay_events = union_all(
        [recent_events, anchors.select("machine_id", "ts", "status")]
    )
    rebuilt = with_running_time(state_intervals(replay_events, carried=()))
    running_us = F.col("running_us") + null_to_zero(
        F.when(F.col("maintenance_no") == 0, F.col("_carried_us"))
    )
    with_anchors = join_lookup(
        rebuilt, anchors.drop("ts", "status"), "left", spread_by="seq"
    )
    adjusted = with_anchors.withColumns(
        {
            "seq": F.col("seq") + null_to_zero("_earlier"),
            "is_repair": F.col("is_repair")
            | is_true((F.col("seq") == 1) & F.col("_was_repair")),
            "is_legal_exit": F.when(
                ~F.col("is_open"), is_legal("status", "next_status")
            ),
            "running_hours": running_us / HOUR,
            "running_us": running_us,
        }
    )
    return union_all([joined.filter(~is_stale), adjusted])
