"""Streaming jobs for windowed sensor aggregates, alerts and fault episodes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND, add_micros
from millwright.functions.columns import is_true
from millwright.operators.anomalies import (
    FAULT_KEY,
    aggregate_flags_into_bursts,
    merge_bursts,
    flag_limit_violations,
)
from millwright.operators.cleaning import filter_valid_rows
from millwright.operators.frames import union_all
from millwright.operators.rollups import (
    ROLLUP_SCHEMA,
    SLIDING_MINUTES,
    is_recomputed,
    recomputed_windows,
    sliding_means,
)
from millwright.operators.sensors import ALERT_KEY, distinct_alerts
from millwright.rules import EPISODE_GAP_SECONDS, SENSORS, WARNING_SHARES
from millwright.schemas import READINGS
from millwright.session import materialize
from millwright.sources.tables import (
    Table,
    collect_distinct_hours,
    collect_affected_minutes,
)
from millwright.streaming.runner import (
    DRAIN,
    StreamOptions,
    run_batches,
    run_with_late_batching,
)
from millwright.streaming.windows import WindowTable

_READING_KEY_SCHEMA = "metric_id string, machine_id string, ts timestamp"
ALERT_SCHEMA = f"{_READING_KEY_SCHEMA}, sensor string, alert_level string, sensor_value double, max_value double"
FLAG_SCHEMA = f"{_READING_KEY_SCHEMA}, anomaly_type string, sensor_value double"
EPISODE_SCHEMA = (
    "machine_id string, anomaly_type string, start_ts timestamp, end_ts timestamp, "
    "readings bigint, peak_value double"
)


def track_sensor_rollup(
    raw_readings: DataFrame, folder: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Maintain sensor statistics per machine in windows of 1, 5 and 60 minutes.

    Each batch loads readings only for the affected minutes, and merges in stored aggregates for the rest.
    """
    incoming, readings = _prepare_readings_and_table(raw_readings, folder)
    is_long = F.col("window_minutes") > 1
    windows = WindowTable(
        raw_readings.sparkSession, f"{folder}/windows", ROLLUP_SCHEMA, options, is_long
    )

    def process_batch(batch: DataFrame) -> None:
        readings.append_new(batch, READINGS.key)
        affected_minutes = collect_affected_minutes(batch)
        recompute = partial(
            recomputed_windows,
            readings=readings.during(affected_minutes),
            touched=affected_minutes,
        )
        windows.refresh(affected_minutes, is_recomputed(affected_minutes), recompute)

    run_with_late_batching(incoming, folder, options, process_batch, [readings])
    return windows.read()


def track_sliding_means(
    raw_readings: DataFrame, folder: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Maintain moving averages per machine over five-minute windows that slide every minute."""
    incoming, readings = _prepare_readings_and_table(raw_readings, folder)
    schema = sliding_means(readings.read(())).schema.toDDL()
    windows = WindowTable(
        raw_readings.sparkSession, f"{folder}/windows", schema, options
    )

    def process_batch(batch: DataFrame) -> None:
        readings.append_new(batch, READINGS.key)
        window_starts = collect_affected_minutes(batch).widened(
            before=SLIDING_MINUTES - 1
        )
        is_stale = window_starts.hold("window_start")
        means = sliding_means(
            readings.during(window_starts.widened(after=SLIDING_MINUTES - 1))
        )
        windows.refresh(window_starts, is_stale, lambda _: means.filter(is_stale))

    run_with_late_batching(incoming, folder, options, process_batch, [readings])
    return windows.read()


def raise_sensor_alerts(
    raw_readings: DataFrame,
    machines: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
    warning_ratios: Mapping[str, float] = WARNING_SHARES,
) -> DataFrame:
    """Append deduplicated alerts as readings arrive. Only the alerts are persisted, not the readings."""
    alerts = Table(
        raw_readings.sparkSession, f"{folder}/alerts", ALERT_SCHEMA, "event_date", "ts"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        alerts.append_new(
            materialize(distinct_alerts(batch, machines, warning_ratios)), ALERT_KEY
        )

    run_batches(
        filter_valid_rows(raw_readings, READINGS),
        folder,
        options,
        process_batch,
        [alerts],
    )
    return alerts.read()


def track_anomaly_episodes(
    raw_readings: DataFrame,
    machines: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Sessionize over-limit readings into episodes, including those still in progress.

    A session window would not emit an episode until the watermark passes. Instead, flagged readings are
    persisted and aggregated into bursts, and each batch rebuilds the episodes that its flags can affect.
    """
    spark = raw_readings.sparkSession
    flags = Table(spark, f"{folder}/flags", FLAG_SCHEMA, "event_date", "ts")
    bursts = Table(spark, f"{folder}/bursts", EPISODE_SCHEMA, "start_date", "start_ts")
    episodes = Table(spark, f"{folder}/episodes", EPISODE_SCHEMA, "end_date", "end_ts")
    gap_us = gap_seconds * SECOND

    def get_earliest_starts(df: DataFrame) -> DataFrame:
        return df.groupBy(*FAULT_KEY).agg(F.min("start_ts").alias("_since"))

    def process_batch(batch: DataFrame) -> None:
        batch_flags = materialize(
            flag_limit_violations(batch.dropDuplicates(READINGS.key), machines)
        )
        hours = collect_distinct_hours(batch_flags)
        if not hours:
            return
        flags.append_new(batch_flags, [*READINGS.key, "anomaly_type"])
        bursts.overwrite_folders(
            aggregate_flags_into_bursts(flags.read(hours), gap_seconds)
        )
        flag_starts = batch_flags.select(*FAULT_KEY, F.col("ts").alias("start_ts"))

        def rebuild_episodes(existing: DataFrame) -> DataFrame:
            is_affected = add_micros("end_ts", gap_us) >= F.col("_since")
            joined = existing.join(get_earliest_starts(flag_starts), FAULT_KEY, "left")
            restart_points = materialize(
                get_earliest_starts(
                    union_all([joined.filter(is_affected), flag_starts])
                )
            )
            recent_bursts = bursts.read(
                bursts.hours_from(restart_points, "_since")
            ).join(restart_points, FAULT_KEY)
            merged = merge_bursts(
                recent_bursts.filter(F.col("start_ts") >= F.col("_since")), gap_seconds
            )
            return union_all([joined.filter(~is_true(is_affected)), merged])

        episodes.update(
            rebuild_episodes,
            episodes.hours_from(flag_starts, add_micros("start_ts", -gap_us)),
        )

    incoming = filter_valid_rows(raw_readings, READINGS).select(
        *READINGS.key, "temperature", "vibration"
    )
    run_with_late_batching(incoming, folder, options, process_batch, [flags])
    return episodes.read()


def _prepare_readings_and_table(
    raw_readings: DataFrame, folder: str
) -> tuple[DataFrame, Table]:
    """Return the stream of valid readings and the table that stores them after deduplication."""
    incoming = filter_valid_rows(raw_readings, READINGS).select(*READINGS.key, *SENSORS)
    return incoming, Table(
        raw_readings.sparkSession,
        f"{folder}/readings",
        incoming.schema,
        "event_date",
        "ts",
    )
