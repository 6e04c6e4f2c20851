"""Streaming jobs for yield alerts and the sensor context of rejected parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import MINUTE, Hours, bucket_start, add_micros
from millwright.operators.cleaning import filter_valid_rows
from millwright.operators.frames import union_all
from millwright.operators.quality import (
    CONTEXT_MINUTES,
    is_reject,
    quality_alerts,
    reject_context,
    yield_by_window,
)
from millwright.rules import WARNING_YIELD
from millwright.schemas import INSPECTIONS, READINGS
from millwright.session import materialize
from millwright.sources.tables import Table, collect_distinct_hours
from millwright.streaming.runner import DRAIN, StreamOptions, run_with_late_batching

CONTEXT_SCHEMA = (
    "inspection_id string, machine_id string, ts timestamp, defect_type string, readings bigint, "
    "peak_temperature double, peak_vibration double, lowest_pressure double"
)


def track_quality_alerts(
    raw_inspections: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
    threshold: float = WARNING_YIELD,
) -> DataFrame:
    """Maintain low-yield alerts per machine and hour, removing an alert if that hour's yield recovers."""
    spark = raw_inspections.sparkSession
    incoming = filter_valid_rows(raw_inspections, INSPECTIONS).select(
        *INSPECTIONS.key, "result"
    )
    inspections = Table(
        spark, f"{folder}/inspections", incoming.schema, "event_date", "ts"
    )

    def compute_alerts(hours: Hours) -> DataFrame:
        return quality_alerts(yield_by_window(inspections.read(hours)), threshold)

    alerts = Table(
        spark,
        f"{folder}/alerts",
        compute_alerts(()).schema,
        "window_date",
        "window_start",
    )

    def process_batch(batch: DataFrame) -> None:
        inspections.append_new(batch, INSPECTIONS.key)
        hours = collect_distinct_hours(batch)
        alerts.replace(compute_alerts(hours), hours)

    run_with_late_batching(incoming, folder, options, process_batch, [inspections])
    return alerts.read()


def track_reject_context(
    raw_inspections: DataFrame,
    raw_readings: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Enrich each reject with its machine's min/max sensor readings over the preceding five minutes.

    A stream-stream join would emit every matching pair, and delay rejects without readings until the
    watermark passes. Instead, both streams are persisted, and each batch recomputes the rejects in
    every affected five-minute bucket and the bucket that follows it.
    """
    spark = raw_readings.sparkSession
    rejects = filter_valid_rows(raw_inspections, INSPECTIONS).filter(is_reject())
    readings = filter_valid_rows(raw_readings, READINGS)
    incoming = union_all(
        [
            rejects.select(*INSPECTIONS.key, "result", "defect_type"),
            readings.select(*READINGS.key, "temperature", "vibration", "pressure"),
        ]
    )
    events = Table(spark, f"{folder}/evidence", incoming.schema, "event_date", "ts")
    contexts = Table(spark, f"{folder}/rejects", CONTEXT_SCHEMA, "event_date", "ts")
    bucket_width_us = CONTEXT_MINUTES * MINUTE
    bucket = bucket_start("ts", bucket_width_us).alias("_block")

    def process_batch(batch: DataFrame) -> None:
        events.append_new(batch, [*INSPECTIONS.key, READINGS.id])
        affected_buckets = materialize(batch.select("machine_id", bucket).distinct())

        def read_nearby_buckets(*offsets: int) -> DataFrame:
            shifted_bucket = F.explode(
                F.array(
                    *(
                        add_micros("_block", offset * bucket_width_us)
                        for offset in offsets
                    )
                )
            )
            buckets = affected_buckets.select(
                "machine_id", shifted_bucket.alias("_block")
            )
            candidates = events.read(collect_distinct_hours(buckets, "_block"))
            return candidates.select("*", bucket).join(buckets, buckets.columns, "semi")

        context_readings = read_nearby_buckets(-1, 0, 1).filter(
            F.col(READINGS.id).isNotNull()
        )
        contexts.upsert(
            reject_context(read_nearby_buckets(0, 1), context_readings), INSPECTIONS.key
        )

    run_with_late_batching(incoming, folder, options, process_batch, [events])
    return contexts.read()
