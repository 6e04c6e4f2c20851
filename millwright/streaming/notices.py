"""Alerting service that consumes sensor readings and publishes alert notices, both as broker records.

A notice reports that a machine's alert was raised, changed level or cleared. A late reading can add,
correct or withdraw a notice. Changes follow the outbox pattern: each is written to the notices table with
a revision number before it is published, so nothing is lost if the job stops between the two steps.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.clock import (
    ALL_HOURS,
    HOUR,
    Hours,
    format_timestamp,
    last_hour_start,
)
from millwright.functions.columns import is_true
from millwright.lake.layout import Lake
from millwright.lake.merges import (
    delivered_events,
    merge_into_silver,
    get_rejected_records,
)
from millwright.operators.frames import join_lookup, union_all
from millwright.operators.sensors import (
    ALERT_KEY,
    SENSOR_SERIES,
    level_changes,
    sensor_levels,
)
from millwright.rules import WARNING_SHARES
from millwright.schemas import READINGS, RECORD_KEY
from millwright.session import materialize, run_concurrently
from millwright.sources import folders
from millwright.sources.tables import Table, save
from millwright.sources.topics import decode_records, extract_ts_and_machine_id
from millwright.streaming.runner import DRAIN, LateDataBatcher, StreamOptions

ALERTS_TOPIC = "machine-alerts"

# Called with a revision's records and the revision number.
Sink = Callable[[DataFrame, int], object]

_MAX_WAIT_SECONDS = 30
_CONTENT_COLUMNS = ["previous_level", "alert_level", "sensor_value"]
_NOTICE_SCHEMA = (
    "metric_id string, machine_id string, ts timestamp, sensor string, previous_level string, "
    "alert_level string, sensor_value double, until_ts timestamp, change string, revision bigint"
)


def publish_alert_notices(
    records: DataFrame,
    machines: DataFrame,
    folder: str,
    options: StreamOptions = DRAIN,
    sink: Sink | None = None,
    warning_ratios: Mapping[str, float] = WARNING_SHARES,
) -> DataFrame:
    """Publish alert notice changes from a stream of broker records, and return the active notices.

    The ``sink`` receives records with ``topic``, ``record_key``, ``payload`` and ``change`` (added, corrected
    or withdrawn). All records for a notice share a key, and a withdrawal is a tombstone (null payload), so a
    compacted topic retains only the active notices. Revisions are delivered in order. A revision is
    redelivered, with the same records, only if the job stopped while publishing it. The default sink writes
    each revision to ``records/revision=<n>`` under ``folder``.

    Late readings are buffered for at most 30 seconds, even if ``options`` allows longer.
    """
    spark = records.sparkSession
    lake = Lake(records.sparkSession, folder)
    readings = lake.silver(READINGS)
    # Partition by the hour a notice is superseded, so a scan from any hour onward finds all notices in effect.
    valid_until = F.coalesce("until_ts", last_hour_start())
    notices = Table(
        spark, f"{folder}/notices", _NOTICE_SCHEMA, "until_date", valid_until
    )
    outbox = _Outbox(
        spark, notices, f"{folder}/published", sink or partial(_write_revision, folder)
    )

    def process_batch(batch: DataFrame) -> None:
        decoded = materialize(decode_records(batch.dropDuplicates(RECORD_KEY)))
        incoming = delivered_events(decoded, READINGS)
        min_ts_by_machine, *_ = run_concurrently(
            lambda: materialize(
                incoming.groupBy("machine_id").agg(F.min("ts").alias("_first"))
            ),
            lambda: lake.rejected_records.append_new(
                get_rejected_records(decoded), RECORD_KEY
            ),
            lambda: merge_into_silver(readings, incoming, READINGS),
        )
        if (
            min_ts_us := min_ts_by_machine.agg(F.min(F.unix_micros("_first"))).first()[
                0
            ]
        ) is None:
            return
        hours = range(min_ts_us // HOUR, ALL_HOURS.stop)
        candidates = readings.read(hours).filter(
            F.col("ts") >= F.timestamp_micros(F.lit(min_ts_us))
        )
        recent_readings = join_lookup(candidates, min_ts_by_machine, count=True).filter(
            F.col("ts") >= F.col("_first")
        )
        levels = sensor_levels(recent_readings, machines, warning_ratios)
        notices.update(
            lambda existing: _rebuild_notices(
                existing, min_ts_by_machine, levels, outbox.next_revision
            ),
            hours,
        )
        outbox.publish(hours)

    outbox.publish(ALL_HOURS)
    sensor_records = records.filter(F.col("topic") == READINGS.topic)
    capped_options = replace(
        options, catch_up_seconds=min(options.catch_up_seconds, _MAX_WAIT_SECONDS)
    )
    batcher = LateDataBatcher(
        sensor_records,
        f"{folder}/waiting",
        capped_options,
        process_batch,
        *extract_ts_and_machine_id(),
    )
    batcher.run(f"{folder}/checkpoint", [readings, lake.rejected_records])
    return (
        notices.read()
        .filter(_is_active())
        .select(
            *ALERT_KEY, *_CONTENT_COLUMNS, _as_json(*_CONTENT_COLUMNS).alias("payload")
        )
    )


class _Outbox:
    """Publishes stored notice revisions to a sink, recording the last one in a marker file at ``note``."""

    def __init__(self, spark: SparkSession, notices: Table, note: str, sink: Sink):
        self._spark = spark
        self._notices = notices
        self._note = note
        self._sink = sink
        if last_published := folders.exists(spark, note) and folders.read_text(
            spark, note
        ):
            self.next_revision = int(last_published) + 1
        else:
            self.next_revision = notices.read().agg(F.max("revision")).first()[0] or 1

    def publish(self, hours: Hours) -> None:
        """Publish the next revision if it exists in the given hourly partitions."""
        self._notices.apply_pending_update()
        unpublished = self._notices.read(hours).filter(
            F.col("revision") == self.next_revision
        )
        if unpublished.isEmpty():
            return
        records = unpublished.select(
            F.lit(ALERTS_TOPIC).alias("topic"),
            _as_json().alias("record_key"),
            F.when(_is_active(), _as_json(*_CONTENT_COLUMNS)).alias("payload"),
            "change",
        )
        self._sink(records, self.next_revision)
        folders.write_text(self._spark, self._note, str(self.next_revision))
        self.next_revision += 1


def _write_revision(folder: str, records: DataFrame, revision: int) -> None:
    save(records, f"{folder}/records/revision={revision}")


def _is_active() -> Column:
    return F.col("change") != "withdrawn"


def _as_json(*content_columns: str) -> Column:
    return F.to_json(
        F.struct(*ALERT_KEY, *content_columns).withField("ts", format_timestamp("ts"))
    )


def _rebuild_notices(
    existing: DataFrame, min_ts_by_machine: DataFrame, levels: DataFrame, revision: int
) -> DataFrame:
    """Return the existing notices, rebuilt from each machine's ``_first`` timestamp onward using ``levels``.

    The notice in effect just before ``_first`` provides the initial state, so earlier readings are not needed.
    """
    joined = join_lookup(existing, min_ts_by_machine, "left", count=True)
    is_affected = is_true(F.coalesce("until_ts", "_first") >= F.col("_first"))
    initial_state = joined.filter(is_affected & (F.col("ts") < F.col("_first"))).select(
        *ALERT_KEY, *_CONTENT_COLUMNS
    )
    rebuilt = SENSOR_SERIES.with_neighbours(
        level_changes(union_all([levels, initial_state])),
        lambda window: {"until_ts": F.lead("ts").over(window)},
        after=1,
    )

    published = F.when(_is_active(), F.struct(*_CONTENT_COLUMNS)).alias("_published")
    previous = joined.filter(is_affected).select(
        *ALERT_KEY, "change", "revision", published
    )
    new_content = F.when(F.col("alert_level").isNotNull(), F.struct(*_CONTENT_COLUMNS))
    old_content = F.col("_published")
    change_type = (
        F.when(new_content.isNull(), "withdrawn")
        .when(old_content.isNull(), "added")
        .otherwise("corrected")
    )
    reconciled = rebuilt.join(previous, ALERT_KEY, "full").withColumns(
        {
            "change": F.when(
                new_content.eqNullSafe(old_content), F.col("change")
            ).otherwise(change_type),
            "revision": F.when(
                new_content.eqNullSafe(old_content), F.col("revision")
            ).otherwise(revision),
            "until_ts": F.when(new_content.isNull(), F.col("ts")).otherwise(
                F.col("until_ts")
            ),
        }
    )
    return union_all([joined.filter(~is_affected), reconciled])
