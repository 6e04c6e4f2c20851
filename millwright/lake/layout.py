"""Paths, schemas and partitioning of the lake's tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from millwright.lake.history import SignalHistory
from millwright.operators.oee import MEASURES_SCHEMA
from millwright.operators.production import production_signals
from millwright.operators.rollups import ROLLUP_SCHEMA
from millwright.schemas import EVENTS, INPUT_TABLES, INSPECTIONS, STRING, Feed
from millwright.sources import folders
from millwright.sources.tables import Table
from millwright.sources.topics import ORIGIN_FIELDS

_RECORDS = INPUT_TABLES["topic_records"]
_CAUSE = StructField("cause", STRING)

# Lineage columns for Silver rows: the ingestion route and, for broker rows, the source record.
_ROUTE = StructField("route", STRING)
ORIGIN = StructField("origin", StructType([_RECORDS[name] for name in ORIGIN_FIELDS]))


@dataclass(frozen=True)
class Lake:
    """The tables under one root directory. Large tables are partitioned by UTC hour, others by date."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Check whether the root directory contains a Silver layer."""
        return folders.exists(self.spark, f"{self.root}/silver")

    @property
    def bronze(self) -> Table:
        """Raw broker records, deduplicated but otherwise unmodified."""
        return self._dated("bronze/records", _RECORDS, "ingest_date", "broker_ts")

    @property
    def machines_path(self) -> str:
        """Path to the machine dimension table."""
        return f"{self.root}/silver/machines"

    def silver(self, feed: Feed) -> Table:
        """Return the table of a feed's validated, deduplicated events."""
        schema = StructType([*feed.clean_schema, _ROUTE, ORIGIN])
        return self._dated(f"silver/{feed.table}", schema, "event_date", "ts")

    def unmerged_hours(self, feed: Feed) -> Table:
        """Return the table of hours, by start time, for which loads have left derived tables stale."""
        return Table(
            self.spark, f"{self.root}/silver/unmerged/{feed.table}", "ts timestamp"
        )

    @property
    def sensor_rollup(self) -> Table:
        """Sensor statistics per machine in windows of 1, 5 and 60 minutes."""
        return self._dated(
            "silver/sensor_rollup", ROLLUP_SCHEMA, "window_date", "window_start"
        )

    @property
    def state_intervals(self) -> Table:
        """State intervals, split at midnight so each date partition can be overwritten independently."""
        schema = (
            "machine_id string, status string, is_repair boolean, start_ts timestamp, "
            "end_ts timestamp, duration_s double"
        )
        return self._dated(
            "silver/state_intervals", schema, "state_date", "start_ts", hourly=False
        )

    @property
    def fault_episodes(self) -> Table:
        """Fault episodes parsed from the console logs."""
        schema = (
            "log_id bigint, machine_id string, anomaly_type string, start_ts timestamp, "
            "end_ts timestamp, stated_s int, is_closed boolean"
        )
        return self._dated(
            "silver/fault_episodes", schema, "start_date", "start_ts", hourly=False
        )

    @property
    def history(self) -> SignalHistory:
        """Silver events and inspections, with the closing state of each hour."""
        events = self.silver(EVENTS)
        inspections = self.silver(INSPECTIONS)
        return SignalHistory(
            self.spark,
            f"{self.root}/silver/closings",
            lambda hours: production_signals(
                events.read(hours), inspections.read(hours)
            ),
        )

    @property
    def gold(self) -> Table:
        """Overall equipment effectiveness (OEE) per machine and shift."""
        schema = (
            f"machine_id string, shift_date date, shift_no int, {MEASURES_SCHEMA}, "
            "target_efficiency double"
        )
        return Table(self.spark, f"{self.root}/gold/oee_by_shift", schema, "shift_date")

    @property
    def rejected_records(self) -> Table:
        """Quarantined broker records that produced no valid event, with the rejection reason."""
        schema = StructType([*_RECORDS, _CAUSE])
        return self._dated(
            "quarantine/records", schema, "ingest_date", "broker_ts", hourly=False
        )

    @property
    def rejected_by_route(self) -> Table:
        """Records and rows rejected during consolidation, as text with their route and rejection reason."""
        schema = "route string, cause string, content string"
        return Table(self.spark, f"{self.root}/quarantine/all_routes", schema)

    def rejected_rows(self, feed: Feed) -> Table:
        """Return the table of a feed's raw rows that failed validation, with the rejection reason."""
        schema = StructType([*feed.schema, _CAUSE])
        return Table(self.spark, f"{self.root}/quarantine/{feed.table}", schema)

    def _dated(
        self,
        name: str,
        schema: StructType | str,
        date_column: str,
        ts_column: str,
        hourly: bool = True,
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, date_column, ts_column, hourly
        )
