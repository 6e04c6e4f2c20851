"""Input tables for one plant, and the derived DataFrames shared across jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from millwright.functions.clock import ALL_DATES, DateRange, dates_to_hours
from millwright.lake.layout import Lake
from millwright.operators.cleaning import filter_valid_rows, clean_rows
from millwright.operators.counters import cycle_deltas
from millwright.operators.labels import with_labels
from millwright.operators.production import production_signals
from millwright.operators.registry import machine_dimension
from millwright.operators.sensors import distinct_alerts
from millwright.operators.shards import repartition_by_shard
from millwright.operators.states import balanced_intervals, with_status
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, Feed
from millwright.sources.console import fault_episodes
from millwright.sources.inputs import has_input, read_input
from millwright.streaming.runner import StreamOptions


class PlantTables:
    """Lazy DataFrames backed by a directory of raw input tables or by a data lake root.

    With a lake, rows are read directly from Silver, so jobs skip parsing and deduplication.
    Accepted and cleaned rows are filtered to ``dates``, and files for other dates are pruned.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.dates = dates

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name: str, options: StreamOptions) -> DataFrame:
        """Read a raw input table as a file stream."""
        return read_input(
            self.spark, self.data_dir, name, True, options.files_per_batch
        )

    def feeds(self) -> dict[Feed, DataFrame]:
        """Read the three raw feeds."""
        return {feed: self.table(feed.table) for feed in FEEDS}

    def feed_streams(self, options: StreamOptions) -> dict[Feed, DataFrame]:
        """Read the three raw feeds as streams."""
        return {feed: self.stream(feed.table, options) for feed in FEEDS}

    def accepted(self, feed: Feed) -> DataFrame:
        """Return a feed's valid rows without deduplicating, for operations unaffected by duplicates."""
        if self._lake:
            return (
                self._lake.silver(feed)
                .read(dates_to_hours(self.dates))
                .select(*feed.clean_schema.names)
            )
        return filter_valid_rows(self._raw(feed), feed)

    def clean(
        self, feed: Feed, only: Column | None = None, in_shards: bool = False
    ) -> DataFrame:
        """Return a feed's cleaned rows, optionally filtered by ``only`` and repartitioned by shard."""
        if self._lake:
            silver_df = (
                self.accepted(feed)
                if only is None
                else self.accepted(feed).filter(only)
            )
            return repartition_by_shard(silver_df) if in_shards else silver_df
        return clean_rows(self._raw(feed), feed, only, in_shards)

    @cached_property
    def machines(self) -> DataFrame:
        """The machine dimension table."""
        if self._lake:
            return self.spark.read.parquet(self._lake.machines_path)
        return machine_dimension(self.table("machine_registry"))

    @cached_property
    def events(self) -> DataFrame:
        """Cleaned machine events."""
        return self.clean(EVENTS)

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned sensor readings."""
        return self.clean(READINGS)

    @cached_property
    def inspections(self) -> DataFrame:
        """Cleaned inspections."""
        return self.clean(INSPECTIONS)

    @cached_property
    def intervals(self) -> DataFrame:
        """State intervals for each machine."""
        return balanced_intervals(self.accepted(EVENTS))

    @cached_property
    def deltas(self) -> DataFrame:
        """Parts produced between consecutive cycle counter values."""
        return cycle_deltas(self.accepted(EVENTS), self.accepted(INSPECTIONS))

    @cached_property
    def signals(self) -> DataFrame:
        """Events and inspections combined as input to the OEE calculation."""
        return production_signals(self.accepted(EVENTS), self.accepted(INSPECTIONS))

    @cached_property
    def alerts(self) -> DataFrame:
        """Sensor alerts at the default warning thresholds."""
        return distinct_alerts(self.accepted(READINGS), self.machines)

    @cached_property
    def episodes(self) -> DataFrame:
        """Fault episodes parsed from the console logs."""
        if self._lake and self._lake.fault_episodes.exists():
            return self._lake.fault_episodes.read()
        return fault_episodes(self.table("console_logs"))

    @cached_property
    def readings_with_status(self) -> DataFrame:
        """Cleaned readings with the machine status as of each reading."""
        return with_status(self.accepted(READINGS), self.events, READINGS.id)

    @cached_property
    def labelled_readings(self) -> DataFrame:
        """Cleaned readings with a fault label and the machine status as of each reading."""
        return with_labels(
            self.accepted(READINGS), self.episodes, self.events, row_id=READINGS.id
        )

    def _raw(self, feed: Feed) -> DataFrame:
        raw_df = self.table(feed.table)
        return (
            raw_df
            if self.dates == ALL_DATES
            else raw_df.filter(self.dates.holds_text("event_time"))
        )

    @cached_property
    def _lake(self) -> Lake | None:
        lake = Lake(self.spark, self.data_dir)
        raw_feeds_exist = (
            has_input(self.spark, self.data_dir, feed.table) for feed in FEEDS
        )
        return lake if lake.exists() and not any(raw_feeds_exist) else None
