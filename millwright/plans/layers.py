"""Batch jobs that load the data lake. ``output_dir`` is the lake's root directory."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.lake import audit, consolidation, loads, merges
from millwright.lake.layout import Lake
from millwright.operators.frames import union_all
from millwright.operators.oee import oee_by_shift
from millwright.operators.production import production_signals
from millwright.operators.registry import rejected_entries
from millwright.operators.rollups import sensor_rollup
from millwright.plans.plant import PlantTables
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, Feed
from millwright.session import run_concurrently, resolve_work_dir
from millwright.sources import routes
from millwright.sources.console import fault_episodes
from millwright.sources.inputs import has_input


def load_machine_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nested registry into the flat machine dimension that other jobs join to."""
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    machines = loads.load_machines(
        lake, PlantTables(spark, data_dir).table("machine_registry")
    )
    return machines.drop("degradation", "shift_schedule")


def registry_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries rejected as incomplete, with their missing fields."""
    return rejected_entries(PlantTables(spark, data_dir).table("machine_registry"))


def silver_machine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, normalize and deduplicate raw machine events, and merge them into their Silver table."""
    return _load_silver(spark, data_dir, output_dir, EVENTS)


def silver_sensor_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate raw readings, keeping only finite values, and merge them into their Silver table."""
    return _load_silver(spark, data_dir, output_dir, READINGS)


def silver_quality_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate raw inspections, and merge those with a valid result into their Silver table."""
    return _load_silver(spark, data_dir, output_dir, INSPECTIONS)


def silver_sensor_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver table of sensor statistics in windows of 1, 5 and 60 minutes."""
    table = Lake(spark, resolve_work_dir(spark, output_dir)).sensor_rollup
    table.replace(
        sensor_rollup(PlantTables(spark, data_dir).clean(READINGS, in_shards=True))
    )
    return table.read()


def silver_fault_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver table of fault episodes, so that downstream jobs do not need the console logs."""
    table = Lake(spark, resolve_work_dir(spark, output_dir)).fault_episodes
    table.replace(fault_episodes(PlantTables(spark, data_dir).table("console_logs")))
    return table.read()


def gold_oee_by_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the Gold table of OEE per machine and shift. This is the main job.

    Time is counted up to ``as_of`` if given, and otherwise up to each machine's last event.
    """
    plant = PlantTables(spark, data_dir)
    table = Lake(spark, resolve_work_dir(spark, output_dir)).gold
    signals = production_signals(
        plant.accepted(EVENTS), plant.accepted(INSPECTIONS), as_of
    )
    table.replace(oee_by_shift(signals, plant.machines))
    return table.read()


def refresh_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild Silver and Gold for the given dates (all dates by default), and return the Gold table."""
    plant = PlantTables(spark, data_dir)
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    machines = loads.load_machines(lake, plant.table("machine_registry"))
    loads.refresh_layers(lake, plant.feeds(), machines, dates)
    return lake.gold.read()


def merge_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of broker records, including any late arrivals, and return Gold with its changes."""
    plant = PlantTables(spark, data_dir)
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    machines = loads.load_machines(lake, plant.table("machine_registry"))
    return merges.merge_and_compare(lake, plant.table("topic_records"), machines)


def reconcile_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile all broker records against Bronze and Silver per topic and day, and report discrepancies."""
    plant = PlantTables(spark, data_dir)
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    return audit.audit_lake(lake, plant.table("topic_records"), plant.machines)


def consolidate_plant_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the lake from event tables, broker records, exports and console logs, and return its events.

    Events are deduplicated across sources in that priority order, and ``route`` records the source used.
    Sources missing from the data directory are skipped.
    """
    plant = PlantTables(spark, data_dir)
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    input_exists = partial(has_input, spark, data_dir)
    readers = {
        "topic_records": routes.broker_route,
        "export_lines": routes.export_route,
        "console_logs": routes.console_route,
    }
    machines, *decoded_routes = run_concurrently(
        lambda: loads.load_machines(lake, plant.table("machine_registry")),
        *(
            partial(reader, plant.table(name))
            for name, reader in readers.items()
            if input_exists(name)
        ),
    )
    table_route = routes.Route(
        "table",
        {feed: plant.table(feed.table) for feed in FEEDS if input_exists(feed.table)},
    )
    consolidation.consolidate(
        lake,
        [route for route in (table_route, *decoded_routes) if route.feeds],
        machines,
    )

    def read_silver_events(feed: Feed) -> DataFrame:
        common_cols = (
            F.lit(feed.kind).alias("kind"),
            F.col(feed.id).alias("id"),
            "machine_id",
            "ts",
            "route",
        )
        return lake.silver(feed).read().select(*common_cols, *feed.schema.names[3:])

    return union_all(map(read_silver_events, FEEDS))


def _load_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    loads.load_feed(lake, feed, PlantTables(spark, data_dir).table(feed.table))
    return lake.silver(feed).read().select(*feed.clean_schema.names)
