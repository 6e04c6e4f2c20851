"""Fleet-wide reporting jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import ALL_DATES, DateRange, to_utc_date
from millwright.operators import fleet, handover
from millwright.operators.counters import cycle_deltas
from millwright.operators.sensors import distinct_alerts
from millwright.plans.plant import PlantTables
from millwright.rules import MAINTENANCE_INTERVAL_HOURS, WARNING_SHARES, WARNING_YIELD
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS
from millwright.session import resolve_work_dir
from millwright.sources.tables import save


def machine_statistics(
    spark: SparkSession,
    data_dir: str,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Report state, cycles, good and bad parts, quality, operating hours and wear per machine."""
    plant = PlantTables(spark, data_dir)
    return fleet.machine_statistics(
        plant.accepted(EVENTS),
        plant.accepted(READINGS),
        plant.inspections,
        plant.machines,
        interval_hours,
    )


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet cycles, parts and pooled quality, with subtotals by line and machine type."""
    return fleet.fleet_summary(
        machine_statistics(spark, data_dir), PlantTables(spark, data_dir).machines
    )


def fleet_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each machine's latest status and sensor reading, up to ``as_of`` if given."""
    plant = PlantTables(
        spark, data_dir, DateRange(last=to_utc_date(as_of)) if as_of else ALL_DATES
    )
    return fleet.fleet_snapshot(plant.accepted(EVENTS), plant.accepted(READINGS), as_of)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine events, inspections and readings into a numbered, human-readable timeline per machine."""
    return fleet.event_timeline(*map(PlantTables(spark, data_dir).accepted, FEEDS))


def fleet_activity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of machines, failing machines and operators per hour, per day and overall."""
    return fleet.activity_estimates(PlantTables(spark, data_dir).events)


def shift_handover_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    temperature_share: float = WARNING_SHARES["temperature"],
    vibration_share: float = WARNING_SHARES["vibration"],
    min_yield: float = WARNING_YIELD,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Write the handover report per machine and shift: part counts, yield, alerts, stops, status and wear."""
    plant = PlantTables(spark, data_dir)
    thresholds = {"temperature": temperature_share, "vibration": vibration_share}
    events = plant.accepted(EVENTS)
    readings = plant.accepted(READINGS)
    report = handover.shift_handover(
        events,
        readings,
        plant.inspections,
        cycle_deltas(events, plant.accepted(INSPECTIONS), from_start=False),
        distinct_alerts(readings, plant.machines, thresholds),
        plant.intervals,
        plant.machines,
        min_yield,
        interval_hours,
    )
    return save(report, f"{resolve_work_dir(spark, output_dir)}/gold/shift_handover")
