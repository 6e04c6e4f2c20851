"""Wear, maintenance and reliability jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import lifetimes, maintenance, nominal, reliability
from millwright.operators.states import with_status
from millwright.plans.plant import PlantTables
from millwright.rules import (
    MAINTENANCE_WEAR_THRESHOLD,
    MAINTENANCE_DURATION_HOURS,
    MAINTENANCE_INTERVAL_HOURS,
)
from millwright.schemas import READINGS
from millwright.session import resolve_work_dir
from millwright.sources.tables import save


def wear_risk_scores(
    spark: SparkSession,
    data_dir: str,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Compute machine wear and the nominal defect and failure probabilities at each reading."""
    return maintenance.wear_risk_scores(
        PlantTables(spark, data_dir).readings, interval_hours
    )


def maintenance_due(
    spark: SparkSession,
    data_dir: str,
    due_wear: float = MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Return readings taken while a machine was running despite being due for maintenance."""
    plant = PlantTables(spark, data_dir)
    due_readings = plant.clean(
        READINGS, only=maintenance.is_maintenance_due(due_wear, interval_hours)
    )
    return maintenance.maintenance_due(
        with_status(due_readings, plant.events), due_wear, interval_hours
    )


def hours_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hours since the last maintenance, using only status events."""
    return maintenance.hours_since_maintenance(PlantTables(spark, data_dir).intervals)


def maintenance_forecast(
    spark: SparkSession,
    data_dir: str,
    due_wear: float = MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Forecast when each machine will reach the maintenance wear threshold."""
    plant = PlantTables(spark, data_dir)
    readings = plant.accepted(READINGS)
    return maintenance.maintenance_forecast(
        readings, plant.intervals, due_wear, interval_hours
    )


def maintenance_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
    duration_hours: float = MAINTENANCE_DURATION_HOURS,
    begin: datetime | None = None,
) -> DataFrame:
    """Schedule one crew per line to service its machines sequentially, overwriting the previous schedule."""
    forecast = maintenance_forecast(spark, data_dir, interval_hours=interval_hours)
    schedule = maintenance.maintenance_schedule(
        forecast, PlantTables(spark, data_dir).machines, duration_hours, begin
    )
    return save(
        schedule, f"{resolve_work_dir(spark, output_dir)}/gold/maintenance_schedule"
    )


def maintenance_interval_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate maintenance intervals by expected downtime for each machine type."""
    plant = PlantTables(spark, data_dir)
    return maintenance.maintenance_interval_costs(
        plant.readings, plant.intervals, plant.machines
    )


def maintenance_effect(spark: SparkSession, data_dir: str, hours: int = 8) -> DataFrame:
    """Check whether each maintenance stop reset wear and reduced temperature and vibration."""
    plant = PlantTables(spark, data_dir)
    return maintenance.maintenance_effect(
        plant.intervals, plant.readings_with_status, hours
    )


def degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature, vibration and yield trends over operating hours with the declared rates."""
    plant = PlantTables(spark, data_dir)
    return maintenance.degradation_trend(
        plant.labelled_readings, plant.readings, plant.inspections, plant.machines
    )


def reliability_vs_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean time between failures (MTBF), mean time to repair (MTTR) and uptime with their targets."""
    plant = PlantTables(spark, data_dir)
    return reliability.reliability_vs_targets(plant.intervals, plant.machines)


def stops_vs_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's failures, breaks and setups with those expected from its wear and running time."""
    plant = PlantTables(spark, data_dir)
    return nominal.stops_vs_nominal(plant.readings_with_status, plant.intervals)


def expected_time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected hours from entering each status to the next unplanned stop, per machine type."""
    plant = PlantTables(spark, data_dir)
    return reliability.expected_time_to_failure(plant.intervals, plant.machines)


def failure_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to the running time between failures, per machine type."""
    plant = PlantTables(spark, data_dir)
    return lifetimes.failure_life_fit(plant.intervals, plant.machines)
