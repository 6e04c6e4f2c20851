"""Jobs for part counts, shift assignment, and overall equipment effectiveness (OEE) at several grains."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import counters, oee, shifts
from millwright.plans.plant import PlantTables
from millwright.rules import PLANT_TIMEZONE
from millwright.schemas import EVENTS, INSPECTIONS
from millwright.session import resolve_work_dir
from millwright.sources.tables import save


def cycle_deltas(
    spark: SparkSession, data_dir: str, from_start: bool = True
) -> DataFrame:
    """Compute the parts produced between consecutive observations of a machine's cumulative counter."""
    plant = PlantTables(spark, data_dir)
    return counters.cycle_deltas(
        plant.accepted(EVENTS), plant.accepted(INSPECTIONS), from_start
    )


def assign_shifts(
    spark: SparkSession, data_dir: str, zone: str = shifts.UTC
) -> DataFrame:
    """Assign each machine event to the scheduled shifts that contain it, including night shifts."""
    plant = PlantTables(spark, data_dir)
    return shifts.with_shift(plant.events, plant.machines, zone).select(
        *EVENTS.key, "shift_no", "shift_date", "target_efficiency", "shift"
    )


def oee_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance, quality and OEE per machine and clock hour."""
    plant = PlantTables(spark, data_dir)
    return oee.oee_by_window(plant.signals, plant.machines, minutes=60)


def oee_local_shifts(
    spark: SparkSession, data_dir: str, zone: str = PLANT_TIMEZONE
) -> DataFrame:
    """Compute OEE per machine and shift, with shift boundaries in the plant's local time."""
    plant = PlantTables(spark, data_dir)
    return oee.oee_by_shift(plant.signals, plant.machines, zone, with_bounds=True)


def oee_line_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard table of OEE per line and day, including subtotals and the grand total."""
    plant = PlantTables(spark, data_dir)
    rollup = oee.line_rollup(
        oee.oee_by_shift(plant.signals, plant.machines), plant.machines
    )
    return save(rollup, f"{resolve_work_dir(spark, output_dir)}/gold/oee_by_line")


def oee_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each machine's scheduled time into availability, speed and quality losses."""
    plant = PlantTables(spark, data_dir)
    return oee.loss_breakdown(
        plant.intervals, plant.deltas, plant.inspections, plant.machines
    )


def machines_below_target(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the machines on each line that most often miss their shift's target efficiency."""
    plant = PlantTables(spark, data_dir)
    shift_oee = oee.oee_by_shift(plant.signals, plant.machines)
    return oee.machines_below_target(shift_oee, plant.machines, top)
