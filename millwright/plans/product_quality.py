"""Inspection and defect analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import counters, holds, quality
from millwright.plans.plant import PlantTables
from millwright.rules import MAINTENANCE_INTERVAL_HOURS, WARNING_YIELD
from millwright.schemas import INSPECTIONS
from millwright.session import resolve_work_dir
from millwright.sources.tables import save


def quality_rate(
    spark: SparkSession, data_dir: str, minutes: int = 60, by_shift: bool = False
) -> DataFrame:
    """Compute inspected and good part counts and yield per machine, by time window or shift."""
    plant = PlantTables(spark, data_dir)
    if by_shift:
        return quality.yield_by_shift(plant.inspections, plant.machines)
    return quality.yield_by_window(plant.inspections, minutes)


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = WARNING_YIELD,
    by_shift: bool = False,
) -> DataFrame:
    """Return the hours or shifts in which a machine's inspection yield is below the warning threshold."""
    return quality.quality_alerts(
        quality_rate(spark, data_dir, by_shift=by_shift), threshold
    )


def defect_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reject counts and severity by machine and defect type, with all subtotals."""
    rejects = PlantTables(spark, data_dir).clean(INSPECTIONS, only=quality.is_reject())
    return quality.defect_breakdown(rejects)


def batch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield and machine count per production batch and per inspector."""
    return quality.batch_yield(PlantTables(spark, data_dir).inspections)


def inspection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's cycle inspection and reporting rates with the nominal rates."""
    plant = PlantTables(spark, data_dir)
    return counters.inspection_coverage(plant.events, plant.inspections, plant.deltas)


def defect_rate_by_wear(
    spark: SparkSession,
    data_dir: str,
    interval_hours: float = MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Compare observed and expected reject rates for each 10% bucket of machine wear."""
    plant = PlantTables(spark, data_dir)
    return quality.defect_rate_by_wear(
        plant.inspections, plant.readings, interval_hours
    )


def reject_context(
    spark: SparkSession, data_dir: str, minutes: int = quality.CONTEXT_MINUTES
) -> DataFrame:
    """Enrich each rejected part with sensor extremes over a lookback window, for root cause analysis."""
    plant = PlantTables(spark, data_dir)
    rejects = plant.clean(INSPECTIONS, only=quality.is_reject())
    return quality.reject_context(rejects, plant.readings, minutes)


def suspect_piece_holds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranges of parts to hold for inspection because they may have been made during a fault."""
    plant = PlantTables(spark, data_dir)
    holds_df = holds.suspect_piece_holds(
        plant.deltas, plant.episodes, plant.inspections
    )
    return save(holds_df, f"{resolve_work_dir(spark, output_dir)}/gold/piece_holds")
