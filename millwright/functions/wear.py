"""Machine wear and the nominal defect and failure probabilities derived from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.columns import ColumnOrName, as_column


def wear(
    hours: ColumnOrName = "operating_hours",
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> Column:
    """Return the elapsed fraction of the maintenance interval, capped at 1, or null if ``hours`` is null."""
    wear_ratio = as_column(hours) / interval_hours
    return F.when(wear_ratio > 1, 1.0).otherwise(wear_ratio)


def defect_chance(wear_ratio: Column) -> Column:
    """Return the nominal probability that an inspected part is rejected."""
    return (
        rules.BASE_DEFECT_PROBABILITY + rules.DEFECT_PROBABILITY_PER_WEAR * wear_ratio
    )


def failure_chance(wear_ratio: Column) -> Column:
    """Return the nominal probability of an unplanned stop per running tick."""
    return rules.BASE_FAILURE_PROBABILITY * (
        1 + rules.FAILURE_GROWTH_PER_WEAR * wear_ratio
    )


def due_hours(
    threshold: float = rules.MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> float:
    """Return the operating hours at which wear reaches ``threshold``, rounded to remove float error."""
    return round(threshold * interval_hours, 9)
