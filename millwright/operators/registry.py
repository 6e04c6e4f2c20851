"""The machine dimension, flattened from the nested registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.columns import all_of, all_true_names

REQUIRED_FIELDS = ("machine_type", "specs.optimal_rpm", "specs.cycle_time")


def machine_dimension(registry: DataFrame) -> DataFrame:
    """Flatten the registry into one row per registered machine (an entry with all required fields).

    Missing sensor limits are filled with defaults. Degradation rates and the schedule stay nested.
    """
    sensor_limits = (
        F.coalesce(f"specs.{name}", F.lit(default)).alias(name)
        for name, default in rules.DEFAULT_LIMITS.items()
    )
    fault_rate = F.coalesce(
        "reliability.failure_injection_rate", F.lit(rules.DEFAULT_FAULT_RATE)
    )
    return registry.filter(
        all_of(F.col(name).isNotNull() for name in REQUIRED_FIELDS)
    ).select(
        "machine_id",
        "machine_name",
        F.upper("machine_type").alias("machine_type"),
        "line_name",
        F.col("specs.optimal_rpm").alias("rated_speed"),
        "specs.max_rpm",
        "specs.cycle_time",
        F.concat(F.lit("operator_"), "machine_id").alias("operator_id"),
        F.lit(rules.DEFAULT_SHIFT).alias("shift"),
        *sensor_limits,
        fault_rate.alias("failure_injection_rate"),
        "reliability.base_uptime",
        "reliability.mtbf_hours",
        "reliability.mttr_hours",
        "degradation",
        "shift_schedule",
    )


def rejected_entries(registry: DataFrame) -> DataFrame:
    """Return one row per registry entry and missing required field."""
    missing_fields = all_true_names(
        {name: F.col(name).isNull() for name in REQUIRED_FIELDS}
    )
    return registry.select(
        "machine_id",
        "machine_name",
        "line_name",
        F.explode(missing_fields).alias("missing_field"),
    )
