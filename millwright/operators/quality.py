"""Inspection reports: yield, defects, and the operating conditions associated with rejects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import HOUR, MINUTE, bucket_index, add_micros
from millwright.functions.columns import grouping_level
from millwright.functions.numbers import null_to_zero
from millwright.functions.wear import defect_chance, wear
from millwright.operators.asof import asof_join
from millwright.operators.shifts import SHIFT_KEY, with_shift
from millwright.operators.spans import aggregate_spans
from millwright.schemas import INSPECTIONS

WEAR_BINS = 10
CONTEXT_MINUTES = 5


def is_reject() -> Column:
    """Return whether an inspection found a defect."""
    return F.col("result") == "nok"


def yield_by_window(inspections: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute inspected parts, good parts and yield per machine and UTC window."""
    return (
        inspections.groupBy("machine_id", F.window("ts", f"{window_minutes} minutes"))
        .agg(*_yield_counts())
        .select(
            "machine_id",
            F.col("window.start").alias("window_start"),
            "inspected",
            "good",
            _yield_ratio(),
        )
    )


def yield_by_shift(inspections: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute inspected parts, good parts and yield per registered machine and shift occurrence."""
    shift_inspections = with_shift(inspections, machines).filter(
        F.col("shift_no").isNotNull()
    )
    return (
        shift_inspections.groupBy(*SHIFT_KEY)
        .agg(*_yield_counts())
        .select("*", _yield_ratio())
    )


def quality_alerts(
    yields: DataFrame, threshold: float = rules.WARNING_YIELD, min_inspected: int = 1
) -> DataFrame:
    """Return the rows of ``yield_by_window`` or ``yield_by_shift`` with yield below the threshold."""
    is_low_yield = (F.col("quality") < threshold) & (
        F.col("inspected") >= min_inspected
    )
    return yields.filter(is_low_yield).withColumn("alert_level", F.lit("warning"))


def defect_breakdown(inspections: DataFrame) -> DataFrame:
    """Aggregate reject counts and severity by machine and defect type, with all subtotals."""
    raw_severity = F.col("defect_severity")
    severity = F.when(raw_severity.between(*rules.SEVERITY_RANGE), raw_severity)
    level = grouping_level({0: "machine_defect", 1: "machine", 2: "defect", 3: "all"})
    return (
        inspections.filter(is_reject())
        .cube("machine_id", "defect_type")
        .agg(
            level.alias("level"),
            F.count("*").alias("rejects"),
            F.avg(severity).alias("mean_severity"),
            F.max(severity).alias("max_severity"),
        )
        .select(
            "level",
            "machine_id",
            "defect_type",
            "rejects",
            "mean_severity",
            "max_severity",
        )
    )


def batch_yield(inspections: DataFrame) -> DataFrame:
    """Compute yield and the distinct machine count per batch and per inspector.

    A null or empty ``batch_id`` defaults to an ID derived from the inspection hour.
    """
    hourly_batch_id = F.concat(F.lit("batch_"), bucket_index("ts", HOUR).cast("string"))
    batch_id = F.when(F.col("batch_id") != "", F.col("batch_id")).otherwise(
        hourly_batch_id
    )
    return (
        inspections.withColumns({"batch": batch_id, "inspector": F.col("inspector_id")})
        .unpivot(["machine_id", "result"], ["batch", "inspector"], "level", "group_id")
        .groupBy("level", "group_id")
        .agg(*_yield_counts(), F.count_distinct("machine_id").alias("machines"))
        .select("level", "group_id", "inspected", "good", _yield_ratio(), "machines")
    )


def with_operating_hours(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the machine's latest ``operating_hours`` at or before each row, using an as-of join."""
    hours_readings = readings.filter(F.col("operating_hours").isNotNull()).select(
        "machine_id", "ts", "metric_id", "operating_hours"
    )
    return asof_join(df, reading=hours_readings).select(
        *df.columns, "reading.operating_hours"
    )


def defect_rate_by_wear(
    inspections: DataFrame,
    readings: DataFrame,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Compare observed and nominal reject rates across ten equal-width wear bins."""
    wear_level = wear(interval_hours=interval_hours)
    wear_bin = F.least(
        F.floor(F.greatest(WEAR_BINS * wear_level, F.lit(0))), F.lit(WEAR_BINS - 1)
    )
    return (
        with_operating_hours(inspections.select("machine_id", "ts", "result"), readings)
        .groupBy(F.when(wear_level.isNotNull(), wear_bin.cast("int")).alias("wear_bin"))
        .agg(
            F.count("*").alias("inspected"),
            F.count_if(is_reject()).alias("rejects"),
            (F.count_if(is_reject()) / F.count("*")).alias("reject_rate"),
            F.avg(defect_chance(wear_level)).alias("expected_rate"),
        )
    )


def reject_context(
    inspections: DataFrame, readings: DataFrame, lookback_minutes: int = CONTEXT_MINUTES
) -> DataFrame:
    """Return each reject with its machine's sensor extremes over an inclusive lookback window."""
    lookback_us = lookback_minutes * MINUTE
    enriched_rejects = aggregate_spans(
        inspections.filter(is_reject()).select(*INSPECTIONS.key, "defect_type"),
        readings,
        keys=INSPECTIONS.key,
        start=add_micros("ts", -lookback_us),
        length=lookback_us + 1,
        measures={
            "readings": (F.sum, F.lit(1)),
            "peak_temperature": (F.max, F.col("temperature")),
            "peak_vibration": (F.max, F.col("vibration")),
            "lowest_pressure": (F.min, F.col("pressure")),
        },
    )
    return enriched_rejects.withColumn("readings", null_to_zero("readings"))


def _yield_counts() -> list[Column]:
    return [F.count("*").alias("inspected"), F.count_if(~is_reject()).alias("good")]


def _yield_ratio() -> Column:
    return (F.col("good") / F.col("inspected")).alias("quality")
