"""Sensor health jobs: enrichment, gap detection and anomaly detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import (
    charts,
    envelopes,
    nominal,
    outliers,
    resampling,
    sensors,
    stability,
)
from millwright.operators.states import is_running, with_progress
from millwright.plans.plant import PlantTables
from millwright.rules import SENSORS, WARNING_SHARES
from millwright.schemas import READINGS


def spec_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its machine's specification and its deviation from the optimal values."""
    plant = PlantTables(spark, data_dir)
    return sensors.spec_deviations(plant.readings, plant.machines)


def readings_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the machine status as of its timestamp."""
    return PlantTables(spark, data_dir).readings_with_status.select(
        *READINGS.key, "status", "status_ts", *SENSORS, "operating_hours"
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's sensor feed and estimate the number of missing readings."""
    return sensors.reading_gaps(PlantTables(spark, data_dir).accepted(READINGS))


def resample_readings(
    spark: SparkSession,
    data_dir: str,
    step_seconds: int = 60,
    max_gap_seconds: int = 600,
) -> DataFrame:
    """Resample all machines' readings to the same fixed time grid, interpolating across short gaps."""
    readings = PlantTables(spark, data_dir).accepted(READINGS)
    return resampling.resample_readings(readings, step_seconds, max_gap_seconds)


def sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    temperature_share: float = WARNING_SHARES["temperature"],
    vibration_share: float = WARNING_SHARES["vibration"],
) -> DataFrame:
    """Return warning and critical alerts where temperature or vibration approaches or exceeds its limit."""
    plant = PlantTables(spark, data_dir)
    shares = {"temperature": temperature_share, "vibration": vibration_share}
    return sensors.distinct_alerts(plant.accepted(READINGS), plant.machines, shares)


def envelope_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor values outside the normal operating range for the machine's status and wear."""
    plant = PlantTables(spark, data_dir)
    return envelopes.envelope_violations(plant.readings_with_status, plant.machines)


def ramp_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's deviation from its nominal curve during each warm-up and cool-down."""
    plant = PlantTables(spark, data_dir)
    return nominal.ramp_deviations(
        with_progress(plant.readings, plant.intervals), plant.machines
    )


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each sensor per machine type and status, for tuning limits."""
    plant = PlantTables(spark, data_dir)
    return sensors.sensor_quantiles(plant.readings_with_status, plant.machines)


def outlier_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Compute robust outlier scores against the fault-free baseline for each reading's machine and status."""
    return outliers.outlier_scores(
        PlantTables(spark, data_dir).labelled_readings, threshold
    )


def energy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption per machine, day and status, to identify non-productive usage."""
    plant = PlantTables(spark, data_dir)
    return sensors.energy_by_state(plant.readings, plant.events)


def sensor_control_chart(
    spark: SparkSession, data_dir: str, allowance: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Detect wear-adjusted temperature or vibration drift per production run, with the warning lead time."""
    plant = PlantTables(spark, data_dir)
    return charts.control_charts(
        plant.readings, plant.intervals, plant.episodes, allowance, limit
    )


def model_input_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime,
    limit: float = stability.DRIFT_LIMIT
) -> DataFrame:
    """Measure daily drift in running-state sensor values from the pre-split baseline, per machine type."""
    plant = PlantTables(spark, data_dir)
    return stability.input_drift(
        plant.readings_with_status.filter(is_running()), plant.machines, split, limit
    )
