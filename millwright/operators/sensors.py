"""Sensor reports: specification deviations, alerts, reading gaps, percentiles and energy use."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR, SECOND, micros_between, utc_date
from millwright.functions.columns import first_true_name
from millwright.functions.numbers import null_to_zero
from millwright.operators.frames import join_lookup
from millwright.operators.medians import histogram, middle_values
from millwright.operators.series import Series, machine_series, with_slice
from millwright.operators.states import with_status
from millwright.rules import SENSORS, WARNING_SHARES
from millwright.schemas import READINGS
from millwright.session import is_broadcastable

ALERT_KEY = [*READINGS.key, "sensor"]
NO_ALERT_LEVEL = "info"
SENSOR_SERIES = Series(("machine_id", "sensor"), ("ts", "metric_id"))
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def spec_deviations(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each reading with its machine's limits and its signed deviation from the optimal values."""
    spec_sensors = ("temperature", "vibration", "pressure")
    return join_lookup(readings, machines, "left").select(
        *READINGS.key,
        F.col("machine_type").isNotNull().alias("is_registered"),
        "machine_type",
        "line_name",
        *(f"max_{sensor}" for sensor in spec_sensors),
        *((F.col(s) - F.col(f"optimal_{s}")).alias(f"{s}_dev") for s in spec_sensors),
        (F.col("speed_rpm").cast("long") - F.col("rated_speed")).alias("speed_dev"),
    )


def sensor_alerts(
    readings: DataFrame,
    machines: DataFrame,
    warning_ratios: Mapping[str, float] = WARNING_SHARES,
) -> DataFrame:
    """Return one row per reading and sensor that nears (warning) or exceeds (critical) the machine's limit.

    ``warning_ratios`` maps each monitored sensor to the fraction of its limit at which warnings begin.
    """
    return sensor_levels(readings, machines, warning_ratios).filter(
        F.col("alert_level") != NO_ALERT_LEVEL
    )


def sensor_levels(
    readings: DataFrame,
    machines: DataFrame,
    warning_ratios: Mapping[str, float] = WARNING_SHARES,
) -> DataFrame:
    """Return ``sensor_alerts`` plus all other monitored sensor values, labelled ``NO_ALERT_LEVEL``."""

    def alert_struct(sensor: str, warning_ratio: float) -> Column:
        value = F.col(sensor)
        limit = F.col(f"max_{sensor}")
        level = first_true_name(
            {"critical": value > limit, "warning": value >= warning_ratio * limit}
        )
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.coalesce(level, F.lit(NO_ALERT_LEVEL)).alias("alert_level"),
            value.alias("sensor_value"),
            limit.alias("max_value"),
        )

    alerts = F.array(
        *(alert_struct(sensor, ratio) for sensor, ratio in warning_ratios.items())
    )
    return (
        join_lookup(readings, sensor_limits(machines, warning_ratios))
        .select(*READINGS.key, F.inline(alerts))
        .filter(F.col("sensor_value").isNotNull())
    )


def level_changes(levels: DataFrame) -> DataFrame:
    """Return the ``sensor_levels`` rows where the level changes, starting from ``NO_ALERT_LEVEL``.

    An existing ``previous_level`` is preserved, so an earlier change can be passed without its history.
    """

    def lag_level(window: WindowSpec) -> dict[str, Column]:
        return {"_before": F.lag("alert_level", default=NO_ALERT_LEVEL).over(window)}

    existing_cols = [name for name in levels.columns if name == "previous_level"]
    lagged = SENSOR_SERIES.with_neighbours(levels, lag_level, before=1)
    changes = lagged.withColumn(
        "previous_level", F.coalesce(*existing_cols, "_before")
    ).drop("_before")
    return changes.filter(F.col("previous_level") != F.col("alert_level"))


def distinct_alerts(
    readings: DataFrame,
    machines: DataFrame,
    warning_ratios: Mapping[str, float] = WARNING_SHARES,
) -> DataFrame:
    """Return deduplicated ``sensor_alerts``. If the limits can be broadcast, only alerts are shuffled."""
    if is_broadcastable(sensor_limits(machines, warning_ratios)):
        return sensor_alerts(readings, machines, warning_ratios).dropDuplicates(
            ALERT_KEY
        )
    return sensor_alerts(
        readings.dropDuplicates(READINGS.key), machines, warning_ratios
    )


def sensor_limits(machines: DataFrame, sensors: Iterable[str]) -> DataFrame:
    """Select only the limits for ``sensors``, keeping the lookup small even for a large fleet."""
    return machines.select("machine_id", *(f"max_{sensor}" for sensor in sensors))


def reading_gaps(readings: DataFrame, max_intervals: int = 2) -> DataFrame:
    """Find gaps in a machine's readings longer than ``max_intervals`` times its median sampling interval.

    Duplicate readings do not affect the result.
    """
    lagged = machine_series("ts").with_neighbours(
        readings.select("machine_id", "ts").distinct(),
        lambda window: {"gap_start": F.lag("ts").over(window)},
        before=1,
    )
    intervals = lagged.withColumn("value", micros_between("gap_start", "ts"))
    medians = middle_values(histogram(intervals, ["machine_id"]), ["machine_id"])
    interval_us = F.col("value")
    median_us = F.col("lower")
    return (
        join_lookup(intervals, medians.select("machine_id", "lower"))
        .filter(interval_us > max_intervals * median_us)
        .select(
            "machine_id",
            "gap_start",
            F.col("ts").alias("gap_end"),
            (interval_us / SECOND).alias("gap_s"),
            (median_us / SECOND).alias("tick_s"),
            (F.call_function("div", interval_us, median_us) - 1).alias(
                "missing_readings"
            ),
        )
    )


def sensor_quantiles(
    readings: DataFrame, machines: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate each sensor's percentiles per machine type and status, to within 1/accuracy in rank.

    ``readings`` must have a ``status`` column. Each task shuffles only one small sketch per group.
    """

    def summarise(sensor: str) -> Column:
        value = F.col(sensor).cast("double")
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, list(QUANTILES.values()), accuracy).alias(
                "_values"
            ),
        )

    return (
        join_lookup(readings, machines.select("machine_id", "machine_type"), "left")
        .groupBy("machine_type", "status")
        .agg(F.array(*(summarise(sensor) for sensor in SENSORS)).alias("_sensors"))
        .select("machine_type", "status", F.inline("_sensors"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.get("_values", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("_values")
    )


def energy_by_state(
    readings: DataFrame, events: DataFrame, max_hold_seconds: int = 300
) -> DataFrame:
    """Compute energy consumption per machine, UTC date and status.

    Each power value applies until the next reading, capped at ``max_hold_seconds`` so that a feed
    outage is not billed at the last known load.
    """
    power_readings = with_slice(readings.select(*READINGS.key, "power_consumption"))
    with_next_ts = machine_series("ts", "metric_id").with_neighbours(
        with_status(power_readings, events),
        lambda window: {"_next": F.lead("ts").over(window)},
        after=1,
    )
    duration_us = F.least(
        null_to_zero(micros_between("ts", "_next")), F.lit(max_hold_seconds * SECOND)
    )
    power = F.col("power_consumption")
    return with_next_ts.groupBy(
        "machine_id", utc_date("ts").alias("reading_date"), "status"
    ).agg(
        F.count("*").alias("readings"),
        (null_to_zero(F.sum(F.when(power.isNotNull(), duration_us))) / SECOND).alias(
            "covered_s"
        ),
        (null_to_zero(F.sum(power * duration_us)) / HOUR).alias("energy_kwh"),
    )
