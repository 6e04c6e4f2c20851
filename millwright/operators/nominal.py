"""Comparisons of observed behaviour with the nominal rates and curves used for planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import alias_columns
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.functions.wear import failure_chance, wear
from millwright.operators.frames import join_lookup, union_all
from millwright.operators.states import is_running
from millwright.rules import RAMPS, SENSORS, STOP_PROBABILITIES


def fault_rate_vs_declared(
    labelled_readings: DataFrame, episodes: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compare each registered machine's per-tick fault start rate with its declared rate.

    A fault can only start while none is active, so the denominator is the number of fault-free
    readings plus the number of fault starts.
    """
    start_rate = safe_divide("faults", F.col("faults") + F.col("healthy_readings"))
    return (
        union_all([labelled_readings.select("machine_id", "is_anomaly"), episodes])
        .groupBy("machine_id")
        .agg(
            F.count_if(~F.col("is_anomaly")).alias("healthy_readings"),
            F.count_if("is_anomaly").alias("faulty_readings"),
            F.count("log_id").alias("faults"),
        )
        .withColumn("start_rate", start_rate)
        .join(machines.select("machine_id", "failure_injection_rate"), "machine_id")
        .withColumnRenamed("failure_injection_rate", "declared_rate")
        .withColumn("rate_vs_declared", safe_divide("start_rate", "declared_rate"))
    )


def stops_vs_nominal(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compare observed and nominal stop counts per machine.

    A stop is a transition from running to a failure, break or setup. ``readings`` must include
    ``status``; each running reading counts as one tick. Null operating hours count as zero wear.
    """
    probabilities = {"unplanned_downtime": failure_chance(null_to_zero(wear()))}
    for stop_status, probability in STOP_PROBABILITIES.items():
        probabilities[stop_status] = (1 - sum(probabilities.values())) * probability

    def aggregate_stops(stop_status: str) -> Column:
        return F.struct(
            F.lit(stop_status).alias("stop_status"),
            F.count(stop_status).alias("running_ticks"),
            F.count_if(F.col("next_status") == stop_status).alias("stops"),
            null_to_zero(F.sum(stop_status)).alias("nominal_stops"),
        )

    running_ticks = readings.filter(is_running()).select(
        "machine_id", *alias_columns(probabilities)
    )
    return (
        union_all(
            [
                running_ticks,
                intervals.filter(is_running()).select("machine_id", "next_status"),
            ]
        )
        .groupBy("machine_id")
        .agg(F.array(*map(aggregate_stops, probabilities)).alias("_outcomes"))
        .select("machine_id", F.inline("_outcomes"))
        .withColumn("stops_vs_nominal", safe_divide("stops", "nominal_stops"))
    )


def ramp_deviations(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute each sensor's mean signed deviation from its nominal curve per completed ramp.

    Ramps are warm-ups and cool-downs. ``readings`` must include the columns from ``with_progress``.
    The healthy range covers the entire ramp, so a machine that heats too fast passes range checks
    and can only be detected by comparison with the curve.
    """

    def mean_deviation(sensor_index: int, sensor: str) -> Column:
        nominal_values = (
            F.when(F.col("status") == status, start + (end - start) * F.col("progress"))
            for status, endpoints in RAMPS.items()
            for start, end in [endpoints[sensor_index]]
        )
        scale = F.col("rated_speed") / 100 if sensor == "speed_rpm" else 1
        return F.avg(F.col(sensor) - F.coalesce(*nominal_values) * scale).alias(
            f"{sensor}_dev"
        )

    return (
        join_lookup(
            readings.filter(F.col("status").isin(*RAMPS) & ~F.col("is_open")), machines
        )
        .groupBy("machine_id", "seq", "status")
        .agg(
            F.count("*").alias("readings"),
            *(mean_deviation(*item) for item in enumerate(SENSORS)),
        )
    )
