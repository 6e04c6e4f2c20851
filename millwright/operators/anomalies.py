"""Rule-based fault detection, grouping into episodes, and evaluation against logged faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_index,
    seconds_between,
    add_micros,
)
from millwright.functions.columns import is_true
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.envelopes import exceeds, is_outside, with_healthy_ranges
from millwright.operators.frames import join_lookup, union_all
from millwright.operators.sensors import sensor_limits
from millwright.operators.series import cumulative_frame
from millwright.operators.spans import aggregate_spans
from millwright.operators.states import is_failure, is_running
from millwright.schemas import READINGS

FAULT_KEY = ["machine_id", "anomaly_type"]


def flag_limit_violations(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Flag temperature and vibration limit violations, which do not depend on machine status."""
    limits = sensor_limits(machines, ("temperature", "vibration"))
    return _flag_readings(
        join_lookup(readings, limits), _limit_signatures(), READINGS.key
    )


def classify_anomalies(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return one row per reading and matching fault signature. ``readings`` must include ``status``."""
    with_ranges = with_healthy_ranges(join_lookup(readings, machines))
    flags = _flag_readings(with_ranges, _all_signatures(), [*READINGS.key, "status"])
    return flags.select(*READINGS.key, "anomaly_type", "status", "sensor_value")


def aggregate_flags_into_bursts(
    flags: DataFrame, gap_seconds: int = rules.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Aggregate flags into time buckets of ``gap_seconds``, also split at hour boundaries.

    Flags in a bucket always belong to the same episode, so episodes can be built from these aggregates.
    """
    return (
        flags.groupBy(
            *FAULT_KEY,
            *(bucket_index("ts", width) for width in (gap_seconds * SECOND, HOUR)),
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("readings"),
            F.max("sensor_value").alias("peak_value"),
        )
        .select(*FAULT_KEY, "start_ts", "end_ts", "readings", "peak_value")
    )


def merge_bursts(
    bursts: DataFrame, gap_seconds: int = rules.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Merge bursts at most ``gap_seconds`` apart into episodes."""
    fault_window = Window.partitionBy(*FAULT_KEY).orderBy("start_ts")
    gap = seconds_between(F.lag("end_ts").over(fault_window), "start_ts")
    return (
        bursts.withColumn("_opens", gap > gap_seconds)
        .withColumn(
            "_episode", F.count_if("_opens").over(cumulative_frame(fault_window))
        )
        .groupBy(*FAULT_KEY, "_episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("_episode")
    )


def anomaly_episodes(
    flags: DataFrame, gap_seconds: int = rules.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Merge flagged readings into episodes and mark those that are unusually short or long."""
    duration = seconds_between("start_ts", "end_ts")
    return merge_bursts(
        aggregate_flags_into_bursts(flags, gap_seconds), gap_seconds
    ).select(
        *FAULT_KEY,
        "start_ts",
        "end_ts",
        duration.alias("duration_s"),
        "readings",
        (~duration.between(*rules.FAULT_SECONDS)).alias("is_unusual_length"),
    )


def evaluate_detectors(
    labelled: DataFrame, episodes: DataFrame, machines: DataFrame
) -> DataFrame:
    """Evaluate each fault signature against the logged labels, at reading and episode level.

    ``labelled`` contains readings with ``status`` and the columns added by ``with_labels``.
    """

    def build_prediction(fault: str, condition: Column) -> Column:
        return F.struct(
            F.lit(fault).alias("anomaly_type"),
            is_true(condition).alias("_flagged"),
            F.col("anomaly_type").eqNullSafe(fault).alias("_labelled"),
        )

    predictions = F.array(
        *(
            build_prediction(fault, condition)
            for fault, condition in _all_signatures().items()
        )
    )
    is_flagged = F.col("_flagged")
    is_labelled = F.col("_labelled")
    is_true_positive = is_flagged & is_labelled
    outcomes = {
        "true_positives": is_true_positive,
        "false_positives": is_flagged & ~is_labelled,
        "false_negatives": ~is_flagged & is_labelled,
    }
    per_episode = (
        with_healthy_ranges(join_lookup(labelled, machines))
        .select("ts", "episode_log_id", "episode_start", F.inline(predictions))
        .filter(is_flagged | is_labelled)
        .groupBy(
            "anomaly_type",
            F.when(is_true_positive, F.col("episode_log_id")).alias("_episode"),
        )
        .agg(
            F.min(
                F.when(is_true_positive, seconds_between("episode_start", "ts"))
            ).alias("_delay_s"),
            *(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()),
        )
    )
    logged_episodes = (
        join_lookup(episodes, machines.select("machine_id"), "semi", spread_by="log_id")
        .filter(F.col("anomaly_type").isin(*rules.FAULT_TYPES))
        .select("anomaly_type", "log_id")
    )
    fault_types = labelled.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(rules.FAULT_TYPES))).alias("anomaly_type")
    )
    true_positives, false_positives, false_negatives = (
        null_to_zero(F.sum(name)) for name in outcomes
    )
    return (
        union_all([per_episode, logged_episodes, fault_types])
        .groupBy("anomaly_type")
        .agg(
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            false_negatives.alias("false_negatives"),
            safe_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            safe_divide(true_positives, true_positives + false_negatives).alias(
                "recall"
            ),
            F.count("log_id").alias("episodes"),
            F.count("_episode").alias("detected_episodes"),
            F.avg("_delay_s").alias("mean_delay_s"),
        )
    )


def alerts_before_failures(
    intervals: DataFrame, alerts: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Return alert counts in the lookback window of each unplanned stop, and the first alert's lead time."""
    stops = intervals.filter(is_failure()).select(
        "machine_id", "seq", F.col("start_ts").alias("failed_at"), "reason"
    )
    level = F.col("alert_level")
    stops_with_alerts = aggregate_spans(
        stops,
        alerts,
        keys=["machine_id", "seq"],
        start=add_micros("failed_at", -lookback_minutes * MINUTE),
        length=lookback_minutes * MINUTE,
        measures={
            "warnings": (F.sum, (level == "warning").cast("int")),
            "criticals": (F.sum, (level == "critical").cast("int")),
            "_earliest": (F.min, F.col("ts")),
        },
    )
    return stops_with_alerts.select(
        *stops.columns,
        null_to_zero("warnings").alias("warnings"),
        null_to_zero("criticals").alias("criticals"),
        seconds_between("_earliest", "failed_at").alias("notice_s"),
    )


def _limit_signatures() -> dict[str, Column]:
    return {
        "temperature_spike": F.col("temperature") > F.col("max_temperature"),
        "vibration_anomaly": F.col("vibration") > F.col("max_vibration"),
    }


def _all_signatures() -> dict[str, Column]:
    pressure_threshold = rules.FAULT_EFFECTS["pressure_drop"].high * F.col(
        "optimal_pressure"
    )
    return {
        **_limit_signatures(),
        "pressure_drop": is_running() & (F.col("pressure") <= pressure_threshold),
        "speed_fluctuation": is_outside("speed_rpm"),
        "power_surge": exceeds("power_consumption", "power_consumption_high"),
    }


def _flag_readings(
    readings: DataFrame, signatures: dict[str, Column], passthrough_cols: list[str]
) -> DataFrame:
    def build_flag(fault: str, condition: Column) -> Column:
        value = (
            F.col(rules.FAULT_EFFECTS[fault].sensor)
            .cast("double")
            .alias("sensor_value")
        )
        return F.when(condition, F.struct(F.lit(fault).alias("anomaly_type"), value))

    flags = F.array(
        *(build_flag(fault, condition) for fault, condition in signatures.items())
    )
    return readings.select(*passthrough_cols, F.inline(flags)).filter(
        F.col("anomaly_type").isNotNull()
    )
