"""Robust outlier scores for readings, relative to each machine's fault-free baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import any_of, is_true, alias_columns
from millwright.functions.numbers import safe_divide
from millwright.operators.frames import join_lookup
from millwright.operators.medians import histogram, middle_values
from millwright.rules import SENSORS
from millwright.schemas import READINGS
from millwright.session import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Groups with up to this many readings fit in one task, where Spark's built-in median is fastest.
MAX_READINGS_PER_TASK = 200_000

_GROUP_KEY = ["machine_id", "_state"]
_BASELINE_KEY = [*_GROUP_KEY, "_sensor"]


def outlier_scores(
    labelled_readings: DataFrame,
    threshold: float = 3.5,
    one_task_readings: int = MAX_READINGS_PER_TASK,
) -> DataFrame:
    """Compute modified z-scores per sensor from the exact median and MAD per machine and status.

    ``labelled_readings`` must include ``status`` and ``is_anomaly``. Anomalous readings are scored
    but excluded from the baseline. To handle skew, groups are counted first, and those larger than
    ``one_task_readings`` are distributed across tasks.
    """
    readings = materialize(
        labelled_readings.select(*READINGS.key, "status", "is_anomaly", *SENSORS)
    )
    readings = readings.withColumn("_state", F.coalesce("status", F.lit("unknown")))
    group_sizes = readings.groupBy(*_GROUP_KEY).count()
    large_groups = materialize(group_sizes.filter(F.col("count") > one_task_readings))
    if large_groups.isEmpty():
        with_baselines = _with_local_baselines(readings)
    else:
        small_group_rows = join_lookup(
            readings, large_groups, "anti", _GROUP_KEY, count=True
        )
        large_group_rows = join_lookup(
            readings, large_groups, "semi", _GROUP_KEY, count=True
        )
        large_with_baselines = join_lookup(
            large_group_rows,
            _compute_distributed_baselines(large_group_rows),
            "left",
            _GROUP_KEY,
        )
        with_baselines = _with_local_baselines(small_group_rows).unionByName(
            large_with_baselines
        )

    z_scores = {
        f"{s}_z": safe_divide(
            F.col(s) - F.col(f"{s}_median"), MAD_TO_SIGMA * F.col(f"{s}_mad")
        )
        for s in SENSORS
    }
    is_outlier = is_true(any_of(F.abs(name) > threshold for name in z_scores))
    return with_baselines.select(
        *READINGS.key, "status", *alias_columns(z_scores)
    ).withColumn("is_outlier", is_outlier)


def _mask_anomalies(sensor: str) -> Column:
    return F.when(~F.col("is_anomaly"), F.col(sensor).cast("double"))


def _with_local_baselines(readings: DataFrame) -> DataFrame:
    """Add ``<sensor>_median`` and ``<sensor>_mad``, processing each group in a single task."""
    group_window = Window.partitionBy(*_GROUP_KEY)
    deviations = {s: F.abs(_mask_anomalies(s) - F.col(f"{s}_median")) for s in SENSORS}
    with_medians = readings.withColumns(
        {
            f"{s}_median": F.median(_mask_anomalies(s)).over(group_window)
            for s in SENSORS
        }
    )
    return with_medians.withColumns(
        {f"{s}_mad": F.median(d).over(group_window) for s, d in deviations.items()}
    )


def _compute_distributed_baselines(readings: DataFrame) -> DataFrame:
    """Compute ``<sensor>_median`` and ``<sensor>_mad`` from histograms, one row per group."""
    sensor_values = F.posexplode(F.array(*map(_mask_anomalies, SENSORS))).alias(
        "_sensor", "value"
    )
    value_counts = histogram(readings.select(*_GROUP_KEY, sensor_values), _BASELINE_KEY)
    midpoint = (F.col("lower") + F.col("upper")) / 2
    medians = middle_values(value_counts, _BASELINE_KEY).select(
        *_BASELINE_KEY, midpoint.alias("median")
    )
    deviations = join_lookup(
        value_counts, medians, keys=_BASELINE_KEY, spread_by="value"
    ).withColumns(
        {"_origin": F.col("value"), "value": F.abs(F.col("value") - F.col("median"))}
    )

    def pivot_sensor(sensor_index: int, statistic: Column) -> Column:
        return F.max(F.when(F.col("_sensor") == sensor_index, statistic))

    return (
        middle_values(deviations, [*_BASELINE_KEY, "median"])
        .groupBy(*_GROUP_KEY)
        .agg(
            *(
                pivot_sensor(i, F.col("median")).alias(f"{s}_median")
                for i, s in enumerate(SENSORS)
            ),
            *(
                pivot_sensor(i, midpoint).alias(f"{s}_mad")
                for i, s in enumerate(SENSORS)
            ),
        )
    )
