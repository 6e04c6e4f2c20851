"""Detect sensor drift against a baseline period using the population stability index (PSI)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import utc_date
from millwright.functions.numbers import null_to_zero
from millwright.operators.frames import join_lookup
from millwright.operators.medians import histogram, quantile_edges
from millwright.rules import SENSORS
from millwright.session import materialize

DRIFT_LIMIT = 0.25

_BINS = 10
# An empty bin would make the PSI infinite.
_MIN_BIN_SHARE = 0.0001
_GROUP_KEY = ["machine_type", "sensor"]


def input_drift(
    readings: DataFrame,
    machines: DataFrame,
    baseline_end: datetime,
    threshold: float = DRIFT_LIMIT,
) -> DataFrame:
    """Compute the PSI per machine type, sensor and date from ``baseline_end`` on, against all earlier data.

    The bins are the baseline's exact deciles. Without a baseline, ``psi`` and ``has_drifted`` are null.
    Readings are scanned once to build value counts, from which all other results are derived.
    """
    enriched = join_lookup(
        readings, machines.select("machine_id", "machine_type")
    ).select(
        "machine_type",
        F.when(F.col("ts") >= F.lit(baseline_end), utc_date("ts")).alias(
            "reading_date"
        ),
        *(F.col(sensor).cast("double") for sensor in SENSORS),
    )
    values = enriched.unpivot(
        ["machine_type", "reading_date"], list(SENSORS), "sensor", "value"
    )
    counts = materialize(histogram(values, [*_GROUP_KEY, "reading_date"]))
    is_baseline = F.col("reading_date").isNull()
    bin_edges = materialize(
        quantile_edges(
            counts.filter(is_baseline).drop("reading_date"), _GROUP_KEY, _BINS
        )
    )

    total_weight = F.sum("weight")
    value = F.col("value")
    weight = F.col("weight")
    bin_shares = (
        F.sum(F.when(F.col("bin") == n, weight)) / total_weight for n in range(_BINS)
    )
    period_stats = (
        join_lookup(
            counts, bin_edges, "left", _GROUP_KEY, spread_by="value", count=True
        )
        .withColumn(
            "bin",
            sum((F.col("edges")[n] < value).cast("int") for n in range(_BINS - 1)),
        )
        .groupBy(*_GROUP_KEY, "reading_date")
        .agg(
            total_weight.alias("value_count"),
            (F.sum(value * weight) / total_weight).alias("value_mean"),
            F.array(
                *(F.greatest(share, F.lit(_MIN_BIN_SHARE)) for share in bin_shares)
            ).alias("shares"),
        )
    )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * F.ln(actual / expected)

    stats = F.struct("value_count", "value_mean", "shares")
    psi = F.aggregate(
        F.zip_with("shares", "baseline.shares", psi_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        period_stats.withColumn(
            "baseline",
            F.max(F.when(is_baseline, stats)).over(Window.partitionBy(*_GROUP_KEY)),
        )
        .filter(~is_baseline)
        .select(
            *period_stats.drop("shares").columns,
            null_to_zero("baseline.value_count").alias("baseline_count"),
            F.col("baseline.value_mean").alias("baseline_mean"),
            psi.alias("psi"),
            (psi > threshold).alias("has_drifted"),
        )
    )
