"""Weibull life distributions of the running time between failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR
from millwright.functions.columns import is_true
from millwright.functions.numbers import safe_divide
from millwright.operators.frames import join_lookup
from millwright.operators.series import machine_series
from millwright.operators.states import is_failure, is_running, sum_duration_us_if
from millwright.session import materialize

# The standard deviation of the log of a Weibull variable is this constant divided by the shape.
_GUMBEL_STDDEV = 1.2825498301618641
# Halley's method converges cubically: after a relative step this small, the error is below 1e-12.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


def compute_survival_times(intervals: DataFrame) -> DataFrame:
    """Return each machine's running times between failures. Time after the last failure is right-censored."""
    run_or_failure_df = intervals.filter(is_running() | is_failure())
    failure_flag = is_failure().cast("int")
    return (
        machine_series("start_ts", "seq")
        .with_running_sum(run_or_failure_df, "_stops", failure_flag)
        .groupBy("machine_id", (F.col("_stops") - failure_flag).alias("spell_no"))
        .agg(
            sum_duration_us_if(is_running()).alias("run_us"),
            F.bool_or(is_failure()).alias("failed"),
        )
        .filter(F.col("run_us") > 0)
    )


def failure_life_fit(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Fit the Weibull shape and scale per machine type by maximum likelihood, including censored times.

    The shape is the root of the profile likelihood's score. Each iteration updates all types in one
    distributed aggregation, so no type's survival times are ever collected in one place.
    """
    machine_types = machines.select("machine_id", "machine_type")
    survival_times = materialize(
        join_lookup(
            compute_survival_times(intervals), machine_types, spread_by="spell_no"
        )
    )
    fits = materialize(_estimate_initial_shape(survival_times))
    for _ in range(_MAX_ITERATIONS):
        fits = materialize(_apply_halley_step(fits, survival_times))
        if fits.filter("is_moving").isEmpty():
            return fits.select(
                "machine_type", "failures", "censored", "shape", "scale_hours"
            )
    raise RuntimeError(f"The Weibull fit did not converge in {_MAX_ITERATIONS} passes")


def _estimate_initial_shape(survival_times: DataFrame) -> DataFrame:
    """Return counts and a method-of-moments shape estimate, which requires two distinct failure times."""
    time_to_failure_us = F.when(F.col("failed"), F.col("run_us"))
    can_fit = is_true(F.min(time_to_failure_us) < F.max(time_to_failure_us))
    initial_shape = safe_divide(
        F.lit(_GUMBEL_STDDEV), F.stddev_pop(F.log(time_to_failure_us)), empty=1
    )
    return survival_times.groupBy("machine_type").agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("censored"),
        F.max("run_us").alias("longest_us"),
        F.when(can_fit, initial_shape).alias("shape"),
        F.lit(None).cast("double").alias("scale_hours"),
        F.lit(0.0).alias("low"),
        F.lit(float("inf")).alias("high"),
        can_fit.alias("is_moving"),
    )


def _apply_halley_step(fits: DataFrame, survival_times: DataFrame) -> DataFrame:
    """Apply one step of Halley's method, falling back to bisection if it leaves the root's shrinking bracket."""
    shape = F.col("shape")
    longest_us = F.col("longest_us")
    # Normalize by the longest survival time so that powers stay within (0, 1] however large the shape gets.
    log_time = F.log1p((F.col("run_us") - longest_us) / longest_us)
    weight = F.exp(shape * log_time)
    unconverged_fits = fits.filter("is_moving").select(
        "machine_type", "shape", "longest_us"
    )
    moments = (
        join_lookup(
            survival_times,
            unconverged_fits,
            keys=["machine_type"],
            spread_by="run_us",
            count=True,
        )
        .groupBy("machine_type")
        .agg(
            F.sum(weight).alias("mass"),
            F.avg(F.when(F.col("failed"), log_time)).alias("failed_mean"),
            *(
                (F.sum(weight * log_time**n) / F.sum(weight)).alias(f"m{n}")
                for n in (1, 2, 3)
            ),
        )
    )

    m1, m2, m3 = F.col("m1"), F.col("m2"), F.col("m3")
    variance = m2 - m1**2
    score = m1 - 1 / shape - F.col("failed_mean")
    slope = variance + shape**-2
    curvature = m3 - 3 * m1 * m2 + 2 * m1**3 - 2 * shape**-3
    # The score increases with the shape and is negative below -1 / failed_mean.
    low = F.greatest("low", F.when(score < 0, shape), -1 / F.col("failed_mean"))
    high = F.least("high", F.when(score > 0, shape))
    proposal = shape - safe_divide(2 * score * slope, 2 * slope**2 - score * curvature)
    next_fits = (
        fits.join(moments, "machine_type", "left")
        .withColumns({"low": low, "high": high, "proposal": proposal})
        .withColumn(
            "is_accepted",
            is_true(F.col("proposal").between(F.col("low"), F.col("high"))),
        )
        .withColumn(
            "next",
            F.when(F.col("is_accepted"), F.col("proposal")).otherwise(
                _bisect_bracket()
            ),
        )
    )

    step = F.col("next") - shape
    log_mass = (
        F.log(F.col("mass") / F.col("failures")) + m1 * step + variance * step**2 / 2
    )
    has_converged = F.abs(step) <= shape * F.when(
        F.col("is_accepted"), _CONVERGENCE_TOLERANCE
    ).otherwise(1e-13)
    updates = {
        "shape": F.col("next"),
        "scale_hours": longest_us / HOUR * F.exp(log_mass / F.col("next")),
        "is_moving": ~has_converged,
    }
    return next_fits.withColumns(
        {
            name: F.when(F.col("is_moving"), new_value).otherwise(F.col(name))
            for name, new_value in updates.items()
        }
    ).select(*fits.columns)


def _bisect_bracket() -> Column:
    """Return the bracket's geometric midpoint, or four times its lower bound while it has no upper bound."""
    low, high = F.col("low"), F.col("high")
    return F.when(high < float("inf"), F.sqrt(low * high)).otherwise(4 * low)
