"""Wear analysis, maintenance forecasting and maintenance scheduling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import (
    HOUR,
    SECOND,
    micros_between,
    add_micros,
    utc_date,
)
from millwright.functions.columns import alias_columns
from millwright.functions.numbers import floor_div, null_to_zero, safe_divide
from millwright.functions.wear import defect_chance, due_hours, failure_chance, wear
from millwright.operators.frames import union_all
from millwright.operators.quality import is_reject, with_operating_hours
from millwright.operators.series import (
    CARRY,
    Series,
    preceding_frame,
    machine_series,
    cumulative_frame,
)
from millwright.operators.spans import aggregate_spans
from millwright.operators.states import (
    duration_us,
    is_failure,
    is_running,
    sum_duration_us_if,
)
from millwright.schemas import READINGS
from millwright.session import materialize

# Forecasts more than ten years ahead get a null due date.
FORECAST_LIMIT_HOURS = 87600


def wear_risk_scores(
    readings: DataFrame, interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS
) -> DataFrame:
    """Compute wear and the nominal defect and failure probabilities for each reading."""
    wear_level = wear(interval_hours=interval_hours)
    return readings.select(*READINGS.key, "operating_hours").withColumns(
        {
            "wear": wear_level,
            "defect_chance": defect_chance(wear_level),
            "failure_chance": failure_chance(wear_level),
        }
    )


def maintenance_due(
    readings: DataFrame,
    wear_threshold: float = rules.MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Return readings taken while a machine was running and due for maintenance.

    ``readings`` must include a ``status`` column.
    """
    overdue_hours = F.col("operating_hours") - due_hours(wear_threshold, interval_hours)
    wear_level = wear(interval_hours=interval_hours)
    return readings.filter(
        is_running() & is_maintenance_due(wear_threshold, interval_hours)
    ).select(
        *READINGS.key,
        "operating_hours",
        wear_level.alias("wear"),
        overdue_hours.alias("overdue_hours"),
    )


def is_maintenance_due(
    wear_threshold: float = rules.MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> Column:
    """Return whether a reading's operating hours have reached the maintenance threshold."""
    return F.col("operating_hours") >= due_hours(wear_threshold, interval_hours)


def with_running_time(intervals: DataFrame) -> DataFrame:
    """Add ``maintenance_no`` and ``running_us``, the running time since that maintenance.

    Cumulative running time is non-decreasing, so the time since the last maintenance is the total
    minus its maximum at any maintenance so far. Both propagate across slices in a single pass.
    """
    series = machine_series("start_ts", "seq")
    cumulative_window = cumulative_frame(series.inside)
    is_maintenance = F.col("status") == "maintenance"
    run_us = F.when(is_running(), duration_us()).otherwise(0)
    slice_run_us = F.sum(run_us).over(cumulative_window)
    slice_reset_us = F.max(F.when(is_maintenance, slice_run_us))

    def aggregate_preceding_slices(slice_window: WindowSpec) -> Column:
        preceding_window = preceding_frame(slice_window)
        preceding_run_us = null_to_zero(F.sum("_run").over(preceding_window))
        return F.struct(
            null_to_zero(F.sum("_services").over(preceding_window)).alias("services"),
            preceding_run_us.alias("run"),
            null_to_zero(
                F.max(preceding_run_us + F.col("_reset")).over(preceding_window)
            ).alias("reset"),
        )

    slice_aggs = {
        "_services": F.count_if(is_maintenance),
        "_run": F.sum(run_us),
        "_reset": slice_reset_us,
    }
    carry = F.col(CARRY)
    run_us_at_reset = F.coalesce(
        carry["run"] + slice_reset_us.over(cumulative_window), carry["reset"]
    )
    return series.with_carry(intervals, slice_aggs, aggregate_preceding_slices).select(
        *intervals.columns,
        (carry["services"] + F.count_if(is_maintenance).over(cumulative_window)).alias(
            "maintenance_no"
        ),
        (carry["run"] + slice_run_us - run_us_at_reset).alias("running_us"),
    )


def hours_since_maintenance(intervals: DataFrame) -> DataFrame:
    """Compute running hours since the last maintenance at each interval's end, using statuses only."""
    running_hours = (F.col("running_us") / HOUR).alias("running_hours")
    return with_running_time(intervals).select(
        "machine_id", "seq", "status", "end_ts", "maintenance_no", running_hours
    )


def maintenance_forecast(
    readings: DataFrame,
    intervals: DataFrame,
    wear_threshold: float = rules.MAINTENANCE_WEAR_THRESHOLD,
    interval_hours: float = rules.MAINTENANCE_INTERVAL_HOURS,
) -> DataFrame:
    """Forecast when each machine is due for maintenance, assuming its historical utilization.

    Duplicate readings do not affect the result.
    """
    latest_readings = (
        readings.filter(F.col("operating_hours").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(F.struct("ts", "metric_id", "operating_hours")).alias("_latest"))
        .select(
            "machine_id", F.col("_latest.ts").alias("as_of"), "_latest.operating_hours"
        )
    )
    utilization = intervals.groupBy("machine_id").agg(
        safe_divide(sum_duration_us_if(is_running()), F.sum(duration_us())).alias(
            "running_share"
        )
    )
    remaining_hours = F.greatest(
        F.lit(0.0), due_hours(wear_threshold, interval_hours) - F.col("operating_hours")
    )
    due_in_hours = F.when(remaining_hours == 0, 0.0).otherwise(
        safe_divide(remaining_hours, "running_share")
    )
    due_ts = add_micros("as_of", F.round(due_in_hours * HOUR).try_cast("long"))
    return latest_readings.join(utilization, "machine_id", "left").select(
        *latest_readings.columns,
        remaining_hours.alias("hours_left"),
        "running_share",
        due_in_hours.alias("due_in_hours"),
        F.when(due_in_hours <= FORECAST_LIMIT_HOURS, utc_date(due_ts)).alias(
            "due_date"
        ),
    )


def maintenance_schedule(
    forecast: DataFrame,
    machines: DataFrame,
    duration_hours: float = rules.MAINTENANCE_DURATION_HOURS,
    earliest_start: datetime | None = None,
) -> DataFrame:
    """Assign maintenance slots in order of due time, assuming one crew per line.

    No slot starts before ``earliest_start``, which defaults to the machines' latest ``as_of``. A
    slot starts once the machine is due and the crew is free. Subtracting the total duration of the
    preceding slots from each due time reduces this recurrence to a running maximum.
    """
    due_in_us = (
        floor_div(F.round(F.col("due_in_hours") * (HOUR // 1000)).cast("long"), 1000)
        * SECOND
    )
    due_machines = materialize(
        forecast.filter(F.col("due_date").isNotNull())
        .join(
            machines.select("machine_id", F.struct("line_name").alias("_line")),
            "machine_id",
        )
        .select(
            "machine_id",
            "_line",
            "as_of",
            add_micros("as_of", due_in_us).alias("due_ts"),
        )
    )
    earliest_start_us = F.lit(
        due_machines.agg(
            F.unix_micros(F.lit(earliest_start) if earliest_start else F.max("as_of"))
        ).first()[0]
    )
    queue = Series(("_line",), ("due_ts", "machine_id"))
    slot_us = round(duration_hours * HOUR)
    offset_us = (F.col("place") - 1) * slot_us
    adjusted_due_us = F.unix_micros("due_ts") - offset_us
    start_ts = F.timestamp_micros(
        F.greatest(earliest_start_us, adjusted_due_us, "_latest") + offset_us
    )
    return queue.with_previous_max(
        queue.with_row_number(due_machines, "place"), "_latest", adjusted_due_us
    ).select(
        "machine_id",
        "_line.line_name",
        F.col("place").cast("int"),
        "due_ts",
        start_ts.alias("start_ts"),
        add_micros(start_ts, slot_us).alias("end_ts"),
        (micros_between("due_ts", start_ts) / HOUR).alias("wait_hours"),
    )


def maintenance_effect(
    intervals: DataFrame, readings: DataFrame, window_hours: int = 8
) -> DataFrame:
    """Compare readings taken while running before and after each completed maintenance.

    ``readings`` must include a ``status`` column.
    """
    completed_maintenance = intervals.filter(
        (F.col("status") == "maintenance") & ~F.col("is_open")
    ).select("machine_id", "seq", "start_ts", "end_ts", "is_repair")
    is_after = F.col("_is_after")
    hours_reading = F.when(
        F.col("operating_hours").isNotNull(),
        F.struct("ts", "metric_id", "operating_hours"),
    )
    measures = {
        "_first_age": (F.min, hours_reading),
        "_last_age": (F.max, hours_reading),
    }
    comparison_aggs = {}
    for sensor in ("temperature", "vibration"):
        measures[f"_{sensor}_sum"] = (F.sum, F.col(sensor))
        measures[f"_{sensor}_count"] = (F.sum, F.col(sensor).isNotNull().cast("int"))
        mean = safe_divide(f"_{sensor}_sum", f"_{sensor}_count")
        comparison_aggs[f"{sensor}_before"] = F.max(F.when(~is_after, mean))
        comparison_aggs[f"{sensor}_after"] = F.max(F.when(is_after, mean))
    comparison_aggs["hours_before"] = F.max(
        F.when(~is_after, F.col("_last_age.operating_hours"))
    )
    comparison_aggs["hours_after"] = F.max(
        F.when(is_after, F.col("_first_age.operating_hours"))
    )

    period_stats = aggregate_spans(
        completed_maintenance.withColumn("_is_after", F.explode(F.lit([False, True]))),
        readings.filter(is_running()),
        keys=["machine_id", "seq", "_is_after"],
        start=F.when(is_after, F.col("end_ts")).otherwise(
            add_micros("start_ts", -window_hours * HOUR)
        ),
        length=window_hours * HOUR,
        measures=measures,
    )
    return (
        period_stats.groupBy(*completed_maintenance.columns)
        .agg(*alias_columns(comparison_aggs))
        .withColumn("was_reset", F.col("hours_after") < F.col("hours_before"))
    )


def degradation_trend(
    labelled_readings: DataFrame,
    readings: DataFrame,
    inspections: DataFrame,
    machines: DataFrame,
) -> DataFrame:
    """Fit per-machine linear regressions of temperature, vibration and yield on operating hours.

    ``labelled_readings`` must include ``status`` and ``is_anomaly``. Only non-anomalous readings
    taken while running are used, since the others would mask the slow drift.
    """
    sensor_points = labelled_readings.filter(
        is_running() & ~F.col("is_anomaly")
    ).unpivot(
        ["machine_id", "operating_hours"], ["temperature", "vibration"], "measure", "y"
    )
    yield_points = inspections.select(
        "machine_id",
        "ts",
        F.lit("yield").alias("measure"),
        (~is_reject()).cast("double").alias("y"),
    )
    x, y = F.col("operating_hours"), F.col("y")
    regression_aggs = {
        "points": F.count("*"),
        "slope": F.regr_slope(y, x),
        "intercept": F.regr_intercept(y, x),
        "r2": F.when(F.min(y) < F.max(y), F.regr_r2(y, x)),
    }
    declared_slope = (
        F.when(
            F.col("measure") == "temperature",
            F.col("degradation.temperature_increase_rate"),
        )
        .when(
            F.col("measure") == "vibration",
            F.col("degradation.vibration_increase_rate"),
        )
        .otherwise(-F.col("degradation.quality_degradation_rate"))
    )
    return (
        union_all([sensor_points, with_operating_hours(yield_points, readings)])
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("machine_id", "measure")
        .agg(
            (F.min(x) < F.max(x)).alias("_has_spread"), *alias_columns(regression_aggs)
        )
        .filter("_has_spread")
        .join(machines, "machine_id")
        .select(
            "machine_id",
            "measure",
            *regression_aggs,
            declared_slope.alias("declared_slope"),
        )
    )


def maintenance_interval_costs(
    readings: DataFrame, intervals: DataFrame, machines: DataFrame, step_hours: int = 24
) -> DataFrame:
    """Rank maintenance intervals per machine type by expected downtime per running hour.

    Candidates are the multiples of ``step_hours`` up to the current interval. Failure rates are
    estimated in operating-hour bins of that width. A longer interval trades less planned
    maintenance for more failures.
    """
    num_bins = rules.MAINTENANCE_INTERVAL_HOURS // step_hours
    candidates = (
        machines.groupBy("machine_type")
        .agg(F.avg("mttr_hours").alias("_repair_hours"))
        .withColumn("_bin", F.explode(F.lit(list(range(num_bins)))))
    )
    failure_rates = (
        _exposure_and_failures(readings, intervals)
        .filter(
            (F.col("operating_hours") >= 0)
            & (F.col("operating_hours") < num_bins * step_hours)
        )
        .groupBy(
            "machine_id", F.floor(F.col("operating_hours") / step_hours).alias("_bin")
        )
        .agg(
            F.sum("_exposure").alias("_exposure"), F.count("_failed").alias("_failures")
        )
        .join(machines.select("machine_id", "machine_type"), "machine_id")
        .groupBy("machine_type", "_bin")
        .agg(
            safe_divide(step_hours * F.sum("_failures"), F.sum("_exposure")).alias(
                "_per_bin"
            )
        )
    )
    type_window = Window.partitionBy("machine_type")
    expected_failures = null_to_zero(
        F.sum("_per_bin").over(cumulative_frame(type_window.orderBy("_bin")))
    )
    expected_repair_hours = F.col("expected_failures") * F.col("_repair_hours")
    downtime_per_hour = (
        rules.MAINTENANCE_DURATION_HOURS + expected_repair_hours
    ) / F.col("interval_hours")
    rank = F.row_number().over(
        type_window.orderBy("downtime_per_hour", "interval_hours")
    )
    return (
        candidates.join(failure_rates, ["machine_type", "_bin"], "left")
        .withColumns(
            {
                "interval_hours": (F.col("_bin") + 1) * step_hours,
                "expected_failures": expected_failures,
            }
        )
        .select(
            "machine_type",
            "interval_hours",
            "expected_failures",
            downtime_per_hour.alias("downtime_per_hour"),
        )
        .withColumn("place", rank)
    )


def _exposure_and_failures(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Union positive operating-hour deltas (``_exposure``) with failures (``_failed``).

    Each row includes the machine's ``operating_hours`` at that time.
    """
    hours_readings = readings.filter(F.col("operating_hours").isNotNull()).select(
        *READINGS.key, "operating_hours"
    )
    exposures = machine_series("ts", "metric_id").with_neighbours(
        hours_readings,
        lambda window: {
            "_exposure": F.col("operating_hours")
            - F.lag("operating_hours").over(window)
        },
        before=1,
    )
    failures = intervals.filter(is_failure()).select(
        "machine_id", F.col("start_ts").alias("ts"), F.lit(True).alias("_failed")
    )
    return union_all(
        [
            exposures.filter(F.col("_exposure") > 0),
            with_operating_hours(failures, hours_readings),
        ]
    )
