"""Backtesting of candidate warning thresholds against historical data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import MINUTE, seconds_between, add_micros
from millwright.functions.columns import any_of, is_true, alias_columns
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.asof import asof_join
from millwright.operators.frames import join_lookup, union_all
from millwright.operators.spans import aggregate_spans
from millwright.operators.states import is_failure, is_running, status_lookup
from millwright.rules import WARNING_SHARES
from millwright.schemas import READINGS
from millwright.session import materialize

CANDIDATE_PERCENTS = tuple(range(50, 101, 5))


def threshold_backtest(
    readings: DataFrame,
    events: DataFrame,
    intervals: DataFrame,
    machines: DataFrame,
    percents: Sequence[int] = CANDIDATE_PERCENTS,
    lookback_minutes: int = 60,
) -> DataFrame:
    """Evaluate how well each threshold, as a percentage of the limit, predicts stops per machine type.

    A running machine's reading raises an alert at or above the threshold, and predicts any unplanned stop
    within the next ``lookback_minutes``. The best threshold has the highest F1 score, with ties going to
    the highest threshold. Candidates are kept as columns until the final step, so more candidates add no
    intermediate rows. Duplicate readings do not affect the result.
    """
    candidates = {
        f"_{sensor}_{pct}": (sensor, pct)
        for sensor, pct in product(WARNING_SHARES, percents)
    }
    conditions = {
        name: F.col(s) >= pct / 100 * F.col(f"max_{s}")
        for name, (s, pct) in candidates.items()
    }
    limits = machines.select(
        "machine_id", "machine_type", *(f"max_{sensor}" for sensor in WARNING_SHARES)
    )
    failures = intervals.filter(is_failure()).select("machine_id", "seq", "start_ts")
    stops = materialize(
        join_lookup(failures, limits.select(*limits.columns[:2]), spread_by="seq")
    )
    lookback_start = add_micros("start_ts", -lookback_minutes * MINUTE)

    # A reading that reaches any threshold also reaches the lowest or the highest candidate.
    boundary_candidates = (
        name
        for name, (_, pct) in candidates.items()
        if pct in (min(percents), max(percents))
    )
    upcoming_stops = stops.select("machine_id", lookback_start.alias("ts"), "start_ts")
    past_stops = stops.select("machine_id", F.col("start_ts").alias("ts"))
    statuses = status_lookup(events)
    enriched = asof_join(
        readings,
        row_id=READINGS.id,
        report=statuses,
        stop=upcoming_stops,
        last=past_stops,
    )
    # A machine's alerts predict the same stops until a lookback window starts or ends, so aggregate them to one row.
    segment_keys = {"_next": F.col("stop.start_ts"), "_last": F.col("last.ts")}
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    first_alert_times = {
        f"{name}_at": F.min(F.when(condition, F.col("ts")))
        for name, condition in conditions.items()
    }
    alerts = materialize(
        join_lookup(enriched.filter(is_running("report.status")), limits)
        .filter(any_of(map(conditions.get, boundary_candidates)))
        .groupBy("machine_id", "machine_type", *alias_columns(segment_keys))
        .agg(
            F.min("ts").alias("ts"),
            *alias_columns(counts),
            *alias_columns(first_alert_times),
        )
        .withColumn("_announces", F.col("_next") > F.col("ts"))
        .drop(*segment_keys)
    )
    measures = {f"{name}_first": (F.min, F.col(f"{name}_at")) for name in candidates}
    stop_alerts = aggregate_spans(
        stops,
        alerts,
        ["machine_id", "seq"],
        lookback_start,
        lookback_minutes * MINUTE,
        measures,
    )

    def build_metrics(name: str) -> Column:
        sensor, pct = candidates[name]
        n_alerts = null_to_zero(F.sum(name))
        n_true = null_to_zero(F.sum(F.when(F.col("_announces"), F.col(name))))
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.lit(pct).alias("threshold_pct"),
            n_alerts.alias("alerts"),
            n_true.alias("true_alerts"),
            F.count("seq").alias("stops"),
            F.count(f"{name}_first").alias("caught_stops"),
            safe_divide(n_true, n_alerts).alias("precision"),
            safe_divide(F.count(f"{name}_first"), F.count("seq")).alias("recall"),
            F.avg(seconds_between(f"{name}_first", "start_ts")).alias("mean_notice_s"),
        )

    precision = F.col("precision")
    recall = F.col("recall")
    f1_score = F.round(safe_divide(2 * precision * recall, precision + recall), 9)
    rank_window = Window.partitionBy("machine_type", "sensor").orderBy(
        f1_score.desc(), F.desc("threshold_pct")
    )
    return (
        union_all([alerts, stop_alerts, machines.select("machine_type")])
        .groupBy("machine_type")
        .agg(F.array(*map(build_metrics, candidates)).alias("_outcomes"))
        .select("machine_type", F.inline_outer("_outcomes"))
        .withColumn(
            "is_best", is_true(f1_score > 0) & (F.row_number().over(rank_window) == 1)
        )
    )
