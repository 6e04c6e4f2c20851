"""Quality holds for runs of pieces that may have been produced during a sensor fault."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.clock import add_micros
from millwright.functions.columns import is_true
from millwright.operators.asof import asof_join
from millwright.operators.frames import union_all
from millwright.operators.quality import is_reject
from millwright.operators.series import machine_series, with_slice
from millwright.session import materialize


def suspect_piece_holds(
    deltas: DataFrame, episodes: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return one row per run of consecutive fault-affected counter steps, summarizing faults and inspections.

    A step covers the interval (previous counter timestamp, own timestamp]. A counter reset starts
    a new run, since piece numbers start again. Runs with no pieces are dropped.
    """
    faults = materialize(
        episodes.filter(F.col("end_ts") > F.col("start_ts")).select(
            "machine_id", F.col("start_ts").alias("ts"), "end_ts", "anomaly_type"
        )
    )
    holds = materialize(
        _find_fault_affected_runs(deltas, faults).filter(F.col("pieces") > 0)
    )
    hold_lookup = holds.select(
        "machine_id", add_micros("from_ts", 1).alias("ts"), "from_ts", "to_ts"
    )
    faults_and_inspections = union_all(
        [faults, inspections.select("machine_id", "ts", "result")]
    )
    matched_df = asof_join(faults_and_inspections, hold=hold_lookup).filter(
        F.col("ts") <= F.col("hold.to_ts")
    )
    return (
        union_all(
            [
                holds,
                matched_df.select(
                    "machine_id", "hold.from_ts", "anomaly_type", "result"
                ),
            ]
        )
        .groupBy("machine_id", "from_ts")
        .agg(
            F.max("to_ts").alias("to_ts"),
            F.max(F.col("last_piece") - F.col("pieces") + 1).alias("first_piece"),
            F.max("last_piece").alias("last_piece"),
            F.max("pieces").alias("pieces"),
            F.count("anomaly_type").alias("episodes"),
            F.sort_array(F.collect_set("anomaly_type")).alias("fault_types"),
            F.count("result").alias("inspected"),
            F.count_if(is_reject()).alias("rejects"),
        )
    )


def _find_fault_affected_runs(deltas: DataFrame, faults: DataFrame) -> DataFrame:
    """Return the fault-affected runs, each with the ``anomaly_type`` of any fault already active at its start.

    Faults never overlap, so a step is affected if and only if the latest fault ended after the step began.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_began": F.lag("ts").over(window),
            "_earlier": F.lag("fault").over(window),
            "_continues": F.lag("fault.end_ts").over(window)
            > F.lag("ts", 2).over(window),
        }

    series = machine_series("ts")
    step_start = F.col("_began")
    steps = series.with_neighbours(
        asof_join(with_slice(deltas), fault=faults), build_lag_columns, before=2
    )
    is_run_start = F.col("is_restart") | ~is_true(F.col("_continues"))
    affected_steps = steps.filter(F.col("fault.end_ts") > step_start).withColumn(
        "_opened", F.when(is_run_start, step_start)
    )
    initial_fault_type = F.when(
        is_run_start & (F.col("_earlier.end_ts") > step_start),
        F.col("_earlier.anomaly_type"),
    )
    return (
        series.with_previous_max(affected_steps, "_opened_before", F.col("_opened"))
        .groupBy("machine_id", F.coalesce("_opened", "_opened_before").alias("from_ts"))
        .agg(
            F.max("ts").alias("to_ts"),
            F.max_by("cycle_count", "ts").alias("last_piece"),
            F.sum("delta").alias("pieces"),
            F.max(initial_fault_type).alias("anomaly_type"),
        )
    )
