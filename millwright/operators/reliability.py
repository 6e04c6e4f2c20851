"""Reliability metrics: MTBF, MTTR, uptime and expected time to failure."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import HOUR
from millwright.functions.numbers import null_to_zero, safe_divide
from millwright.operators.states import (
    duration_us,
    is_failure,
    is_running,
    is_scheduled,
    sum_duration_us_if,
)
from millwright.operators.transitions import transition_totals
from millwright.rules import STATUSES


def reliability_vs_targets(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Compare mean time between failures, mean time to repair and uptime with registry targets.

    An outage is a failure plus the subsequent repair, and is counted once both have ended. Only a
    machine's last outage can have an unfinished repair, so failures need not be joined to repairs.
    """
    has_ended = ~F.col("is_open")
    has_open_repair = F.bool_or(F.col("is_open") & F.col("is_repair"))
    last_failure_us = F.max_by(duration_us(), F.when(is_failure(), F.col("seq")))
    outage_count = F.count_if(is_failure() & has_ended) - has_open_repair.cast("int")
    closed_downtime_us = sum_duration_us_if(
        (is_failure() | F.col("is_repair")) & has_ended
    )
    outage_us = closed_downtime_us - null_to_zero(
        F.when(has_open_repair, last_failure_us)
    )
    observed = intervals.groupBy("machine_id").agg(
        F.count_if(is_failure()).alias("failures"),
        safe_divide(
            sum_duration_us_if(is_running()) / HOUR, F.count_if(is_failure())
        ).alias("mtbf_hours"),
        safe_divide(outage_us / HOUR, outage_count).alias("mttr_hours"),
        safe_divide(
            sum_duration_us_if(is_running()), sum_duration_us_if(is_scheduled())
        ).alias("uptime"),
    )
    target = F.struct("mtbf_hours", "mttr_hours", "base_uptime").alias("_target")
    return observed.join(
        machines.select("machine_id", target), "machine_id", "left"
    ).select(
        *observed.columns,
        safe_divide("mtbf_hours", "_target.mtbf_hours").alias("mtbf_vs_target"),
        safe_divide("mttr_hours", "_target.mttr_hours").alias("mttr_vs_target"),
        safe_divide("uptime", "_target.base_uptime").alias("uptime_vs_target"),
    )


def expected_time_to_failure(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the expected hours from entering each status to the next failure, per machine type.

    Observed transitions form a Markov chain with failure as the absorbing state. Spark aggregates
    each type's history to at most 64 rows, from which the hitting times are solved exactly. The
    result is null if the chain can reach a state from which failure is unreachable.
    """
    status_to_index = {status: index for index, status in enumerate(STATUSES)}
    num_states = len(status_to_index)
    failure_index = status_to_index["unplanned_downtime"]

    def solve_hitting_times(totals: pd.DataFrame) -> pd.DataFrame:
        source, target = (
            totals[name].map(status_to_index).to_numpy()
            for name in ("status", "next_status")
        )
        transition_counts = totals["stays"].to_numpy()
        exit_counts = np.bincount(source, transition_counts, num_states)
        transition_matrix = np.zeros((num_states, num_states))
        transition_matrix[source, target] = transition_counts / exit_counts[source]
        reachable = (
            np.linalg.matrix_power(
                np.eye(num_states) + (transition_matrix > 0), num_states
            )
            > 0
        )
        is_solvable = ~(reachable & ~reachable[:, failure_index]).any(axis=1) & (
            exit_counts > 0
        )
        solvable_states = np.flatnonzero(is_solvable)
        mean_dwell_hours = (
            np.bincount(source, totals["hours"], num_states)[solvable_states]
            / exit_counts[solvable_states]
        )
        hitting_times = np.full(num_states, np.nan)
        hitting_times[solvable_states] = np.linalg.solve(
            np.eye(len(solvable_states))
            - transition_matrix[np.ix_(solvable_states, solvable_states)],
            mean_dwell_hours,
        )
        result = totals.assign(hours_to_failure=hitting_times[source]).drop_duplicates(
            "status"
        )
        return result[["machine_type", "status", "hours_to_failure"]]

    return (
        transition_totals(intervals, machines)
        .where(F.col("next_status").isNotNull() & ~is_failure())
        .groupBy("machine_type")
        .applyInPandas(
            solve_hitting_times,
            "machine_type string, status string, hours_to_failure double",
        )
    )
