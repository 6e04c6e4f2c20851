"""Recompute OEE incrementally without scanning the full history.

Status and counter values carry forward indefinitely, so an hour cannot be computed from its own rows
alone. Only a few earlier rows are needed, however: the latest event for each status, which also
distinguishes repairs from planned maintenance, and the latest counter value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.clock import (
    ALL_HOURS,
    HOUR,
    Hours,
    bucket_index,
    last_hour_start,
)
from millwright.operators.frames import join_lookup
from millwright.operators.production import SIGNAL_SCHEMA
from millwright.session import materialize
from millwright.sources.tables import Table, collect_distinct_hours


def get_closing_signals(signals: DataFrame, *periods: Column) -> DataFrame:
    """Return the signals per machine and period that are needed to carry state forward.

    The period's latest signal is always included, so the result also shows when a machine was active.
    """
    return _get_latest_per_role(signals, *periods).drop("role")


class SignalHistory:
    """Stored production signals, read through ``signals_in``, and a table of hourly closing signals.

    Closing signals are partitioned by the date on which a later signal with the same role supersedes
    them, or by the maximum date while still current. The partitions from any date onward therefore
    contain all state carried over from earlier dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, signals_in: Callable[[Hours], DataFrame]
    ):
        schema = f"{SIGNAL_SCHEMA}, role string, superseded_ts timestamp"
        self.closings = Table(
            spark, path, schema, "superseded_date", "superseded_ts", hourly=False
        )
        self.signals_in = signals_in

    def close_hours(self, hours: Hours = ALL_HOURS) -> None:
        """Refresh the closing signals after the signals in the given hours have changed."""
        hour = bucket_index("ts", HOUR)
        new_closings = _get_latest_per_role(self.signals_in(hours), hour)
        next_ts = F.lead("ts").over(
            Window.partitionBy("machine_id", "role").orderBy("ts")
        )
        validity_columns = {"superseded_ts": F.coalesce(next_ts, last_hour_start())}

        def merge_closings(existing: DataFrame) -> DataFrame:
            retained = existing.filter(~hour.isin(*hours)).drop(*validity_columns)
            return retained.unionByName(new_closings).withColumns(validity_columns)

        if hours == ALL_HOURS:
            self.closings.replace(new_closings.withColumns(validity_columns))
        else:
            self.closings.update(merge_closings, _hours_from_first_date(hours))

    def replay(
        self,
        new_signals: DataFrame,
        add_restart_ts: Callable[[DataFrame], DataFrame],
        stale_hours: Hours = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Refresh the closing signals and determine what to recompute after ``new_signals`` are stored.

        Each machine is affected from its ``changed_ts``: the last machine event before its earliest new
        signal, or that signal itself if there is none. ``add_restart_ts`` adds ``restart_ts``, the start
        of the first affected bucket. ``stale_hours`` lists additional hours whose signals have changed.

        Returns the signals needed for exact results from ``restart_ts`` onward, and the restart rows
        of the affected machines.
        """
        hours = collect_distinct_hours(new_signals).union(stale_hours)
        self.close_hours(hours)

        earliest = materialize(
            new_signals.groupBy("machine_id").agg(F.min("ts").alias("_first"))
        )
        is_prior = ~F.col("is_inspection") & (F.col("ts") < F.col("_first"))
        changed_ts = F.coalesce(
            F.max(F.when(is_prior, F.col("ts"))), F.min("_first")
        ).alias("changed_ts")
        candidates = self.signals_in(hours).unionByName(
            self._closings_in(_hours_from_first_date(hours))
        )
        changes = (
            join_lookup(candidates, earliest, count=True)
            .groupBy("machine_id")
            .agg(changed_ts)
        )
        restarts = materialize(add_restart_ts(changes))

        is_past = F.col("ts") < F.col("restart_ts")
        restart_times = restarts.select("machine_id", "restart_ts")
        closings = self._closings_in(
            self.closings.hours_from(restart_times, "restart_ts")
        )
        active_hours = collect_distinct_hours(
            closings.join(restart_times, "machine_id").filter(~is_past)
        )
        signals = join_lookup(
            self.signals_in(active_hours).unionByName(closings),
            restart_times,
            count=True,
        )
        replay_signals = get_closing_signals(signals.filter(is_past)).unionByName(
            signals.filter(~is_past)
        )
        return replay_signals.drop("restart_ts"), restarts

    def _closings_in(self, hours: Hours) -> DataFrame:
        return self.closings.read(hours).drop("role", "superseded_ts")


def _hours_from_first_date(hours: Hours) -> range:
    """Return all epoch hours from the start of the earliest date in ``hours`` onward."""
    return range(min(hours, default=ALL_HOURS.stop) // 24 * 24, ALL_HOURS.stop)


def _get_latest_per_role(signals: DataFrame, *periods: Column) -> DataFrame:
    kind = F.coalesce("status", F.lit("inspection"))
    roles = F.when(F.col("counter").isNull(), F.array(kind)).otherwise(
        F.array(kind, F.lit("counter"))
    )
    sort_key = F.struct(
        "ts", F.when(F.col("role") == "counter", F.col("counter")), "id"
    )
    return (
        signals.withColumn("role", F.explode(roles))
        .groupBy("machine_id", "role", *periods)
        .agg(F.max_by(F.struct(*signals.columns), sort_key).alias("_last"))
        .select("_last.*", "role")
    )
