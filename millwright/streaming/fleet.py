"""Streaming jobs that maintain tables with one row per machine."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.cleaning import filter_valid_rows
from millwright.operators.fleet import (
    LATEST_VALUE_COLUMNS,
    MACHINE_STATS_SCHEMA,
    fleet_snapshot,
    fleet_summary,
    merge_machine_stats,
    build_statistics_report,
    build_partial_stats,
)
from millwright.operators.frames import union_all
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, Feed
from millwright.session import materialize
from millwright.sources.tables import Table, save
from millwright.streaming.runner import DRAIN, StreamOptions, run_batches


def track_fleet_board(
    raw_events: DataFrame,
    raw_readings: DataFrame,
    output_dir: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert each machine's latest status and reading. Streaming state is one row per machine."""
    snapshot = fleet_snapshot(
        filter_valid_rows(raw_events, EVENTS), filter_valid_rows(raw_readings, READINGS)
    )
    board_table = Table(snapshot.sparkSession, f"{output_dir}/board", snapshot.schema)
    run_batches(
        snapshot,
        output_dir,
        options,
        lambda batch_df, _: board_table.upsert(batch_df, ["machine_id"]),
    )
    return board_table.read()


def track_machine_statistics(
    raw_feeds: Mapping[Feed, DataFrame],
    machines: DataFrame,
    output_dir: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Update the statistics report incrementally and write the fleet summary when the job stops.

    Part counts are cumulative, so replayed inspections must be deduplicated with no time limit. Processed
    inspections are therefore stored in a table rather than in streaming state.
    """
    spark = machines.sparkSession
    partial_stats = build_partial_stats(
        *(filter_valid_rows(raw_feeds[feed], feed) for feed in FEEDS)
    )
    dedup_schema = (
        f"{MACHINE_STATS_SCHEMA}, batch_no bigint, inspection_id string, ts timestamp"
    )
    dedup_table = Table(
        spark, f"{output_dir}/counted", dedup_schema, "event_date", "ts"
    )
    internal_columns = [*LATEST_VALUE_COLUMNS, "batch_no"]
    stats_schema = build_statistics_report(
        dedup_table.read(()), *internal_columns
    ).schema
    stats_table = Table(spark, f"{output_dir}/statistics", stats_schema)
    max_aggs = [
        F.max(name).alias(name)
        for name in partial_stats.columns
        if name not in INSPECTIONS.key
    ]
    is_inspection = F.col(INSPECTIONS.id).isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_no = F.lit(batch_id).cast("long").alias("batch_no")
        is_current_batch = F.col("batch_no") == batch_id
        # Aggregate to one row per inspection, plus one row per machine for all its events and readings.
        batch_stats = materialize(
            batch_df.groupBy(*INSPECTIONS.key).agg(*max_aggs, batch_no)
        )
        dedup_table.append_new(batch_stats.filter(is_inspection), INSPECTIONS.key)
        new_inspections = dedup_table.read(dedup_table.hours_of(batch_stats)).filter(
            is_current_batch
        )
        updates = union_all([batch_stats.filter(~is_inspection), new_inspections])

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            unapplied = merge_machine_stats(updates).join(
                existing_df.filter(is_current_batch), "machine_id", "anti"
            )
            return build_statistics_report(
                merge_machine_stats(union_all([existing_df, unapplied])),
                *LATEST_VALUE_COLUMNS,
                batch_no,
            )

        stats_table.update(merge_updates)

    def add_missing_machines(existing_df: DataFrame) -> DataFrame:
        missing_machines = machines.select("machine_id").join(
            existing_df, "machine_id", "anti"
        )
        initial_stats = merge_machine_stats(
            union_all([dedup_table.read(()), missing_machines])
        )
        return union_all(
            [existing_df, build_statistics_report(initial_stats, *LATEST_VALUE_COLUMNS)]
        )

    stats_table.update(add_missing_machines)
    run_batches(partial_stats, output_dir, options, process_batch, [dedup_table])
    report = stats_table.read().drop(*internal_columns)
    save(fleet_summary(report, machines), f"{output_dir}/fleet_summary")
    return report
