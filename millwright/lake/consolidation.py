"""Rebuild a lake from the events of all ingestion routes so that it covers the whole plant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import ALL_HOURS
from millwright.lake.layout import Lake
from millwright.lake.loads import build_daily_intervals
from millwright.operators.cleaning import filter_valid_rows, rejected_rows
from millwright.operators.frames import first_per_key, union_all
from millwright.operators.oee import oee_by_shift
from millwright.operators.rollups import sensor_rollup
from millwright.operators.shards import keys_with_shard, repartition_by_shard
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, Feed
from millwright.session import run_concurrently
from millwright.sources.routes import ROUTES, Route


def consolidate(lake: Lake, routes: Sequence[Route], machines: DataFrame) -> None:
    """Overwrite Silver with valid events deduplicated by route priority, and rebuild all derived tables."""

    def rebuild_feed(feed: Feed) -> None:
        table = lake.silver(feed)
        feed_routes = [route for route in routes if feed in route.feeds]
        valid_dfs = (
            filter_valid_rows(r.feeds[feed], feed).withColumn("route", F.lit(r.name))
            for r in feed_routes
        )
        route_priority = F.array_position(F.lit(list(ROUTES)), F.col("route"))
        tiebreakers = (name for route in feed_routes for name in route.precedence)
        sharded = repartition_by_shard(union_all([table.read(()), *valid_dfs]))
        table.replace(
            first_per_key(
                sharded,
                keys_with_shard(sharded, feed.key),
                route_priority,
                *tiebreakers
            )
        )

    def rebuild_readings() -> None:
        rebuild_feed(READINGS)
        lake.sensor_rollup.replace(
            sensor_rollup(repartition_by_shard(lake.silver(READINGS).read()))
        )

    def rebuild_production() -> None:
        run_concurrently(
            lambda: rebuild_feed(EVENTS), lambda: rebuild_feed(INSPECTIONS)
        )
        signals = lake.history.signals_in(ALL_HOURS)
        run_concurrently(
            lake.history.close_hours,
            lambda: lake.state_intervals.replace(build_daily_intervals(signals)),
            lambda: lake.gold.replace(oee_by_shift(signals, machines)),
        )

    def rebuild_quarantine() -> None:
        table = lake.rejected_by_route
        table.replace(union_all([table.read(()), *map(_unusable, routes)]))

    run_concurrently(rebuild_readings, rebuild_production, rebuild_quarantine)
    for feed in FEEDS:
        lake.unmerged_hours(feed).clear()


def _unusable(route: Route) -> DataFrame:
    invalid_dfs = [
        rejected_rows(df, feed).select(
            "cause", F.to_json(F.struct(*df.columns)).alias("content")
        )
        for feed, df in route.feeds.items()
    ]
    unreadable_dfs = [] if route.unreadable is None else [route.unreadable]
    return union_all(invalid_dfs + unreadable_dfs).withColumn(
        "route", F.lit(route.name)
    )
