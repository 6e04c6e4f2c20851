"""Normalize events from the four ingestion routes to the raw feed schemas."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import format_timestamp
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS, RECORD_KEY, Feed
from millwright.session import materialize
from millwright.sources.console import parse_console_events
from millwright.sources.exports import decode_lines
from millwright.sources.topics import (
    decode_records,
    extract_feed_rows,
    record_origin,
    decode_failure_reason,
)

# Priority order, highest first, for deduplicating events that arrive through multiple routes.
ROUTES = ("table", "broker", "export", "console")

_CONSOLE_KINDS = {
    EVENTS: ("transition", "cycle"),
    READINGS: ("reading",),
    INSPECTIONS: ("inspection",),
}


class Route(NamedTuple):
    """An ingestion route: its raw rows per feed, deduplication sort columns and unparseable records."""

    name: str
    feeds: Mapping[Feed, DataFrame]
    precedence: tuple[str, ...] = ()
    unreadable: DataFrame | None = None


def broker_route(records: DataFrame) -> Route:
    """Build the route for broker records. Among duplicates, the earliest record takes precedence."""
    decoded = materialize(decode_records(records.dropDuplicates(RECORD_KEY)))
    unreadable = decoded.select(
        decode_failure_reason().alias("cause"), F.col("payload").alias("content")
    )
    feeds = {feed: extract_feed_rows(decoded, feed, record_origin()) for feed in FEEDS}
    return Route("broker", feeds, ("origin",), unreadable.dropna(subset="cause"))


def export_route(lines: DataFrame) -> Route:
    """Build the route for sensor exports. Among duplicates, the first by file name and line takes precedence."""
    decoded = materialize(decode_lines(lines, READINGS).fillna({READINGS.id: ""}))
    unreadable = decoded.select(F.lit("malformed_line"), "corrupt_line").toDF(
        "cause", "content"
    )
    readings = decoded.filter(F.col("corrupt_line").isNull()).drop("corrupt_line")
    return Route(
        "export", {READINGS: readings}, ("file_name", "line_no"), unreadable.dropna()
    )


def console_route(logs: DataFrame) -> Route:
    """Build the route for console logs, taking event IDs from ``log_id`` and times from the log collector."""
    is_cycle = F.col("kind") == "cycle"
    console_events = materialize(parse_console_events(logs)).withColumns(
        {
            "event_time": format_timestamp("logged_at"),
            "event_type": F.when(is_cycle, "cycle_complete").otherwise("status_change"),
            "status": F.when(is_cycle, "running").otherwise(F.col("status")),
            **dict.fromkeys(
                (feed.id for feed in FEEDS), F.format_string("log-%d", "log_id")
            ),
        }
    )

    def select_feed_rows(feed: Feed) -> DataFrame:
        feed_df = console_events.filter(F.col("kind").isin(*_CONSOLE_KINDS[feed]))
        missing_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in feed.schema
            if f.name not in feed_df.columns
        }
        return feed_df.withColumns(missing_columns).select(*feed.schema.names)

    return Route("console", {feed: select_feed_rows(feed) for feed in FEEDS})
