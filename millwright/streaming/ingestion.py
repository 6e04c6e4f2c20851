"""Streaming ingestion into the lake. Rows are deduplicated against stored data, so there is no lateness limit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.lake.layout import Lake
from millwright.lake.loads import load_feed
from millwright.lake.merges import merge_events
from millwright.schemas import FEEDS, RECORD_KEY, Feed
from millwright.sources.topics import extract_ts_and_machine_id
from millwright.streaming.runner import (
    DRAIN,
    LateDataBatcher,
    StreamOptions,
    start_batches,
    await_queries,
)


def ingest_bronze(
    records: DataFrame, lake: Lake, options: StreamOptions = DRAIN
) -> None:
    """Append raw broker records to Bronze, skipping duplicates."""

    def append_to_bronze(batch: DataFrame, _: int) -> None:
        lake.bronze.append_new(batch, RECORD_KEY)

    await_queries(
        start_batches(
            records,
            f"{lake.root}/checkpoints/bronze",
            options,
            append_to_bronze,
            [lake.bronze],
        )
    )


def ingest_feeds(
    raw_streams: Mapping[Feed, DataFrame], lake: Lake, options: StreamOptions = DRAIN
) -> None:
    """Append each feed's valid, deduplicated events to its Silver table, without buffering late events."""

    def start_feed_query(feed: Feed) -> StreamingQuery:
        def process_batch(batch: DataFrame, _: int) -> None:
            load_feed(lake, feed, batch)

        tables_to_compact = [
            lake.silver(feed),
            lake.rejected_rows(feed),
            lake.unmerged_hours(feed),
        ]
        return start_batches(
            raw_streams[feed],
            f"{lake.root}/checkpoints/{feed.table}",
            options,
            process_batch,
            tables_to_compact,
        )

    await_queries(*map(start_feed_query, raw_streams))


def broker_to_gold(
    records: DataFrame, machines: DataFrame, lake: Lake, options: StreamOptions = DRAIN
) -> None:
    """Incrementally update Bronze, Silver, the sensor rollup and Gold from a stream of broker records."""
    merge_batch = partial(merge_events, lake, machines=machines)
    append_to_bronze = partial(lake.bronze.append_new, keys=RECORD_KEY)
    tables_to_compact = [lake.bronze, lake.rejected_records, *map(lake.silver, FEEDS)]
    batcher = LateDataBatcher(
        records,
        f"{lake.root}/waiting/records",
        options,
        merge_batch,
        *extract_ts_and_machine_id(),
    )
    batcher.run(f"{lake.root}/checkpoints/layers", tables_to_compact, append_to_bronze)
