"""Broker records with JSON payloads: encoding, decoding and delivery statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millwright.functions.clock import (
    HOUR,
    bucket_start,
    parse_timestamp,
    seconds_between,
)
from millwright.functions.columns import is_true, map_lookup
from millwright.functions.numbers import floor_div, null_to_zero
from millwright.functions.payloads import parse_payload, payload_field, to_payload
from millwright.operators.frames import union_all
from millwright.operators.series import SLICE, Series
from millwright.rules import ALLOWED_LATENESS_SECONDS
from millwright.schemas import (
    DOUBLE,
    FEEDS,
    RECORD_KEY,
    STRING,
    Feed,
    record,
    wire_name,
)

TOPICS = [feed.topic for feed in FEEDS]

_FIELDS = {field.name: field for feed in FEEDS for field in feed.schema}
_VALUE_FIELDS = [
    f for name, f in _FIELDS.items() if name not in {feed.id for feed in FEEDS}
]
DECODED_COLUMNS = ["id", *(field.name for field in _VALUE_FIELDS)]

# Deduplication keeps the record that sorts first by these fields for each event.
ORIGIN_FIELDS = ("broker_ts", "partition_no", "record_offset")

_ID_DIGITS = 12
_OFFSETS_PER_SLICE = 100_000


def record_header_columns(feed: Feed) -> list[Column]:
    """Return the topic, key and ID columns for a feed. Keying by machine preserves per-machine event order."""
    return [
        F.lit(feed.topic).alias("topic"),
        F.col("machine_id").alias("record_key"),
        F.col(feed.id).alias("id"),
    ]


def encode_topics(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Serialize each raw row as a keyed JSON record. Supports batch and streaming input."""
    return union_all(
        df.select(
            *record_header_columns(feed), to_payload(feed.schema).alias("payload")
        )
        for feed, df in raw_feeds.items()
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``is_corrupt`` and each topic's typed payload fields to batch or streaming records.

    Each payload is parsed once, using the merged schema of all feeds. A field with the wrong type becomes
    null without affecting other fields. Records from unknown topics get null in all added columns.
    """
    topic = F.col("topic")

    def extract_field(field: StructField) -> Column:
        topics_with_field = [
            feed.topic for feed in FEEDS if field in feed.schema.fields
        ]
        return F.when(topic.isin(topics_with_field), payload_field("_payload", field))

    known_topic_payload = F.when(topic.isin(TOPICS), F.col("payload"))
    return records.withColumn(
        "_payload",
        parse_payload(known_topic_payload, StructType(list(_FIELDS.values()))),
    ).select(
        *records.columns,
        F.when(topic.isin(TOPICS), F.col("_payload").isNull()).alias("is_corrupt"),
        F.coalesce(*(extract_field(_FIELDS[feed.id]) for feed in FEEDS)).alias("id"),
        *(extract_field(field).alias(field.name) for field in _VALUE_FIELDS),
    )


def extract_ts_and_machine_id() -> tuple[Column, Column]:
    """Extract the event timestamp and machine ID without validating the payload."""
    event_time, machine_id = (
        F.get_json_object("payload", f"$.{wire_name(n)}")
        for n in ("event_time", "machine_id")
    )
    return parse_timestamp(event_time), machine_id


def record_origin() -> Column:
    """Return the ``origin`` struct: the record's broker timestamp, partition and offset."""
    return F.struct(*ORIGIN_FIELDS).alias("origin")


def decode_failure_reason() -> Column:
    """Return the reason a record could not be decoded into an event, or null on success."""
    is_corrupt = F.col("is_corrupt")
    return F.when(is_corrupt.isNull(), "other_topic").when(
        is_corrupt, "corrupt_payload"
    )


def filter_valid_records(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-corrupt decoded records from the feed's topic."""
    return decoded.filter((F.col("topic") == feed.topic) & ~F.col("is_corrupt"))


def extract_feed_rows(
    decoded: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    """Project a feed's valid records to its raw schema. Null IDs become empty strings."""
    event_id = F.coalesce("id", F.lit("")).alias(feed.id)
    return filter_valid_records(decoded, feed).select(
        event_id, *feed.schema.names[1:], *extra_columns
    )


def assign_event_ids(decoded: DataFrame) -> DataFrame:
    """Fill in missing IDs on valid records with a content hash, so retries get the same ID."""
    # Adding zero normalizes -0.0 to 0.0; they are equal but serialize differently.
    values = (
        (F.col(f.name) + 0.0).alias(f.name) if f.dataType == DOUBLE else f.name
        for f in _VALUE_FIELDS
    )
    content_hash = F.substring(
        F.sha2(F.to_json(F.struct("topic", "id", *values)), 256), 1, _ID_DIGITS
    )
    prefix = map_lookup("topic", {feed.topic: F.lit(feed.id_prefix) for feed in FEEDS})
    is_missing = ~is_true(F.col("id") != "")
    return decoded.filter(~F.col("is_corrupt")).select(
        *RECORD_KEY,
        F.when(is_missing, F.concat(prefix, content_hash))
        .otherwise(F.col("id"))
        .alias("id"),
        is_missing.alias("is_assigned"),
    )


def with_lag(records: DataFrame) -> DataFrame:
    """Add ``lag_s`` (seconds from event time to broker timestamp) and ``is_late``."""
    event_time_schema = record(event_time=STRING)
    known_topic_payload = F.when(F.col("topic").isin(TOPICS), F.col("payload"))
    lag = seconds_between(
        parse_timestamp(payload_field("_payload", event_time_schema[0])), "broker_ts"
    )
    return (
        records.withColumn(
            "_payload", parse_payload(known_topic_payload, event_time_schema)
        )
        .select(*records.columns, lag.alias("lag_s"))
        .withColumn("is_late", is_true(F.col("lag_s") > ALLOWED_LATENESS_SECONDS))
    )


def build_lag_report(records: DataFrame) -> DataFrame:
    """Aggregate throughput, delivery lag and offset gaps by topic, partition and ingest hour."""
    record_metrics = (
        with_lag(records)
        .select(
            *RECORD_KEY,
            "broker_ts",
            "lag_s",
            "is_late",
            F.octet_length("payload").alias("size"),
        )
        .dropDuplicates(RECORD_KEY)
        .withColumn(SLICE, floor_div("record_offset", _OFFSETS_PER_SLICE))
    )
    offset = F.col("record_offset")
    metrics_with_gaps = Series(
        ("topic", "partition_no"), ("record_offset",)
    ).with_neighbours(
        record_metrics,
        lambda window: {"skipped": offset - F.lag(offset).over(window) - 1},
        before=1,
    )
    window_start = bucket_start("broker_ts", HOUR).alias("window_start")
    return metrics_with_gaps.groupBy("topic", "partition_no", window_start).agg(
        F.count("*").alias("records"),
        null_to_zero(F.sum("size")).alias("payload_bytes"),
        null_to_zero(F.sum("skipped")).alias("missing_offsets"),
        F.count("lag_s").alias("timed_records"),
        F.count_if("is_late").alias("late_records"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )
