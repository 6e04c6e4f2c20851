"""Jobs that publish, decode, export and validate raw data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.cleaning import normalize
from millwright.operators.frames import union_all
from millwright.operators.validation import find_invalid_events
from millwright.plans.plant import PlantTables
from millwright.rules import PLANT_TIMEZONE
from millwright.schemas import EVENTS, FEEDS, RECORD_KEY, Feed
from millwright.session import materialize, run_concurrently, resolve_work_dir
from millwright.sources import avro, console, drift, exports, folders, topics
from millwright.sources.tables import save


def publish_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every raw event as a keyed JSON record, in one directory per broker topic."""
    records = topics.encode_topics(PlantTables(spark, data_dir).feeds())
    topics_dir = f"{resolve_work_dir(spark, output_dir)}/json_topics"

    # Write topics separately: a partitioned write would make each task buffer and sort its single-topic payloads.
    def publish_topic(topic: str) -> DataFrame:
        saved_df = save(
            records.filter(F.col("topic") == topic).drop("topic"),
            f"{topics_dir}/topic={topic}",
        )
        return saved_df.withColumn("topic", F.lit(topic)).select(*records.columns)

    return union_all(
        run_concurrently(*(partial(publish_topic, topic) for topic in topics.TOPICS))
    )


def publish_avro_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the Avro schemas and conforming events, and quarantine events that violate their schema."""
    work_dir = resolve_work_dir(spark, output_dir)

    def publish_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        folders.write_text(
            spark, f"{work_dir}/avro_schemas/{feed.topic}.avsc", avro.avro_schema(feed)
        )
        records, invalid_df = run_concurrently(
            lambda: save(
                avro.encode_avro_records(raw_df, feed),
                f"{work_dir}/avro_topics/{feed.topic}",
            ),
            lambda: save(
                avro.find_schema_violations(raw_df, feed),
                f"{work_dir}/quarantine/avro/{feed.topic}",
            ),
        )
        return union_all(
            [
                invalid_df.select(*topics.record_header_columns(feed), "failed_field"),
                records,
            ]
        )

    feeds = PlantTables(spark, data_dir).feeds()
    return union_all(
        run_concurrently(*(partial(publish_feed, *entry) for entry in feeds.items()))
    )


def decode_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode broker records into one typed table per topic, quarantining corrupt records and unknown topics."""
    work_dir = resolve_work_dir(spark, output_dir)
    records = PlantTables(spark, data_dir).table("topic_records")
    decoded = materialize(
        topics.decode_records(records.dropDuplicates(RECORD_KEY))
        .withColumn("cause", topics.decode_failure_reason())
        .withColumn("payload", F.when(F.col("cause").isNotNull(), F.col("payload")))
    )

    def save_decoded_feed(feed: Feed) -> DataFrame:
        valid_df = topics.filter_valid_records(decoded, feed).select(
            *RECORD_KEY, "id", *feed.schema.names[1:]
        )
        return save(valid_df, f"{work_dir}/decoded/{feed.table}")

    def save_quarantine() -> DataFrame:
        invalid_df = decoded.dropna(subset="cause").select(*records.columns, "cause")
        saved_df = save(invalid_df, f"{work_dir}/quarantine/undecodable")
        return saved_df.filter(F.col("topic").isin(topics.TOPICS))

    tables = run_concurrently(
        save_quarantine, *(partial(save_decoded_feed, feed) for feed in FEEDS)
    )
    is_corrupt = F.col("cause").isNotNull().alias("is_corrupt")
    return union_all(tables).select(*RECORD_KEY, is_corrupt, *topics.DECODED_COLUMNS)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of each decodable record, deriving it from the content if the producer sent none."""
    records = (
        PlantTables(spark, data_dir).table("topic_records").dropDuplicates(RECORD_KEY)
    )
    return topics.assign_event_ids(topics.decode_records(records))


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, delivery lag and missing offsets per topic, partition and hour."""
    return topics.build_lag_report(PlantTables(spark, data_dir).table("topic_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new fields, missing fields and type mismatches that decoding hides, per topic and day."""
    return drift.detect_schema_drift(
        PlantTables(spark, data_dir).table("topic_records")
    )


def export_topics_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every topic to JSON Lines files for offline use, and return the written lines."""
    records = PlantTables(spark, data_dir).table("topic_records")
    path = exports.export_topics(records, resolve_work_dir(spark, output_dir))
    return exports.read_exported_lines(spark, path)


def validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each event that violates a schema or value rule, and quarantine the full record."""
    invalid_df = find_invalid_events(PlantTables(spark, data_dir).feeds())
    saved_df = save(
        invalid_df, f"{resolve_work_dir(spark, output_dir)}/quarantine/violations"
    )
    return saved_df.select("kind", "id", "machine_id", "event_time", "violations")


def normalize_local_events(
    spark: SparkSession, data_dir: str, zone: str = PLANT_TIMEZONE
) -> DataFrame:
    """Normalize machine events whose local timestamps are mislabelled as UTC, and fill in defaults."""
    return normalize(PlantTables(spark, data_dir).table(EVENTS.table), EVENTS, zone)


def parse_console_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed events from the logs of producers that only write to the console."""
    return console.parse_console_events(
        PlantTables(spark, data_dir).table("console_logs")
    )
