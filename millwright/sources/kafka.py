"""Kafka source and sink for broker records. Reading and writing require Spark's Kafka connector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.topics import TOPICS


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the broker record schema."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert JSON or Avro records to the Kafka sink schema."""
    return records.select(
        "topic",
        F.col("record_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] = tuple(TOPICS)
) -> DataFrame:
    """Stream records from the given topics, starting at the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish a batch of records to their Kafka topics."""
    to_kafka(records).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
