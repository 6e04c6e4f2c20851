"""Read and write JSON Lines exports of broker topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.payloads import parse_payload, payload_field
from millwright.schemas import RECORD_KEY, STRING, Feed, record
from millwright.sources.scans import read_files
from millwright.sources.tables import STATIC_OVERWRITE


def export_topics(records: DataFrame, output_dir: str) -> str:
    """Export records under ``output_dir``, overwriting any previous export, and return the export path.

    The output is partitioned by topic, with one line per record that has a non-empty payload.
    """
    path = f"{output_dir}/topic_export"
    (
        records.filter(F.col("payload") != "")
        .dropDuplicates(RECORD_KEY)
        .select("topic", F.regexp_replace("payload", r"[\r\n]", " "))
        .write.partitionBy("topic")
        .options(**STATIC_OVERWRITE)
        .mode("overwrite")
        .text(path)
    )
    return path


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by ``export_topics``, along with their topic."""
    lines = _read_lines(spark, path)
    topic = F.col("topic") if "topic" in lines.columns else F.lit("")
    return lines.select(topic.alias("topic"), "line_text")


def read_export(
    spark: SparkSession,
    path: str,
    feed: Feed,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read and decode a feed's export files, adding the source ``file_name`` to each row.

    A multi-part export stores its part files in a partition directory named ``file_name=<name>``.
    """
    lines = _read_lines(spark, path, streaming, files_per_batch)
    file_name = F.col(
        "file_name" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return decode_lines(lines.select(file_name.alias("file_name"), "line_text"), feed)


def decode_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line_text`` into the feed's raw columns, skipping blank lines.

    Lines that are not JSON objects are preserved verbatim in ``corrupt_line``.
    """
    line_text = F.col("line_text")
    return (
        lines.filter(line_text.rlike(r"[^ \t]"))
        .withColumn("_payload", parse_payload(line_text, feed.schema))
        .select(
            *(name for name in lines.columns if name != "line_text"),
            *(
                payload_field("_payload", field).alias(field.name)
                for field in feed.schema
            ),
            F.when(F.col("_payload").isNull(), line_text).alias("corrupt_line"),
        )
    )


def _read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read text files into ``line_text``, with a string column for each ``name=value`` partition level."""
    _, *partition_columns = columns = spark.read.text(path).columns
    schema = record(**dict.fromkeys(columns, STRING))
    lines = read_files(
        spark, path, "text", schema, streaming, files_per_batch, lineSep="\n"
    )
    partition_values = (
        F.coalesce(column, F.lit("")).alias(column) for column in partition_columns
    )
    return lines.select(
        F.col("value").alias("line_text"), "_metadata", *partition_values
    )
