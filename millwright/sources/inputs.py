"""Read a plant's input directory, which has one file or subdirectory per table named ``<table>.<format>``."""

from pyspark.sql import DataFrame, SparkSession

from millwright.schemas import FEEDS, INPUT_TABLES
from millwright.sources import folders
from millwright.sources.exports import read_export
from millwright.sources.registry_file import read_registry_file
from millwright.sources.scans import read_files

_FEED_OF_TABLE = {feed.table: feed for feed in FEEDS}


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``data_dir`` contains the table in a supported format."""
    return _find_input_path(spark, data_dir, table) is not None


def read_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table with its declared schema as a batch or streaming DataFrame.

    All tables support Parquet. Feeds also support JSON Lines exports, and the registry supports YAML.
    """
    path = _find_input_path(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"There is no table {table} in {data_dir}")
    schema = INPUT_TABLES[table]
    if path.endswith(".yaml"):
        return read_registry_file(spark, path)
    if path.endswith(".jsonl"):
        lines = read_export(
            spark, path, _FEED_OF_TABLE[table], streaming, files_per_batch
        )
        return lines.select(*schema.names)
    return read_files(
        spark, path, "parquet", schema, streaming, files_per_batch
    ).select(*schema.names)


def _find_input_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    formats = ["parquet"]
    if table in _FEED_OF_TABLE:
        formats.append("jsonl")
    if table == "machine_registry":
        formats.append("yaml")
    candidate_paths = (f"{data_dir}/{table}.{extension}" for extension in formats)
    return next((path for path in candidate_paths if folders.exists(spark, path)), None)
