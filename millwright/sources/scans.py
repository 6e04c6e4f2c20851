"""Shared file reader for batch and streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.sources import folders


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    streaming: bool = False,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    reader = spark.readStream if streaming else spark.read
    if streaming and files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if streaming and folders.is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent or '.'}/{{{file_name}}}"
    return reader.format(file_format).schema(schema).options(**options).load(path)
