"""Stage intermediate results as Parquet tables in the shared directory, so they survive executor loss.

Unlike a checkpoint, a staged table gives the planner accurate size statistics and supports column pruning.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millwright.session import resolve_work_dir
from millwright.sources.folders import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingStore:
    """Eagerly materialises DataFrames as tables in a new, dedicated staging directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_work_dir(spark)
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, rows: DataFrame, **options: str) -> DataFrame:
        path = f"{self._folder}/{len(self._paths)}"
        staged = _written(rows, path, **options)
        self._paths[staged] = path
        return staged

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this store to free disk space. They must not be read again."""
        for table in tables:
            self._remove(self._paths[table])

    def close(self) -> None:
        """Delete all staged tables."""
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def keep(rows: DataFrame) -> DataFrame:
    """Eagerly materialise a DataFrame in a new directory that is deleted when the application exits."""
    work_dir = resolve_work_dir(rows.sparkSession)
    staged = _written(rows, work_dir)
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, work_dir)
    file_system.deleteOnExit(hadoop_path)
    return staged


@contextmanager
def scratch(spark: SparkSession) -> Iterator[StagingStore]:
    """Yield a temporary staging store whose tables are deleted when the context exits."""
    store = StagingStore(spark)
    try:
        yield store
    finally:
        store.close()


def _written(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write to Parquet and read it back. Shuffle files are no longer needed and are cleaned up immediately."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
