"""SparkSession setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without statistics, Spark's size estimate defaults to exabytes.
_UNKNOWN_BYTES = 1 << 56


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("millwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_positive_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Read a session setting and validate that it is a positive integer."""
    value = int(spark.conf.get(name, str(default)))
    if value <= 0:
        raise ValueError(f"{name} must be positive, not {value}")
    return value


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the size estimate from Spark's plan statistics, or None if unavailable."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if size < _UNKNOWN_BYTES else None


def is_broadcastable(df: DataFrame, count: bool = False) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold.

    Spark estimates an aggregate to be as large as its input. If ``df`` is cheap to read, set
    ``count`` to fall back on its actual row count.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if (size := estimate_size_bytes(df)) is not None and size <= threshold:
        return True
    return count and df.count() * df._jdf.schema().defaultSize() <= threshold


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="millwright-")
    if urlparse(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_work_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/millwright-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so small jobs do not underutilize the cluster.

    Waits for all jobs to finish before returning their results or raising the first error.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
