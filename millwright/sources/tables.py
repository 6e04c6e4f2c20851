"""Parquet tables with idempotent writes, so an interrupted job can be safely rerun.

Tables are plain Parquet directories that any reader can open. Concurrent writers are not supported.
"""

import json
import re
import secrets
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.functions.clock import (
    ALL_HOURS,
    HOUR,
    MINUTE,
    Hours,
    Minutes,
    bucket_index,
    hour_to_date,
    first_hour_of_date,
)
from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import floor_div, round_down
from millwright.operators.shards import SHARD, keys_with_shard, repartition_by_shard
from millwright.session import materialize
from millwright.sources import folders

HOUR_COLUMN = "utc_hour"

# Set the partition overwrite mode per write, regardless of the session default.
STATIC_OVERWRITE = {"partitionOverwriteMode": "static"}
_DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}

# Part files from the same write share a UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def collect_distinct_hours(df: DataFrame, ts_column: ColumnOrName = "ts") -> set[int]:
    """Collect the timestamps' distinct hours. Result size is bounded by the time range, not the row count."""
    return _collect_distinct(df, bucket_index(ts_column, HOUR))


def collect_affected_minutes(df: DataFrame, ts_column: ColumnOrName = "ts") -> Minutes:
    """Collect minutes that cover the timestamps. Result size is bounded by the time range, not the row count."""
    return Minutes.covering(_collect_distinct(df, bucket_index(ts_column, MINUTE)))


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.options(**STATIC_OVERWRITE).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Table:
    """A Parquet table, optionally partitioned by UTC date and hour.

    ``date_column`` names the date partition column. If the timestamp column ``instant`` is given, rows are
    partitioned by its date and, if ``hourly``, its hour. Otherwise ``date_column`` must be in the schema.
    ``subfolder`` names a schema column to use as an additional partition level.
    Methods select partitions by epoch hour; a daily partition is identified by its first hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        date_column: str | None = None,
        instant: ColumnOrName | None = None,
        hourly: bool = True,
        subfolder: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(
            schema if isinstance(schema, str) else schema.simpleString()
        )
        self.date_column = date_column
        self.instant = instant
        self.hourly = hourly and instant is not None
        self.subfolder = subfolder

    def exists(self, hours: Hours = ALL_HOURS) -> bool:
        """Return whether anything has been written for the given hours."""
        return bool(self._paths(hours))

    def read(self, hours: Hours = ALL_HOURS) -> DataFrame:
        """Read the partitions for the given hours without listing files in other partitions."""
        paths = self._paths(hours)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def during(self, minutes: Minutes) -> DataFrame:
        """Read rows whose timestamp falls in the given minutes, skipping files outside them."""
        hours = minutes.aligned(1 if self.hourly else 24 * 60).hours
        return self.read(hours).filter(minutes.hold(self.instant))

    def near(self, df: DataFrame) -> DataFrame:
        """Read a small superset of the rows sharing a timestamp with ``df`` (a partition, if no ``instant``)."""
        if self.instant is None:
            return self.read(self.hours_of(df))
        return self.during(collect_affected_minutes(df, self.instant))

    def hours_of(self, df: DataFrame) -> Hours:
        """Return the partition hours that the rows of ``df`` belong to."""
        return (
            _collect_distinct(df, self._hour(self.instant))
            if self.date_column
            else ALL_HOURS
        )

    def hours_from(self, df: DataFrame, ts_column: ColumnOrName) -> range:
        """Return all hours starting at the partition that contains the earliest timestamp in ``df``."""
        first_hour = df.agg(F.min(self._hour(ts_column))).first()[0]
        return range(0) if first_hour is None else range(first_hour, ALL_HOURS.stop)

    def append(self, df: DataFrame) -> None:
        """Append all rows without deduplicating."""
        self.apply_pending_update()
        # With the default attempt ID, the commit would also pick up files left by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append one row per key not already in the table. A key must determine its timestamp or date."""
        self.apply_pending_update()
        table_exists = self.exists()
        is_partitioned_by_ts = (
            self.hourly and isinstance(self.instant, str) and self.instant == "ts"
        )
        if (
            not table_exists
            and is_partitioned_by_ts
            and {"machine_id", "ts"} <= set(keys)
        ):
            # The initial load may be a full backfill and needs no join against existing keys.
            df = repartition_by_shard(df)
        new_df = df.dropDuplicates(keys_with_shard(df, keys))
        if table_exists:
            join_key = F.struct(*keys).alias("_key")
            existing_keys = self.near(df).select(join_key)
            # Semi-join with the small set of new keys first so Spark can scan existing keys without a shuffle.
            duplicate_keys = existing_keys.join(new_df.select(join_key), "_key", "semi")
            new_df = new_df.select("*", join_key).join(duplicate_keys, "_key", "anti")
        self.append(new_df)

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Must be retried if interrupted."""
        self._writer(df).options(**_DYNAMIC_OVERWRITE).mode("overwrite").parquet(
            self.path
        )

    def replace(self, df: DataFrame, hours: Hours = ALL_HOURS) -> None:
        """Overwrite the given hours with ``df``, which must not be read from this table."""
        if hours != ALL_HOURS:
            self.update(lambda _: df, hours)
            return
        self.apply_pending_update()
        self._writer(df).options(**STATIC_OVERWRITE).mode("overwrite").parquet(
            self.path
        )

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.replace(self.read(()))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. Only changed partitions are rewritten."""
        self.apply_pending_update()
        if not self.exists():
            self.overwrite_folders(df)
            return
        df = materialize(df.drop(SHARD))
        self.update(
            lambda existing_df: existing_df.join(df, list(keys), "anti").unionByName(
                df
            ),
            self.hours_of(df),
        )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hours: Hours = ALL_HOURS,
        compare: bool = True,
    ) -> None:
        """Rewrite the given hours by applying ``transform``, whose output must stay within those hours.

        Parquet overwrites are not atomic, so the result is first written to a staging table and the changed
        partitions are recorded in a manifest. This lets the next write finish an interrupted copy.
        If ``compare`` is false, only the partitions and subpartitions present in the result are overwritten.
        """
        self.apply_pending_update()
        if not hours:
            return
        existing_df = self.read(hours)
        if not self.exists(hours):
            self.overwrite_folders(transform(existing_df))
            return
        staging = self._staging()
        staging.replace(transform(existing_df))
        should_compare = compare and self.date_column
        changed_hours = (
            self._differing_hours(existing_df, staging.read())
            if should_compare
            else staging._stored_hours()
        )
        folders.write_text(self.spark, self._pending_note, json.dumps(changed_hours))
        self.apply_pending_update()

    def compact(self, min_writes: int = 2) -> None:
        """Compact partitions that contain files from at least ``min_writes`` writes. The data is unchanged."""
        self.apply_pending_update()

        def count_writes(hour: int) -> int:
            return len(
                set(
                    _WRITE_ID_PATTERN.findall(
                        " ".join(folders.list_names(self.spark, self._folder(hour)))
                    )
                )
            )

        if fragmented_hours := [
            hour for hour in self._stored_hours() if count_writes(hour) >= min_writes
        ]:
            self._staging().replace(self.read(fragmented_hours))
            folders.write_text(
                self.spark, self._pending_note, json.dumps(fragmented_hours)
            )
            self.apply_pending_update()

    def apply_pending_update(self) -> None:
        """Commit any pending update by copying its partitions from the staging table."""
        has_manifest = folders.exists(self.spark, self._pending_note)
        manifest = (
            folders.read_text(self.spark, self._pending_note) if has_manifest else ""
        )
        pending_hours = set(json.loads(manifest or "[]"))
        if not pending_hours:
            return
        staging = self._staging()
        for empty_hour in pending_hours.difference(staging._stored_hours()):
            self.read(()).drop(self.date_column).write.mode("overwrite").parquet(
                self._folder(empty_hour)
            )
        self.overwrite_folders(staging.read(pending_hours))
        folders.write_text(self.spark, self._pending_note, "")

    @property
    def _pending_note(self) -> str:
        return f"{self.path}.pending"

    def _staging(self) -> "Table":
        partition_spec = (self.date_column, self.instant, self.hourly, self.subfolder)
        return Table(self.spark, f"{self.path}.next", self.schema, *partition_spec)

    def _hour(self, ts_column: ColumnOrName | None) -> Column:
        if ts_column is None:
            return 24 * F.unix_date(self.date_column)
        return round_down(bucket_index(ts_column, HOUR), 1 if self.hourly else 24)

    def _differing_hours(self, old_df: DataFrame, new_df: DataFrame) -> list[int]:
        """Find changed partitions by comparing their sums of row hashes, which avoids shuffling the rows."""
        columns = self.schema.names
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
        hour = self._hour(self.instant).alias("hour")
        signed_hashes = old_df.select(hour, row_hash.alias("digest")).union(
            new_df.select(hour, -row_hash)
        )
        checksum_diffs = signed_hashes.groupBy("hour").agg(
            F.sum("digest").alias("balance")
        )
        return [
            row["hour"]
            for row in checksum_diffs.filter(F.col("balance") != 0).collect()
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        is_sharded = self.hourly and SHARD in df.columns
        df = df.select(*self.schema.names)
        if not self.date_column:
            return df.write
        hour = self._hour(self.instant)
        partition_columns = {
            self.date_column: F.date_from_unix_date(floor_div(hour, 24).cast("int"))
        }
        if self.hourly:
            partition_columns[HOUR_COLUMN] = F.pmod(hour, F.lit(24))
        if self.subfolder:
            partition_columns[self.subfolder] = F.col(self.subfolder)
        output_df = df.withColumns(partition_columns)
        # Rebalancing merges small partitions and splits large ones to produce well-sized files.
        # Without AQE it would write each partition in a single task. Shards are already well sized.
        if (
            not is_sharded
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            output_df = output_df.hint("rebalance", *partition_columns)
        if self.hourly:
            output_df = output_df.sortWithinPartitions(*partition_columns, self.instant)
        return output_df.write.option("compression", "zstd").partitionBy(
            *partition_columns
        )

    def _paths(self, hours: Hours) -> list[str]:
        """Return the minimal list of directories that contain exactly the given hours."""
        if not self.date_column:
            return (
                [self.path] if hours and folders.exists(self.spark, self.path) else []
            )
        paths = []
        for day_start in self._midnights():
            day_hours = range(day_start, day_start + (24 if self.hourly else 1))
            requested_hours = {hour for hour in day_hours if hour in hours}
            stored_hours = (
                self._hours_after(day_start)
                if 0 < len(requested_hours) < len(day_hours)
                else day_hours
            )
            if requested_hours.issuperset(stored_hours):
                paths.append(self._date_folder(day_start))
            else:
                paths += map(
                    self._folder, sorted(requested_hours.intersection(stored_hours))
                )
        return paths

    def _stored_hours(self) -> list[int]:
        if not self.date_column:
            return [ALL_HOURS.start]
        day_starts = self._midnights()
        return (
            [hour for day_start in day_starts for hour in self._hours_after(day_start)]
            if self.hourly
            else day_starts
        )

    def _midnights(self) -> list[int]:
        return [
            first_hour_of_date(date.fromisoformat(day))
            for day in self._values(self.path, self.date_column)
        ]

    def _hours_after(self, day_start: int) -> list[int]:
        return [
            day_start + int(hour)
            for hour in self._values(self._date_folder(day_start), HOUR_COLUMN)
        ]

    def _values(self, parent: str, column: str) -> list[str]:
        split_names = (
            name.partition("=") for name in folders.list_names(self.spark, parent)
        )
        return [value for key, _, value in split_names if key == column]

    def _date_folder(self, hour: int) -> str:
        return (
            f"{self.path}/{self.date_column}={hour_to_date(hour)}"
            if self.date_column
            else self.path
        )

    def _folder(self, hour: int) -> str:
        return self._date_folder(hour) + (
            f"/{HOUR_COLUMN}={hour % 24}" if self.hourly else ""
        )


def _collect_distinct(df: DataFrame, column: Column) -> set:
    return {row[0] for row in df.select(column).dropna().distinct().collect()}
