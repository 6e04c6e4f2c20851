"""Reconcile a lake against broker records by comparing each record's expected and actual outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import utc_date
from millwright.functions.columns import first_true_name, is_true
from millwright.lake.layout import ORIGIN, Lake
from millwright.lake.merges import delivered_events
from millwright.operators.cleaning import rejection_reason
from millwright.operators.frames import first_per_key, join_lookup, union_all
from millwright.operators.shifts import covering_shifts, daily_shifts
from millwright.schemas import FEEDS, RECORD_KEY, Feed
from millwright.session import materialize, run_concurrently
from millwright.sources.tables import save
from millwright.sources.topics import decode_records

RECORD_CLASSES = ("unrouted", "corrupt", "unclean", "resent", "kept")
# Reasons why a retained event is not assigned to any shift.
EXCLUSION_REASONS = ("unregistered", "off_shift")

_EVENT_KEY = ["topic", "id", "machine_id", "ts"]


def audit_lake(lake: Lake, records: DataFrame, machines: DataFrame) -> DataFrame:
    """Reconcile all delivered records and return the ``balance`` table. Audited tables are not modified.

    Each run overwrites three tables in the lake's ``audit`` directory:

    - ``record_classes``: each distinct record with its ``copies``, ``record_class`` and any
      exclusion reason (``shortfall``).
    - ``discrepancies``: Bronze or Silver rows that are missing, unexpected, duplicated or altered.
    - ``balance``: record counts by class, per topic and ingest date.
    """
    distinct = records.groupBy(*lake.bronze.schema.names).agg(
        F.count("*").alias("copies")
    )
    hashed = distinct.withColumn("digest", _row_hash(*lake.bronze.schema.names))
    decoded = materialize(decode_records(hashed).drop("payload"))
    deduped = materialize(
        union_all(_deduplicate_events(decoded, feed) for feed in FEEDS)
    )
    classified, _ = run_concurrently(
        lambda: save(
            _classify_records(decoded, deduped, machines),
            f"{lake.root}/audit/record_classes",
        ),
        lambda: save(
            _find_discrepancies(lake, decoded, deduped),
            f"{lake.root}/audit/discrepancies",
        ),
    )
    return save(_reconcile_counts(classified), f"{lake.root}/audit/balance")


def _row_hash(*columns: str) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _select_hashed_events(
    events: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    key_columns = (
        F.lit(feed.topic).alias("topic"),
        F.col(feed.id).alias("id"),
        "machine_id",
        "ts",
    )
    return events.select(
        *key_columns,
        _row_hash(*feed.clean_schema.names).alias("digest"),
        *extra_columns,
    )


def _deduplicate_events(decoded: DataFrame, feed: Feed) -> DataFrame:
    deduped = first_per_key(delivered_events(decoded, feed), feed.key, ORIGIN.name)
    return _select_hashed_events(
        deduped, feed, "origin.partition_no", "origin.record_offset"
    )


def _classify_records(
    decoded: DataFrame, deduped: DataFrame, machines: DataFrame
) -> DataFrame:
    schedules = machines.select(
        "machine_id", F.lit(True).alias("is_known"), daily_shifts().alias("shifts")
    )
    exclusion_conditions = (
        F.col("is_known").isNull(),
        ~is_true(F.size(covering_shifts("ts")) > 0),
    )
    reason = first_true_name(dict(zip(EXCLUSION_REASONS, exclusion_conditions))).alias(
        "shortfall"
    )
    retained = join_lookup(deduped, schedules, "left").select(
        *RECORD_KEY, F.lit(True).alias("is_kept"), reason
    )

    cause = F.coalesce(
        *(
            F.when(F.col("topic") == feed.topic, rejection_reason(feed))
            for feed in FEEDS
        )
    )
    is_corrupt = F.col("is_corrupt")
    is_kept = F.col("is_kept")
    class_conditions = (
        is_corrupt.isNull(),
        is_corrupt,
        cause.isNotNull(),
        is_kept.isNull(),
        is_kept,
    )
    return decoded.join(retained, RECORD_KEY, "left").select(
        *RECORD_KEY,
        utc_date("broker_ts").alias("ingest_date"),
        "copies",
        first_true_name(dict(zip(RECORD_CLASSES, class_conditions))).alias(
            "record_class"
        ),
        "shortfall",
    )


def _reconcile_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("topic", "ingest_date").agg(
        F.sum("copies").alias("delivered"),
        F.sum(F.col("copies") - 1).alias("reread"),
        *(
            F.count_if(F.col("record_class") == name).alias(name)
            for name in RECORD_CLASSES
        ),
        *(
            F.count_if(F.col("shortfall") == name).alias(name)
            for name in EXCLUSION_REASONS
        ),
    )


def _find_discrepancies(
    lake: Lake, decoded: DataFrame, deduped: DataFrame
) -> DataFrame:
    """Find discrepancies, identifying Bronze rows by record key and Silver rows by event key and route."""
    audit_columns = {
        "digest": _row_hash(*lake.bronze.schema.names),
        "route": F.lit("broker"),
    }
    bronze = lake.bronze.read().withColumns(audit_columns)
    silver = union_all(
        _select_hashed_events(lake.silver(feed).read(), feed, "route") for feed in FEEDS
    )
    diffs = [
        _compare_layer("bronze", decoded, bronze, RECORD_KEY),
        _compare_layer("silver", deduped, silver, _EVENT_KEY),
    ]
    return union_all(diffs)


def _compare_layer(
    layer: str, expected: DataFrame, actual: DataFrame, key: list[str]
) -> DataFrame:
    """Compare expected and actual rows by aggregating their union, avoiding join fan-out on duplicates."""
    inputs = [
        expected.select(*key, F.col("digest").alias("due")),
        actual.select(*key, "digest", "route"),
    ]
    expected_hash = F.max("due")
    row_count = F.count("digest")
    count_checks = {
        "missing": row_count == 0,
        "unexpected": expected_hash.isNull(),
        "doubled": row_count > 1,
    }
    problem = first_true_name(
        {**count_checks, "altered": F.max("digest") != expected_hash}
    )
    return (
        union_all(inputs)
        .groupBy(F.lit(layer).alias("layer"), *key)
        .agg(
            problem.alias("problem"),
            row_count.alias("stored_copies"),
            F.min("route").alias("route"),
        )
        .filter(F.col("problem").isNotNull())
    )
