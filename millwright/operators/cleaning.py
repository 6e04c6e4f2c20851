"""Raw feed cleaning: parse timestamps, normalize statuses, null out non-finite values and deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import parse_timestamp
from millwright.functions.columns import all_of, evaluate_once, first_true_name, is_true
from millwright.functions.numbers import finite_or_null
from millwright.operators.shards import keys_with_shard, repartition_by_shard
from millwright.schemas import DOUBLE, EVENTS, INSPECTIONS, Feed

WIRE_STATUSES = (*rules.STATUSES, rules.MAINTENANCE_WIRE_STATUS)


def filter_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows of a batch or stream, replacing ``event_time`` with the parsed ``ts``.

    Duplicates are kept, and columns outside the feed schema pass through.
    """
    finite_columns = {
        f.name: finite_or_null(f.name) for f in feed.schema if f.dataType == DOUBLE
    }
    return (
        raw_df.withColumn("ts", evaluate_once(parse_timestamp("event_time")))
        .filter(all_of(_validity_checks(feed, F.col("ts")).values()))
        .withColumns({**finite_columns, **_normalize_status_columns(feed)})
        .select(*("ts" if name == "event_time" else name for name in raw_df.columns))
    )


def rejection_reason(feed: Feed) -> Column:
    """Return the reason for a raw row's first failed check, or null if the row is valid."""
    checks = _validity_checks(feed, parse_timestamp("event_time"))
    return first_true_name(
        {reason: ~is_true(check) for reason, check in checks.items()}
    )


def rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, unchanged, with the reason in ``cause``."""
    return raw_df.withColumn("cause", rejection_reason(feed)).filter(
        F.col("cause").isNotNull()
    )


def clean_rows(
    raw_df: DataFrame,
    feed: Feed,
    predicate: Column | None = None,
    in_shards: bool = False,
) -> DataFrame:
    """Return the valid rows, deduplicated on the feed key.

    ``predicate`` is applied first, so the rows it drops are never shuffled. With ``in_shards``,
    the same shuffle repartitions by shard, ready for writing to a table partitioned by hour.
    """
    valid_df = filter_valid_rows(raw_df, feed)
    filtered_df = valid_df if predicate is None else valid_df.filter(predicate)
    partitioned_df = repartition_by_shard(filtered_df) if in_shards else filtered_df
    return partitioned_df.dropDuplicates(keys_with_shard(partitioned_df, feed.key))


def normalize(
    raw_df: DataFrame, feed: Feed, timezone: str, fill_defaults: bool = True
) -> DataFrame:
    """Normalize rows from a producer that writes local time in ``timezone`` with a literal Z suffix.

    Nothing is rejected: ``ts`` is null for an unparseable time, and ``raw_machine_id`` and
    ``event_time`` stay as sent. Times in a DST gap shift forward and ambiguous times resolve to the
    earlier instant. Defaults are optional because a missing reading is not a reading of zero.
    """
    defaults = feed.defaults if fill_defaults else {}
    value_columns = [name for name in feed.clean_schema.names if name != feed.id]
    return (
        raw_df.distinct()
        .withColumns(
            {
                "raw_machine_id": F.col("machine_id"),
                "ts": F.to_utc_timestamp(parse_timestamp("event_time"), timezone),
            }
        )
        .withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
        .withColumns(_normalize_status_columns(feed))
        .select(feed.id, "raw_machine_id", "event_time", *value_columns)
    )


def _validity_checks(feed: Feed, ts: Column) -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by rejection reason."""
    checks = {"no_machine": F.col("machine_id") != "", "bad_time": ts.isNotNull()}
    if feed is EVENTS:
        checks["unknown_status"] = F.col("status").isin(*WIRE_STATUSES)
    if feed is INSPECTIONS:
        checks["unknown_result"] = F.col("result").isin(*rules.RESULTS)
    return checks


def _normalize_status_columns(feed: Feed) -> dict[str, Column]:
    def normalize_status(status: Column) -> Column:
        return F.when(status == rules.MAINTENANCE_WIRE_STATUS, "maintenance").otherwise(
            status
        )

    status_columns = ("status", "previous_status") if feed is EVENTS else ()
    return {name: normalize_status(F.col(name)) for name in status_columns}
