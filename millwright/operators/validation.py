"""Schema and value checks on raw feed rows. They are stricter than cleaning and only report violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import rules
from millwright.functions.clock import parse_timestamp
from millwright.functions.columns import all_true_names, any_of, is_true
from millwright.operators.cleaning import WIRE_STATUSES
from millwright.operators.frames import union_all
from millwright.schemas import EVENTS, INSPECTIONS, READINGS, Feed


def find_invalid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return distinct invalid rows with all their columns, plus ``violations`` sorted alphabetically."""
    conditions = dict(sorted(_violation_conditions(feed).items()))
    invalid_df = raw_df.filter(any_of(conditions.values())).distinct()
    return invalid_df.withColumn("violations", all_true_names(conditions))


def find_invalid_events(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the invalid rows of several feeds, with a ``kind`` column identifying the feed."""
    return union_all(
        find_invalid_rows(raw_df, feed)
        .withColumnRenamed(feed.id, "id")
        .select(F.lit(feed.kind).alias("kind"), "*")
        for feed, raw_df in raw_feeds.items()
    )


def _violation_conditions(feed: Feed) -> dict[str, Column]:
    counter_col = "operating_hours" if feed is READINGS else "cycle_count"
    conditions = {
        "bad_id": ~is_true(
            F.col(feed.id).rlike(rf"\A{feed.id_prefix}[0-9a-f]{{12}}\z")
        ),
        "bad_time": parse_timestamp("event_time").isNull(),
        "no_machine": ~is_true(F.col("machine_id") != ""),
        "negative_counter": F.col(counter_col) < 0,
    }
    if feed is EVENTS:
        conditions["bad_enum"] = (
            _is_null_or_not_in("event_type", rules.EVENT_TYPES)
            | _is_null_or_not_in("status", WIRE_STATUSES)
            | ~F.col("previous_status").isin(*WIRE_STATUSES)
        )
    if feed is INSPECTIONS:
        result = F.col("result")
        defect = F.col("defect_type")
        severity = F.col("defect_severity")
        unknown_result = _is_null_or_not_in("result", rules.RESULTS)
        passed_with_defect = (result == "ok") & (
            defect.isNotNull() | severity.isNotNull()
        )
        rejected_without_defect = (result == "nok") & (
            defect.isNull() | severity.isNull()
        )
        conditions["bad_enum"] = unknown_result | ~defect.isin(*rules.DEFECT_TYPES)
        conditions["bad_severity"] = ~severity.between(*rules.SEVERITY_RANGE)
        conditions["defect_mismatch"] = passed_with_defect | rejected_without_defect
    return conditions


def _is_null_or_not_in(column: str, allowed: Sequence[str]) -> Column:
    return ~is_true(F.col(column).isin(*allowed))
