"""Shift schedules and their daily occurrences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import DAY, HOUR, MINUTE
from millwright.functions.columns import ColumnOrName, alias_columns
from millwright.functions.numbers import floor_div
from millwright.operators.frames import join_lookup

UTC = "UTC"
SHIFT_KEY = ["machine_id", "shift_date", "shift_no"]
_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d\z"


def daily_shifts() -> Column:
    """Parse the valid entries of ``shift_schedule``, with bounds in microseconds after midnight.

    A shift whose end is not after its start runs into the next day. Entries with a malformed
    time are dropped without renumbering the remaining shifts.
    """

    def parse_time_of_day(time_str: Column) -> Column:
        hours, minutes = (
            F.substring(time_str, pos, 2).try_cast("long") for pos in (1, 4)
        )
        return F.when(
            time_str.rlike(_TIME_OF_DAY_PATTERN), hours * HOUR + minutes * MINUTE
        )

    def parse_shift(entry: Column, index: Column) -> Column:
        start = parse_time_of_day(entry["start_time"])
        end = parse_time_of_day(entry["end_time"])
        return F.struct(
            (index + 1).alias("shift_no"),
            entry["efficiency"].alias("target_efficiency"),
            start.alias("start"),
            F.when(end > start, end).when(end <= start, end + DAY).alias("end"),
        )

    return F.filter(
        F.transform("shift_schedule", parse_shift),
        lambda shift: shift["end"].isNotNull(),
    )


def with_overlapping_shifts(spans: DataFrame, tz: str = UTC) -> DataFrame:
    """Explode each span ``[start_us, end_us)`` into one row per overlapping shift occurrence.

    The ``shifts`` column holds the machine's ``daily_shifts``. They use local time in ``tz``, so a night
    shift is an hour shorter or longer across a daylight saving transition.
    """
    start_us = F.col("start_us")
    end_us = F.col("end_us")
    days = F.sequence(_local_day(start_us, tz) - 1, _local_day(end_us - 1, tz))
    return (
        spans.withColumn("_day", F.explode(days))
        .withColumn("_shift", F.explode("shifts"))
        .withColumns(_shift_occurrence(F.col("_shift"), F.col("_day"), tz))
        .filter(F.greatest("opens_us", start_us) < F.least("closes_us", end_us))
        .drop("_day", "_shift", "shifts")
    )


def covering_shifts(ts_col: ColumnOrName, tz: str = UTC) -> Column:
    """Return the occurrences of a row's ``shifts`` that are active at ``ts_col``, with their bounds."""
    ts_us = F.unix_micros(ts_col)

    def shifts_started(days_ago: int) -> Column:
        day = _local_day(ts_us, tz) - days_ago
        return F.transform(
            "shifts",
            lambda shift: F.struct(*alias_columns(_shift_occurrence(shift, day, tz))),
        )

    return F.filter(
        F.concat(shifts_started(1), shifts_started(0)),
        lambda shift: (shift["opens_us"] <= ts_us) & (ts_us < shift["closes_us"]),
    )


def with_shift(df: DataFrame, machines: DataFrame, tz: str = UTC) -> DataFrame:
    """Return one row per input row and shift covering its ``ts``, with null shift columns if none does."""
    schedules = machines.select("machine_id", daily_shifts().alias("shifts"))
    return (
        join_lookup(df, schedules, "left")
        .select(*df.columns, F.inline_outer(covering_shifts("ts", tz)))
        .drop("opens_us", "closes_us")
    )


def _shift_occurrence(shift: Column, day: Column, tz: str) -> dict[str, Column]:
    """Build the columns for a shift starting on ``day``, given in local days since the epoch."""

    def to_utc_micros(local_us: Column) -> Column:
        if tz == UTC:
            return local_us
        return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(local_us), tz))

    return {
        "shift_no": shift["shift_no"],
        "shift_date": F.date_from_unix_date(day.cast("int")),
        "target_efficiency": shift["target_efficiency"],
        "opens_us": to_utc_micros(day * DAY + shift["start"]),
        "closes_us": to_utc_micros(day * DAY + shift["end"]),
    }


def _local_day(ts_us: Column, tz: str) -> Column:
    if tz != UTC:
        ts_us = F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(ts_us), tz))
    return floor_div(ts_us, DAY)
