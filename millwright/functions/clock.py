"""Time utilities based on integer epoch microseconds, for exact arithmetic and UTC-aligned buckets."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, as_column
from millwright.functions.numbers import floor_div, round_down

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)
_MAX_GAPS = 16

# Timestamp wire format used by producers: ISO 8601 with 3 or 6 fractional digits and a trailing Z.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:\d{3})?Z\z"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    def holds_text(self, text: ColumnOrName) -> Column:
        """Check whether a well-formed timestamp string falls within this range.

        The string is compared without parsing to allow predicate pushdown.
        """
        return as_column(text).between(
            self.first.isoformat(), f"{self.last.isoformat()}T24"
        )


ALL_DATES = DateRange()

# Epoch hours: whole UTC hours since the Unix epoch.
Hours = Collection[int]


def first_hour_of_date(day: date) -> int:
    """Return the first epoch hour of a date."""
    return 24 * (day - _EPOCH).days


def hour_to_date(hour: int) -> date:
    """Return the date containing an epoch hour."""
    return _EPOCH + timedelta(days=hour // 24)


def dates_to_hours(dates: DateRange | Iterable[date]) -> Hours:
    """Return all epoch hours in the given dates."""
    if isinstance(dates, DateRange):
        return range(
            first_hour_of_date(dates.first), first_hour_of_date(dates.last) + 24
        )
    return {first_hour_of_date(day) + hour for day in dates for hour in range(24)}


ALL_HOURS = dates_to_hours(ALL_DATES)


@dataclass(frozen=True)
class Minutes:
    """A set of epoch minutes, stored as sorted, disjoint, non-adjacent ranges."""

    runs: tuple[range, ...]

    @classmethod
    def of_runs(cls, intervals: Iterable[range]) -> "Minutes":
        """Build a set of minutes by merging overlapping or adjacent ranges."""
        merged: list[range] = []
        for interval in sorted(intervals, key=lambda interval: interval.start):
            if merged and interval.start <= merged[-1].stop:
                merged[-1] = range(
                    merged[-1].start, max(merged[-1].stop, interval.stop)
                )
            else:
                merged.append(interval)
        return cls(tuple(merged))

    @classmethod
    def covering(cls, minutes: Iterable[int]) -> "Minutes":
        """Build ranges covering the given minutes.

        To keep filters cheap, gaps under an hour are filled unless they are among the ``_MAX_GAPS`` longest.
        """
        intervals = cls.of_runs(range(minute, minute + 1) for minute in minutes).runs
        gaps = sorted(
            (range(a.stop, b.start) for a, b in pairwise(intervals)),
            key=len,
            reverse=True,
        )
        return cls.of_runs(
            [*intervals, *(gap for gap in gaps[_MAX_GAPS:] if len(gap) < 60)]
        )

    @property
    def hours(self) -> set[int]:
        """The epoch hours that overlap these ranges."""
        return {hour for r in self.runs for hour in range(r[0] // 60, r[-1] // 60 + 1)}

    def widened(self, before: int = 0, after: int = 0) -> "Minutes":
        """Return a copy with each range padded by ``before`` and ``after`` minutes."""
        return self.of_runs(range(r.start - before, r.stop + after) for r in self.runs)

    def aligned(self, width: int) -> "Minutes":
        """Return a copy with each range expanded to whole windows of ``width`` minutes."""
        return self.of_runs(
            range(r.start - r.start % width, r.stop + -r.stop % width)
            for r in self.runs
        )

    def hold(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp falls in any range, using comparisons that allow file skipping."""
        if len(self.runs) > 1:
            return Minutes(self.runs[::2]).hold(timestamp) | Minutes(
                self.runs[1::2]
            ).hold(timestamp)
        if not self.runs:
            return F.lit(False)
        start, end = (
            F.timestamp_micros(F.lit(n * MINUTE))
            for n in (self.runs[0].start, self.runs[0].stop)
        )
        return (as_column(timestamp) >= start) & (as_column(timestamp) < end)


def last_hour_start() -> Column:
    """Return the start of the last supported hour, a sentinel for partitioning open-ended records."""
    return F.timestamp_micros(F.lit(ALL_HOURS[-1] * HOUR))


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return timestamp.astimezone(UTC).date()


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a wire-format timestamp string, returning null if it is malformed or not a valid time."""
    return F.when(
        as_column(text).rlike(_TIMESTAMP_PATTERN), as_column(text).try_cast("timestamp")
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the wire format, regardless of the session time zone."""
    units = pairwise((DAY, HOUR, MINUTE, SECOND, 1))
    parts = (
        floor_div(F.pmod(F.unix_micros(timestamp), F.lit(modulus)), unit)
        for modulus, unit in units
    )
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(timestamp).cast("string"), *parts
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def bucket_index(timestamp: ColumnOrName, width: int) -> Column:
    """Return the number of whole buckets of ``width`` microseconds between the epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), width)


def bucket_start(timestamp: ColumnOrName, width: int) -> Column:
    """Truncate a timestamp to the start of its bucket of ``width`` microseconds."""
    return F.timestamp_micros(round_down(F.unix_micros(timestamp), width))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(bucket_index(timestamp, DAY).cast("int"))
