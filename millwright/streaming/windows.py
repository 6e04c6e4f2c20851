"""A table of windowed aggregates, partitioned so a live batch rewrites a few minutes instead of a whole hour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.clock import MINUTE, Minutes, bucket_index
from millwright.operators.frames import union_all
from millwright.sources.tables import Table, collect_distinct_hours
from millwright.streaming.runner import StreamOptions

_PART = "part"
_WHOLE_HOUR, _LONG_WINDOWS = "all", "long"
_PART_MINUTES = 5


class WindowTable:
    """Windowed aggregates partitioned by the hour of ``window_start``, with subpartitions for live jobs.

    A live job splits each hour into five-minute subpartitions, plus one for windows matching ``is_long``.
    In a backfill that would only create more small files, so a backfill does not split new hours. Each hour
    keeps the layout it was first written with, so live and backfill jobs can alternate on the same table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        options: StreamOptions,
        is_long: Column | None = None,
    ):
        schema = f"{ddl}, {_PART} string"
        self._table = Table(
            spark, path, schema, "window_date", "window_start", subfolder=_PART
        )
        self._is_live = options.every is not None
        self._is_long = F.lit(False) if is_long is None else is_long

    def read(self) -> DataFrame:
        """Return all windows, without the subpartition column."""
        return self._table.read().drop(_PART)

    def refresh(
        self,
        touched: Minutes,
        is_stale: Column,
        recompute: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace stale windows with the result of ``recompute`` on the stored windows in the ``touched`` hours.

        Both stale and recomputed windows must start within the ``touched`` minutes, unless they match ``is_long``.
        """

        def rebuild_subpartitions(existing: DataFrame) -> DataFrame:
            unsplit_hours = self._whole_hours(existing, touched.hours)
            minutes_to_rewrite = Minutes.of_runs(
                [*unsplit_hours.runs, *touched.aligned(_PART_MINUTES).runs]
            )
            windows = existing.drop(_PART)
            unchanged = windows.filter(
                ~is_stale & (self._is_long | minutes_to_rewrite.hold("window_start"))
            )
            start_minute = F.pmod(
                bucket_index("window_start", _PART_MINUTES * MINUTE) * _PART_MINUTES,
                F.lit(60),
            )
            subpartition = (
                F.when(unsplit_hours.hold("window_start"), _WHOLE_HOUR)
                .when(self._is_long, _LONG_WINDOWS)
                .otherwise(F.concat(F.lit("from_"), start_minute.cast("string")))
            )
            return union_all([unchanged, recompute(windows)]).withColumn(
                _PART, subpartition
            )

        self._table.update(rebuild_subpartitions, touched.hours, compare=False)

    def _whole_hours(self, existing: DataFrame, hours: set[int]) -> Minutes:
        other_layout_rows = existing.filter(
            (F.col(_PART) == _WHOLE_HOUR) == self._is_live
        )
        other_layout_hours = (
            collect_distinct_hours(other_layout_rows, "window_start")
            if self._table.exists(hours)
            else set()
        )
        unsplit_hours = (
            other_layout_hours if self._is_live else hours - other_layout_hours
        )
        return Minutes.of_runs(
            range(60 * hour, 60 * (hour + 1)) for hour in unsplit_hours
        )
