"""Helpers to start streaming queries, batch late-arriving rows and await termination."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock
from time import monotonic, sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import SECOND, add_micros
from millwright.functions.columns import ColumnOrName, as_column, is_true
from millwright.operators.frames import join_lookup, union_all
from millwright.rules import ALLOWED_LATENESS_SECONDS
from millwright.session import materialize, run_concurrently
from millwright.sources.tables import Table

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a streaming job. None of them affects the job's final output rows.

    Attributes:
        every: Trigger interval of a live job, such as ``"1 minute"``. If unset, the job processes
            all available input and stops.
        files_per_batch: Maximum number of input files per batch.
        late_seconds: How far a row must lag its machine's latest event time to count as late.
        catch_up_seconds: Maximum time a busy live job buffers a late row; 0 disables buffering.
        compact_after: Number of batches between small-file compactions.
    """

    every: str | None = None
    files_per_batch: int | None = None
    late_seconds: int = ALLOWED_LATENESS_SECONDS
    catch_up_seconds: int = 300
    compact_after: int = 100


DRAIN = StreamOptions()
LIVE = StreamOptions(every="1 minute")


class LateDataBatcher:
    """Runs a stream, processing on-time rows immediately and buffering late rows to process in bulk.

    A few late rows can affect every minute of the last several days, making each batch as expensive as
    reprocessing those days. A live job instead buffers them in a table until ``catch_up_seconds`` have
    passed since the last catch-up, the job finds no new input, or it stops. Lateness is measured only
    against rows from the same machine in the same batch, so one machine's clock skew cannot delay another.

    ``process_batch`` must be idempotent and order-independent. It is never called concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        buffer_path: str,
        options: StreamOptions,
        process_batch: Callable[[DataFrame], None],
        ts_col: ColumnOrName = "ts",
        machine_col: ColumnOrName = "machine_id",
    ):
        self._rows = rows
        self._options = options
        self._absorb = process_batch
        self._stamps = {"_sent": as_column(ts_col), "_sender": as_column(machine_col)}
        self._waiting = Table(rows.sparkSession, buffer_path, rows.schema)
        self._holds_rows = self._waiting.exists() and not self._waiting.read().isEmpty()
        self._caught_up_at: float | None = None
        self._turn = Lock()

    def __call__(self, batch: DataFrame) -> None:
        """Process a batch. The first batch of a run is processed in full, with any rows left in the buffer."""
        if not self._options.every or self._caught_up_at is None or self._is_overdue():
            self.catch_up(batch)
            return
        annotated = batch.withColumns(self._stamps)
        late_cutoff = add_micros(
            F.max("_sent"), -self._options.late_seconds * SECOND
        ).alias("_punctual")
        machine_cutoffs = annotated.groupBy("_sender").agg(
            late_cutoff, F.min("_sent").alias("_earliest")
        )
        late_machines = materialize(
            machine_cutoffs.filter("_earliest < _punctual").drop("_earliest")
        )
        if late_machines.isEmpty():
            self._absorb(batch)
            return
        with_cutoff = materialize(
            join_lookup(
                annotated, late_machines, "left", ["_sender"], "_sent", count=True
            )
        )
        is_late = is_true(F.col("_sent") < F.col("_punctual"))
        self._waiting.append(with_cutoff.filter(is_late))
        self._holds_rows = True
        self._absorb(with_cutoff.filter(~is_late).select(*batch.columns))

    def catch_up(self, *batches: DataFrame) -> None:
        """Flush the buffered late rows, processing them together with any given batches."""
        if self._holds_rows:
            self._absorb(union_all([*batches, self._waiting.read()]))
            self._waiting.clear()
        elif batches:
            self._absorb(union_all(batches))
        self._holds_rows, self._caught_up_at = False, monotonic()

    def run(
        self,
        checkpoint: str,
        appended: Sequence[Table] = (),
        *unbuffered_handlers: Callable[[DataFrame], None],
    ) -> None:
        """Run the stream until it terminates. ``unbuffered_handlers`` run concurrently on each full batch."""

        def on_batch(batch: DataFrame, _: int) -> None:
            run_concurrently(
                *(partial(handler, batch) for handler in (self, *unbuffered_handlers))
            )

        def flush_if_needed() -> None:
            if self._holds_rows and (self._is_overdue() or _has_no_input(query)):
                with self._turn:
                    self.catch_up()

        query = start_batches(
            self._rows, checkpoint, self._options, on_batch, appended, self._turn
        )
        await_queries(query, meanwhile=flush_if_needed)
        with self._turn:
            self.catch_up()

    def _is_overdue(self) -> bool:
        last_catch_up = self._caught_up_at
        return (
            last_catch_up is not None
            and monotonic() - last_catch_up >= self._options.catch_up_seconds
        )


def start_batches(
    rows: DataFrame,
    checkpoint: str,
    options: StreamOptions,
    on_batch: Callable[[DataFrame, int], None],
    appended: Sequence[Table] = (),
    turn: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to ``on_batch``, which must be idempotent.

    The tables it appends to, listed in ``appended``, are compacted periodically between batches. Processing
    and compaction both run while holding ``turn``, a lock that other writers to the tables may share.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        with turn:
            on_batch(batch, batch_id)
            if (batch_id + 1) % options.compact_after == 0:
                for table in appended:
                    table.compact(min_writes=max(2, options.compact_after // 2))

    trigger_options = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger_options
    )
    return writer.outputMode("update").foreachBatch(process_and_compact).start()


def run_batches(
    rows: DataFrame,
    folder: str,
    options: StreamOptions,
    on_batch: Callable[[DataFrame, int], None],
    appended: Sequence[Table] = (),
) -> None:
    """Call ``start_batches`` with a checkpoint under ``folder``, and block until the query terminates."""
    await_queries(
        start_batches(rows, f"{folder}/checkpoint", options, on_batch, appended)
    )


def run_with_late_batching(
    rows: DataFrame,
    folder: str,
    options: StreamOptions,
    process_batch: Callable[[DataFrame], None],
    appended: Sequence[Table] = (),
) -> None:
    """Run a stream like ``run_batches``, buffering late rows with a ``LateDataBatcher``."""
    LateDataBatcher(rows, f"{folder}/waiting", options, process_batch).run(
        f"{folder}/checkpoint", appended
    )


def await_queries(
    *queries: StreamingQuery, meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Poll until all queries terminate, calling ``meanwhile`` each time. An error or interrupt stops them all."""
    active_queries = list(queries)
    try:
        while active_queries:
            # KeyboardInterrupt is raised cleanly during a sleep, but not during a blocking JVM call.
            sleep(_POLL_SECONDS)
            for terminated in [query for query in active_queries if not query.isActive]:
                if error := terminated.exception():
                    raise error
                active_queries.remove(terminated)
            meanwhile()
    except KeyboardInterrupt:
        logger.warning(
            "Interrupted; the next start resumes after the last finished batch"
        )
    finally:
        for query in queries:
            query.stop()


def _has_no_input(query: StreamingQuery) -> bool:
    """Return whether the query is idle because its latest check for input found no data."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
