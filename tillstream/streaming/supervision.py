"""Supervise a streaming query with automatic restarts, and log its failures and progress.

Spark retries failed tasks, but a failed batch terminates the query. Batches are idempotent (see `microbatch`), so it
is always safe to restart the query from its checkpoint. The run log is stored in small standalone files rather than
tables, because it is needed most when table writes are failing.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.sources.warehouse import LoadId, Warehouse
from tillstream.streaming.microbatch import StreamFailure, FailureCallback

_LOGGER = logging.getLogger(__name__)
_FAILURES = "logs/failures"
_PROGRESS = "logs/progress"
_MAX_ERROR_CHARS = 4000
_POLL_INTERVAL_SECONDS = 1


class BatchTimeoutError(TimeoutError):
    """Raised when a batch is still running after its timeout."""


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff policy, with delays in seconds. Retries indefinitely if `retries` is None.

    A hung write never fails on its own. If a batch exceeds `batch_timeout` seconds, its Spark jobs are cancelled and
    it counts as failed. Like the delay, the timeout doubles per consecutive failure, so a large batch can still finish.
    """

    first: float = 2.0
    ceiling: float = 300.0
    retries: int | None = None
    batch_timeout: float | None = None

    def time_limit(self, consecutive_failures: int) -> float | None:
        """Return the batch timeout in seconds for the next attempt, or None if there is no timeout."""
        return self.batch_timeout and self.batch_timeout * 2.0 ** min(
            consecutive_failures, 100
        )

    def pause(self, consecutive_failures: int) -> float | None:
        """Return the delay in seconds before the next attempt, or None if retries are exhausted."""
        if self.retries is not None and consecutive_failures > self.retries:
            return None
        return min(self.first * 2.0 ** min(consecutive_failures - 1, 100), self.ceiling)


class RunLog(StreamingQueryListener):
    """Log of failures and per-batch progress for the streaming queries that write to a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.query_ids: set[str] = set()
        self._unwritten: dict[str, str] = {}

    def _store(self, path: str, text: str) -> None:
        """Write an entry once per path. Failed writes are retried with the next entry and never stop the stream."""
        self._unwritten[path] = text
        try:
            for pending_path, entry in list(self._unwritten.items()):
                self.warehouse.folder.create_text(pending_path, entry)
                self._unwritten.pop(pending_path, None)
        except (OSError, Py4JJavaError) as error:
            _LOGGER.warning(
                "%d entries of the run log are not written yet: %s",
                len(self._unwritten),
                error,
            )

    def note_failure(
        self, failure: StreamFailure, in_a_row: int, pause: float | None
    ) -> None:
        source, batch_id = failure.load or (None, None)
        entry = {
            "failed_at": failure.time.isoformat(),
            "source": source,
            "batch": batch_id,
            "sink": failure.sink,
            "error": f"{type(failure.error).__name__}: {failure.error}"[
                :_MAX_ERROR_CHARS
            ],
            "in_a_row": in_a_row,
            "pause_seconds": pause,
        }
        _LOGGER.warning("a batch failed: %s", entry)
        self._store(
            f"{_FAILURES}/{failure.time:%Y%m%d%H%M%S}-{uuid.uuid4().hex}.json",
            json.dumps(entry),
        )

    def note_progress(self, progress: StreamingQueryProgress) -> None:
        """Log a completed batch's progress. Skip idle updates, which Spark reports under the next batch's ID."""
        if str(progress.id) in self.query_ids and "addBatch" in progress.durationMs:
            self._store(
                f"{_PROGRESS}/{progress.id}-{progress.batchId}.json", progress.json
            )

    def onQueryStarted(self, event) -> None:
        """No-op: the supervisor registers its own query IDs."""

    def onQueryProgress(self, event) -> None:
        self.note_progress(event.progress)

    def onQueryTerminated(self, event) -> None:
        """No-op: the supervisor logs failures itself, since it knows which sinks failed."""

    def _read(self, folder: str, schema: str) -> DataFrame:
        paths = (
            [self.warehouse.folder.path(folder)]
            if self.warehouse.folder.exists(folder)
            else []
        )
        return self.warehouse.spark.read.schema(schema).json(paths)

    def failures(self) -> DataFrame:
        """Return one row per failure. `sink` is null unless a write failed; `pause_seconds` is null if not retried."""
        base_schema = "failed_at timestamp, source string, batch bigint, sink string, error string"
        return self._read(
            _FAILURES, f"{base_schema}, in_a_row int, pause_seconds double"
        )

    def progress(self) -> DataFrame:
        """Return (source, batch, seconds, end_offset) for each completed batch.

        A batch is missing if its process exited before Spark reported its progress.
        """
        schema = "id string, batchId bigint, batchDuration bigint, sources array<struct<endOffset: string>>"
        return self._read(_PROGRESS, schema).selectExpr(
            "id AS source",
            "batchId AS batch",
            "batchDuration / 1000 AS seconds",
            "sources[0].endOffset AS end_offset",
        )


class _RetryTracker:
    """Counts and logs consecutive failures, whether they terminate the query or are retried within a batch."""

    def __init__(self, run_log: RunLog, backoff: Backoff):
        self.log = run_log
        self.backoff = backoff
        self.spark = run_log.warehouse.spark
        self.paused_until = float("-inf")
        self.stopped_in_pause = False
        self._context = self.spark.sparkContext._jsc.sc()
        self._in_a_row, self._reported = 0, None

    def in_a_row(self, progress: StreamingQueryProgress | None) -> int:
        """Return the number of consecutive failed attempts, which resets when the query reports new progress."""
        return (
            0 if progress and progress.timestamp != self._reported else self._in_a_row
        )

    def lasting(self, failures: list[StreamFailure]) -> list[StreamFailure]:
        return [
            failure
            for failure in failures
            if isinstance(failure.error, ValueError) or self._context.isStopped()
        ]

    def pause_after(
        self, failures: list[StreamFailure], progress: StreamingQueryProgress | None
    ) -> float | None:
        return (
            None
            if self.lasting(failures)
            else self.backoff.pause(self.in_a_row(progress) + 1)
        )

    def note(
        self,
        failures: list[StreamFailure],
        progress: StreamingQueryProgress | None,
        pause: float | None,
    ) -> None:
        self._in_a_row, self._reported = (
            self.in_a_row(progress) + 1,
            progress and progress.timestamp,
        )
        for failure in failures:
            self.log.note_failure(failure, self._in_a_row, pause)

    def retry_writes(
        self, load_id: LoadId, errors_by_sink: dict[str, Exception]
    ) -> bool:
        """Log a batch's failed writes, back off and return True to retry them, or return False to abort the batch."""
        failures = [
            StreamFailure(error, load_id, sink)
            for sink, error in errors_by_sink.items()
        ]
        query = self.spark.streams.get(load_id.source)
        pause = (
            self.pause_after(failures, query.lastProgress)
            if query and query.isActive
            else None
        )
        if pause is None or pause >= self.backoff.ceiling:
            return False
        self.paused_until = time.monotonic() + pause
        self.note(failures, query.lastProgress, pause)
        while (
            query.isActive
            and (remaining_seconds := self.paused_until - time.monotonic()) > 0
        ):
            time.sleep(min(remaining_seconds, _POLL_INTERVAL_SECONDS))
        self.stopped_in_pause = not query.isActive
        return not self.stopped_in_pause


def _await_query(query: StreamingQuery, tracker: _RetryTracker) -> None:
    """Await query termination, raising if a batch times out. Backoff and idle time between triggers do not count."""
    started_at = time.monotonic()
    last_progress_ts = None
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        progress = query.lastProgress
        progress_ts = progress and progress.timestamp
        timeout = tracker.backoff.time_limit(tracker.in_a_row(progress))
        if progress_ts != last_progress_ts or not query.status["isTriggerActive"]:
            started_at = time.monotonic()
            last_progress_ts = progress_ts
        elif (
            timeout
            and time.monotonic() - max(started_at, tracker.paused_until) > timeout
        ):
            raise BatchTimeoutError(
                f"the batch did not finish within {timeout:g} seconds"
            )


def _run_query_attempt(
    start_query: Callable[[FailureCallback], StreamingQuery],
    run_log: RunLog,
    tracker: _RetryTracker,
) -> tuple[list[StreamFailure], StreamingQueryProgress | None]:
    """Run a query until it terminates. Return its failures and its last progress update, if any."""
    failures, query = [], None
    try:
        query = start_query(failures.append)
        run_log.query_ids.add(query.id)
        _await_query(query, tracker)
        # Stopping a query interrupts the running batch, which does not count as a failure.
        failures = []
    except BatchTimeoutError as error:
        # Cancellation fails the sinks that were still writing, so attribute their failures to the timeout.
        query.stop()
        failures = [replace(failure, error=error) for failure in failures] or [
            StreamFailure(error)
        ]
    except Exception as error:
        failures = (
            [] if tracker.stopped_in_pause else failures or [StreamFailure(error)]
        )
    finally:
        if query:
            query.stop()
    tracker.stopped_in_pause = False
    recent_progress = query.recentProgress if query else []
    # Listener events are asynchronous and may arrive after this job has exited.
    for progress in recent_progress:
        run_log.note_progress(progress)
    return failures, recent_progress[-1] if recent_progress else None


def supervise(
    start_query: Callable[[FailureCallback], StreamingQuery],
    warehouse: Warehouse,
    backoff: Backoff = Backoff(),
    sleep: Callable[[float], None] = time.sleep,
    within_batch: bool = False,
) -> None:
    """Run the query returned by `start_query` until it completes or is stopped, restarting it after each failure.

    A `ValueError` indicates invalid input or a faulty job, such as a strict-mode rejection, an unknown table or a
    schema mismatch. Retrying cannot fix these, so it is raised immediately, as is any error once Spark has stopped.

    With `within_batch`, `start_query` must also accept the `retry_writes` argument of `start_stream`. Failed writes are
    then retried without reprocessing the whole batch. Once the delay reaches `backoff.ceiling`, the query is restarted
    instead, so rows do not stay cached during a long outage and a write with a stale plan is replanned.
    """
    spark = warehouse.spark
    run_log = RunLog(warehouse)
    tracker = _RetryTracker(run_log, backoff)
    if within_batch:
        start_query = partial(start_query, retry_writes=tracker.retry_writes)
    spark.streams.addListener(run_log)
    try:
        while True:
            failures, progress = _run_query_attempt(start_query, run_log, tracker)
            if not failures:
                return
            pause = tracker.pause_after(failures, progress)
            tracker.note(failures, progress, pause)
            if pause is None:
                raise (tracker.lasting(failures) or failures)[0].error
            sleep(pause)
    finally:
        spark.streams.removeListener(run_log)
