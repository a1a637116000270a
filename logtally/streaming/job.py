"""Base classes and lifecycle management for streaming jobs."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.filesystem import Folder
from logtally.keys import MESSAGE_KEY
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.batch_table import WIDEST_SPAN, BatchTable, MergeFunction
from logtally.sinks.layouts import BucketedLayout
from logtally.sources.log import MessageLog
from logtally.streaming.memory import SeenOffsetStore

# Polled while a job runs; the job stops once it returns True.
StopCondition = Callable[[], bool]

# Polling intervals for running queries and for a query that is being stopped, respectively.
_WATCH_SECONDS = 0.2
_STOP_SECONDS = 0.01


class StreamJob(ABC):
    """A single streaming query that stores its checkpoint and tables in `folder`.

    A job created with the same `folder` resumes from the checkpoint. After a failure, Spark replays
    the unfinished micro-batch through `on_batch` with the same batch ID and rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, interval: int) -> None:
        if interval < 1:
            raise ValueError(
                f"The batch interval must be at least 1 second, got {interval}."
            )
        self.spark = spark
        self.folder = folder
        self.interval = interval
        # Makes micro-batch processing and `stop` mutually exclusive.
        self._turn = threading.Lock()
        self._last_handled: int | None = None

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return a snapshot of the job's output so far; it does not reflect later micro-batches."""

    def start(self, follow: bool = False) -> StreamingQuery:
        """Start the query: process the available data and finish.

        With `follow`, keep running and trigger every `interval` seconds instead.
        """
        writer = (
            self.source()
            .writeStream.foreachBatch(self._handle_unless_stopping)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
        )
        if follow:
            return writer.trigger(processingTime=f"{self.interval} seconds").start()
        return writer.trigger(availableNow=True).start()

    def stop(self, query: StreamingQuery) -> None:
        """Gracefully stop the query from `start` once the current micro-batch is checkpointed."""
        with self._turn:
            try:
                while query.isActive and not self._is_checkpointed():
                    time.sleep(_STOP_SECONDS)
            finally:
                query.stop()

    def run(self, follow: bool = False, until: StopCondition | None = None) -> Self:
        """Run the query until it finishes, fails or `until` returns True, then stop it."""
        run_jobs([self], follow, until)
        return self

    def path(self, name: str) -> str:
        """Return the path of `name` in the job's directory."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> BatchTable:
        """Return a table stored in the job's directory."""
        return BatchTable(self.spark, self.path(name), schema, merge_fn)

    def state_table(
        self, name: str, schema: str, merge_fn: MergeFunction, *keys: str
    ) -> BatchTable:
        """Return a table in the job's directory, bucketed by `keys` for per-batch lookups."""
        return BatchTable(
            self.spark,
            self.path(name),
            schema,
            merge_fn,
            WIDEST_SPAN,
            BucketedLayout(*keys),
        )

    def _handle_unless_stopping(self, rows: DataFrame, batch_id: int) -> None:
        if not self._turn.acquire(blocking=False):
            raise InterruptedError(
                f"The job is stopping; batch {batch_id} awaits its next start."
            )
        try:
            self.on_batch(rows, batch_id)
            self._last_handled = batch_id
        finally:
            self._turn.release()

    def _is_checkpointed(self) -> bool:
        commit_file = Folder(
            self.spark, self.path(f"checkpoint/commits/{self._last_handled}")
        )
        return self._last_handled is None or commit_file.exists()


class LogJob(StreamJob):
    """A job that passes each log message to `process` in exactly one micro-batch.

    This holds even with out-of-order or duplicate delivery. Late messages are never dropped.
    """

    # Columns the job needs besides the message key and append time; the rest are never read.
    columns: Sequence[str] = ("msg_value",)
    # Whether `process` deduplicates within a micro-batch itself, reusing a shuffle it already needs.
    drops_copies = False

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log.spark, folder, interval)
        self.log = log
        self._seen = SeenOffsetStore(log, self.path("seen"), interval)

    @abstractmethod
    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Process the previously unseen messages of a micro-batch."""

    def source(self) -> DataFrame:
        return self._needed(self.log.stream(self.interval))

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(
            rows, batch_id, copies=self.drops_copies
        ) as delivery:
            self.process(delivery.messages, batch_id)

    def _needed(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, "appended_at", *self.columns)


def run_jobs(
    jobs: Sequence[StreamJob], follow: bool = False, until: StopCondition | None = None
) -> None:
    """Run jobs concurrently until all finish, one fails or `until` returns True, then stop them."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(follow))
            stack.callback(job.stop, queries[-1])
        while queries and not (until and until()):
            queries = [
                query for query in queries if not query.awaitTermination(_WATCH_SECONDS)
            ]


def after(seconds: float) -> StopCondition:
    """Return a stop condition that becomes true once `seconds` seconds have elapsed."""
    deadline = time.monotonic() + seconds
    return lambda: time.monotonic() >= deadline
