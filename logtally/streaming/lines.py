"""Word count jobs over a line stream, optionally combined with a message log."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.clock import to_utc_ntz
from logtally.keys import MESSAGE_KEY
from logtally.operators.counting import count_words, explode_unit_counts
from logtally.operators.history import BATCH_COUNTS, count_per_batch, only_words
from logtally.settings import LINE_BATCH_SECONDS, LOG_BATCH_SECONDS, SHORT_PREVIEW_ROWS
from logtally.sinks.batch_table import make_sum_merge
from logtally.sinks.console import show_leaders
from logtally.sources.log import MessageLog
from logtally.streaming.job import StreamJob
from logtally.streaming.memory import SeenOffsetStore


class LineWordCount(StreamJob):
    """Counts words for each interval in which lines were received. Counts are not cumulative.

    A late-arriving line is counted in the interval that contains its `received_at`.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        interval: int = LINE_BATCH_SECONDS,
        preview: int = SHORT_PREVIEW_ROWS,
    ) -> None:
        super().__init__(lines.sparkSession, folder, interval)
        self._lines = lines
        self._preview = preview
        self.counts = self.table(
            "counts", BATCH_COUNTS, make_sum_merge("batch_start", "word")
        )

    def source(self) -> DataFrame:
        return self._lines.select("received_at", "line_text")

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        counts = only_words(
            count_per_batch(rows, "line_text", "received_at", self.interval)
        )
        saved_counts = self.counts.write(batch_id, counts)
        show_leaders(
            saved_counts, f"Delivery {batch_id}", self._preview, per=["batch_start"]
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class MixedTextJob(StreamJob):
    """A job that unions a line stream and an optional message log under a single checkpoint."""

    def __init__(
        self, lines: DataFrame, log: MessageLog | None, folder: str, interval: int
    ) -> None:
        super().__init__(lines.sparkSession, folder, interval)
        self._lines = lines
        self._log = log

    def source(self) -> DataFrame:
        line_texts = _to_text_rows(self._lines, "line_text", "socket")
        if self._log is None:
            return line_texts
        messages = self._log.stream(self.interval)
        message_texts = _to_text_rows(
            messages, "msg_value", "log", *MESSAGE_KEY, "appended_at"
        )
        return message_texts.unionByName(line_texts, allowMissingColumns=True)

    @contextmanager
    def new_texts(self, rows: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the `text` and `origin` of a micro-batch's lines and deduplicated log messages."""
        if self._log is None:
            yield rows.select("text", "origin")
            return
        seen_offsets = SeenOffsetStore(self._log, self.path("seen"))
        is_from_log = col("origin") == "log"
        with seen_offsets.first_deliveries(
            rows.filter(is_from_log), batch_id
        ) as delivery:
            yield delivery.messages.unionByName(rows.filter(~is_from_log)).select(
                "text", "origin"
            )


class CombinedWordCount(MixedTextJob):
    """Maintains word `totals`, seeded from a backfill and updated from a line stream and a log.

    The backfill is written as the table's first batch, so it is not applied again on restart.
    """

    _ORIGINS = ("file", "socket", "log")

    def __init__(
        self,
        backfill: DataFrame,
        lines: DataFrame,
        log: MessageLog,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
    ) -> None:
        super().__init__(lines, log, folder, interval)
        self._backfill = _to_text_rows(backfill, "line_text", "file")
        self.totals = self.table(
            "totals",
            "word string, file_n bigint, socket_n bigint, log_n bigint, total bigint",
            make_sum_merge("word"),
        )

    def start(self, follow: bool = False) -> StreamingQuery:
        if not self.totals.next_batch_id():
            self.totals.write(0, self._count(self._backfill))
        return super().start(follow)

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self.new_texts(rows, batch_id) as texts:
            self.totals.write(batch_id + 1, self._count(texts))

    def result(self) -> DataFrame:
        return self.totals.read()

    def _count(self, texts: DataFrame) -> DataFrame:
        origin = col("origin")
        origin_counts = [
            count_if(origin == name).alias(f"{name}_n") for name in self._ORIGINS
        ]
        words = explode_unit_counts(texts, "text", keep=["origin"])
        return words.groupBy("word").agg(*origin_counts, count("*").alias("total"))


class WallClockWordCount(MixedTextJob):
    """Counts words on every processing-time trigger, even when no data has arrived.

    Spark skips triggers with no input, which makes an idle source look like a dead job. The input
    is therefore unioned with a heartbeat of one row per trigger, so every trigger runs a batch.
    `batches` records each batch's time and the number of rows that `arrived`, including duplicates.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        interval: int = LINE_BATCH_SECONDS,
        preview: int = SHORT_PREVIEW_ROWS,
        log: MessageLog | None = None,
    ) -> None:
        super().__init__(lines, log, folder, interval)
        self._preview = preview
        self._empty_in_a_row = 0
        self.counts = self.table("counts", "batch_no bigint, word string, n bigint")
        self.batches = self.table(
            "batches", "batch_no bigint, batch_time timestamp_ntz, arrived bigint"
        )

    def source(self) -> DataFrame:
        heartbeat_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        heartbeats = heartbeat_reader.load().select(
            to_utc_ntz(current_timestamp()).alias("batch_time")
        )
        return super().source().unionByName(heartbeats, allowMissingColumns=True)

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        batch_no = lit(batch_id).alias("batch_no")
        summary = rows.agg(
            batch_no,
            F.max("batch_time").alias("batch_time"),
            count("origin").alias("arrived"),
        )
        _, batch_time, num_input_rows = self.batches.write(batch_id, summary).first()
        title = f"Batch {batch_id} at {batch_time}: {num_input_rows} arrived"
        if num_input_rows:
            with self.new_texts(rows, batch_id) as texts:
                counts = count_words(texts, "text").select(batch_no, "word", "n")
                show_leaders(self.counts.write(batch_id, counts), title, self._preview)
        elif self._preview:
            print(title)
        self._empty_in_a_row = 0 if num_input_rows else self._empty_in_a_row + 1

    def run_until_quiet(self, max_empty_batches: int) -> Self:
        """Run continuously until `max_empty_batches` consecutive micro-batches are empty."""
        return self.run(
            follow=True, until=lambda: self._empty_in_a_row >= max_empty_batches
        )

    def result(self) -> DataFrame:
        """Return word counts per batch. A batch with no words has one row with a null `word`."""
        return (
            self.batches.read()
            .join(self.counts.read(), "batch_no", "left")
            .fillna({"n": 0})
        )


def _to_text_rows(
    df: DataFrame, text_col: str, origin: str, *keep_cols: str
) -> DataFrame:
    return df.select(
        *keep_cols, col(text_col).alias("text"), lit(origin).alias("origin")
    )
