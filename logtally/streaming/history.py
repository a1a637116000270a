"""Jobs that maintain running totals per interval and correct them for late-arriving messages.

Each micro-batch rewrites only the intervals from the earliest affected one onward. The totals
before that interval are the latest totals minus the counts since, so older history is never reread.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logtally.functions.clock import seconds_to_interval, interval_no, interval_start
from logtally.operators import history
from logtally.session import alongside
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.batch_table import UpsertTable, make_sum_merge
from logtally.sinks.layouts import TimePartitionedLayout, Layout
from logtally.sources.log import MessageLog
from logtally.streaming.job import LogJob

_HISTORY_KEY = ["batch_start", "word"]


class _HistoryJob(LogJob):
    """Maintains the `history` table, with one row per interval and word, computed by `derive`."""

    schema: str
    layout = Layout()
    # Whether each word's rows can be computed independently of other words.
    by_word: bool

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log, folder, interval)
        self._counts = self.table(
            "counts", history.BATCH_COUNTS, make_sum_merge(*_HISTORY_KEY)
        )
        self._totals = self.state_table(
            "totals", "word string, n bigint", make_sum_merge("word"), "word"
        )
        self.history = UpsertTable(
            self.spark,
            self.path("history"),
            self.schema,
            _HISTORY_KEY,
            layout=self.layout,
        )

    @abstractmethod
    def derive(self, counts: DataFrame) -> DataFrame:
        """Compute history rows from per-interval word counts."""

    def process(self, messages: DataFrame, batch_id: int) -> None:
        counts = history.count_per_batch(
            messages, "msg_value", "appended_at", self.interval
        )
        new_counts = self._counts.write(batch_id, counts)
        deltas = make_sum_merge("word")(
            history.only_words(new_counts).drop("batch_start")
        )
        with alongside(self.spark, lambda: self._totals.write(batch_id, deltas)):
            updates = (
                self._revised(new_counts, batch_id)
                if batch_id
                else self.derive(new_counts)
            )
            self.history.write(batch_id, updates)

    def result(self) -> DataFrame:
        return self.history.read()

    def _revised(self, new_counts: DataFrame, batch_id: int) -> DataFrame:
        (earliest_interval,) = new_counts.agg(
            interval_no(F.min("batch_start"), self.interval)
        ).first()
        cutoff = interval_start(lit(earliest_interval), self.interval)
        is_recent = col("batch_start") >= cutoff
        affected_words = new_counts.select("word") if self.by_word else None
        prior_counts = history.only_words(
            self._counts.read(batch_id, affected_words)
        ).filter(is_recent)
        signed_counts = self._totals.read(batch_id, affected_words).union(
            prior_counts.select("word", -col("n"))
        )
        baseline_totals = make_sum_merge("word")(signed_counts).filter(col("n") > 0)
        recent_counts = self._counts.read(matching=affected_words).filter(is_recent)
        baseline_rows = baseline_totals.withColumn(
            "batch_start", cutoff - seconds_to_interval(self.interval)
        )
        return self.derive(recent_counts.unionByName(baseline_rows)).filter(is_recent)


class RunningChanges(_HistoryJob):
    """Maintains the increment and running total of each word that changed in an interval."""

    schema = "batch_start timestamp_ntz, word string, added bigint, total bigint"
    by_word = True

    def derive(self, counts: DataFrame) -> DataFrame:
        return history.running_totals(history.only_words(counts))


class RunningSnapshots(_HistoryJob):
    """Maintains a snapshot of all word totals per interval, each in a self-contained directory."""

    schema = "batch_start timestamp_ntz, word string, total bigint"
    layout = TimePartitionedLayout("batch_start")
    by_word = False

    def derive(self, counts: DataFrame) -> DataFrame:
        return history.snapshots(counts)
