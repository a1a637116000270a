"""Streaming jobs that maintain cumulative word counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.counting import count_words, top_words_per_group
from logtally.operators.sketches import HeavyHitters
from logtally.session import with_session_config
from logtally.settings import LOG_BATCH_SECONDS, SHORT_PREVIEW_ROWS
from logtally.sinks.batch_table import UpsertTable, SnapshotTable, make_sum_merge
from logtally.sinks.console import show_leaders
from logtally.sinks.offset_store import Store
from logtally.sources.log import MessageLog
from logtally.streaming.consumer import Commit, Consumer
from logtally.streaming.job import LogJob, StreamJob

_TOTALS_SCHEMA = "word string, total bigint"
# The state never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningTotals(StreamJob):
    """Aggregates a stream of counts (`word`, `n`) into non-expiring totals in Spark's state store.

    Each batch emits the updated words, or all words if `complete` is set. State is hash-partitioned
    by word into `partitions` partitions, one per core by default; the number is fixed on the first
    run. Pass an aggregate function as `keep` to use it instead of the sum.
    """

    def __init__(
        self,
        counts: DataFrame,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
        complete: bool = False,
        partitions: int | None = None,
        preview: int = SHORT_PREVIEW_ROWS,
        keep: Callable[[str], Column] = F.sum,
    ) -> None:
        super().__init__(counts.sparkSession, folder, interval)
        self.output_mode = "complete" if complete else "update"
        self._counts = counts
        self._keep = keep
        self._partitions = partitions or self.spark.sparkContext.defaultParallelism
        self._preview = preview
        if complete:
            self.totals = SnapshotTable(
                self.spark, self.path("snapshots"), _TOTALS_SCHEMA
            )
        else:
            self.totals = UpsertTable(
                self.spark, self.path("totals"), _TOTALS_SCHEMA, ["word"]
            )

    def source(self) -> DataFrame:
        config = _STATE_STORE_CONFIG | {
            "spark.sql.shuffle.partitions": str(self._partitions)
        }
        counts = with_session_config(self._counts, config)
        return counts.groupBy("word").agg(self._keep("n").alias("total"))

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        written_df = self.totals.write(batch_id, batch_df)
        show_leaders(
            written_df, f"Totals after batch {batch_id}", self._preview, by="total"
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class RunningWordCount(Consumer):
    """Resumes a log from stored offsets and maintains a cumulative total for each word.

    Each batch writes its counts to `totals` under its batch ID before committing its offsets. This
    keeps totals and offsets consistent after a restart, and the cost of a batch depends only on the
    words it contains. With `complete`, each batch also writes all totals to `snapshots`. If
    `partitions` is set, each batch's counts are repartitioned by word into that many partitions.
    """

    def __init__(
        self,
        log: MessageLog,
        store: Store,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
        commit: Commit = Commit.AFTER_WORK,
        complete: bool = False,
        partitions: int | None = None,
        preview: int = SHORT_PREVIEW_ROWS,
    ) -> None:
        super().__init__(log, store, folder, interval, commit)
        self._complete = complete
        self._partitions = partitions
        self._preview = preview
        self.totals = self.state_table(
            "totals", _TOTALS_SCHEMA, make_sum_merge("word"), "word"
        )
        self.snapshots = SnapshotTable(
            self.spark, self.path("snapshots"), _TOTALS_SCHEMA
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        counts = count_words(messages, "msg_value").withColumnRenamed("n", "total")
        if self._partitions:
            counts = counts.repartition(self._partitions, "word")
        preview_df = self.totals.write(batch_id, counts)
        if self._complete:
            preview_df = self.snapshots.write(batch_id, self.totals.read())
        elif self._preview and batch_id:
            top_words = top_words_per_group(preview_df, (), "total", self._preview)
            preview_df = self.totals.read(matching=top_words.select("word"))
        show_leaders(
            preview_df, f"Totals after batch {batch_id}", self._preview, by="total"
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def beside(self, previous_df: DataFrame, column_name: str) -> DataFrame:
        """Return each word's current `total`, with its total in `previous_df` as `column_name`."""
        previous_totals = previous_df.withColumnRenamed("total", column_name)
        return previous_totals.join(self.result(), "word", "right").fillna(
            {column_name: 0}
        )


class HeavyHittersWordCount(LogJob):
    """Tracks the most frequent words using a fixed-size sketch stored in `summary`."""

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
        rarity: int = 1000,
    ) -> None:
        super().__init__(log, folder, interval)
        self._sketch = HeavyHitters(rarity)
        self.summary = SnapshotTable(
            self.spark, self.path("summary"), "word string, n bigint"
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        counts = count_words(messages, "msg_value")
        self.summary.write(batch_id, self._sketch.update(previous_summary, counts))

    def result(self) -> DataFrame:
        """Return words with a relative frequency of at least 1 / `rarity`, plus some just below."""
        return self._sketch.report(self.summary.read())
