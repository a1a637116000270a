"""Streaming jobs that aggregate a log over clock-aligned intervals.

Each micro-batch adds partial aggregates to the intervals its messages fall in. Intervals are never
finalised, so the output does not depend on how the log is split into micro-batches.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, when

from logtally.functions.clock import (
    SECONDS_PER_MINUTE,
    batch_start,
    seconds_to_interval,
    interval_no,
)
from logtally.operators.groups import get_topic_sets
from logtally.operators.history import BATCH_COUNTS, count_per_batch, only_words
from logtally.operators.log import merge_ranges_per_batch, get_batch_ranges
from logtally.operators.packed_counts import (
    count_words_packed,
    estimate_task_count,
    unpack_counts,
)
from logtally.operators.spreading import Lookup
from logtally.session import alongside, materialize, clone_session
from logtally.settings import (
    LOG_BATCH_SECONDS,
    SHORT_PREVIEW_ROWS,
    SUBSCRIPTION_BATCH_SECONDS,
)
from logtally.sinks.batch_table import BatchTable, make_sum_merge
from logtally.sinks.console import show_leaders
from logtally.sources.log import MessageLog
from logtally.sources.tables import SCHEMAS
from logtally.streaming.job import LogJob

# Stored counts take a few bytes each, so a default-sized split has more rows than a task can sort.
_SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "8m"}


class BatchWordCount(LogJob):
    """Counts words per interval. All time-based views are derived from its `counts` table."""

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log, folder, interval)
        self.counts = self.table(
            "counts", BATCH_COUNTS, make_sum_merge("batch_start", "word")
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        counts = count_per_batch(messages, "msg_value", "appended_at", self.interval)
        self.counts.write(batch_id, counts)

    def result(self) -> DataFrame:
        return only_words(self.counts.read())


class BatchLedger(LogJob):
    """Maintains `ranges`: the offset range and message count per interval and partition."""

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log, folder, interval)
        self.ranges = self.table(
            "ranges",
            "batch_start timestamp_ntz, topic string, partition_no int, from_offset bigint, "
            "until_offset bigint, messages bigint, null_values bigint",
            merge_ranges_per_batch,
        )

    def source(self) -> DataFrame:
        # Only whether a value is null matters, so blank the payload to keep it out of the shuffle.
        return (
            super()
            .source()
            .withColumn("msg_value", when(col("msg_value").isNotNull(), ""))
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        self.ranges.write(batch_id, get_batch_ranges(messages, self.interval))

    def result(self) -> DataFrame:
        return self.ranges.read()


class SubscribedWordCount(LogJob):
    """Counts words per interval across the topics of each consumer group in `subscriptions`.

    Each subscribed topic is read and counted once, and the counts are shuffled in packed form. They
    are aggregated once per distinct topic set and then fanned out to its groups. Both steps run
    after the last shuffle.
    """

    drops_copies = True

    def __init__(
        self,
        log: MessageLog,
        subscriptions: DataFrame,
        folder: str,
        interval: int = SUBSCRIPTION_BATCH_SECONDS,
        preview: int = SHORT_PREVIEW_ROWS,
    ) -> None:
        super().__init__(log, folder, interval)
        topic_sets = materialize(get_topic_sets(subscriptions))
        set_members = topic_sets.select(
            "topic_set", explode("topics").alias("topic")
        ).distinct()
        self._sets_of_topic = Lookup(materialize(set_members), ["topic"])
        self._groups_of_set = Lookup(topic_sets.drop("topics"), ["topic_set"])
        self._preview = preview
        schema = f"group_name string, {BATCH_COUNTS}"
        self.counts = self.table(
            "counts", schema, make_sum_merge("group_name", "batch_start", "word")
        )
        preview_session = clone_session(self.spark, _SMALL_SPLIT_CONFIG)
        self._previewed = BatchTable(preview_session, self.path("counts"), schema)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().on_batch(
            self._sets_of_topic.join(batch_df, col("msg_offset"), "semi"), batch_id
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        packed_counts = self._packs(
            messages.select("*", batch_start("appended_at", self.interval))
        )
        key_cols = ["batch_start", "word"]
        partial_counts = unpack_counts(
            self._sets_of_topic.join(packed_counts, col("task"))
        )
        set_counts = partial_counts.groupBy("task", "topic_set", *key_cols).agg(
            F.sum("n").alias("n")
        )
        self.counts.write(
            batch_id, self._groups_of_set.join(set_counts, struct(*key_cols))
        )
        written_df = self._previewed.read_since(batch_id)
        show_leaders(
            written_df,
            f"Delivery {batch_id}",
            self._preview,
            ["batch_start", "group_name"],
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _packs(self, messages: DataFrame) -> DataFrame:
        """Return packed per-topic counts, co-locating each (interval, word) key in one `task`.

        Each interval is split into as many buckets (`lane`) as the largest interval needs tasks.
        """
        interval_sizes = messages.groupBy("batch_start").count()
        total_rows, max_rows = interval_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        num_tasks = estimate_task_count(self.spark, total_rows or 0)
        num_buckets = math.ceil(num_tasks * max_rows / total_rows) if total_rows else 1
        bucket_id = interval_no(col("batch_start"), self.interval) * num_buckets + col(
            "lane"
        )
        # Buckets don't divide evenly among tasks; doubling the task count avoids a 2x load on any.
        task_id = pmod(bucket_id, lit(2 * num_tasks)).cast("int")
        packed_counts = count_words_packed(
            messages, ["batch_start"], num_tasks, num_buckets
        )
        return packed_counts.withColumn("task", task_id).repartitionById(
            2 * num_tasks, "task"
        )


class EventTimeWordCount(LogJob):
    """Counts words per event-time window and quarantines messages with invalid timestamps.

    A message's event time may differ from its own append time by up to `tolerance` seconds. A
    watermark tracks the maximum event time, so one producer with a fast clock would make every
    other producer's data late. The log must provide both event time and append time.
    """

    columns = ("msg_key", "msg_value", "created_at")

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        interval: int = SECONDS_PER_MINUTE,
        tolerance: int = 2 * SECONDS_PER_MINUTE,
    ) -> None:
        if not log.has_two_clocks:
            raise ValueError(
                "Counting by event time needs both the sender's time and the log's."
            )
        super().__init__(log, folder, interval)
        self._tolerance = tolerance
        self.counts = self.table(
            "counts",
            "window_start timestamp_ntz, word string, n bigint",
            make_sum_merge("window_start", "word"),
        )
        self.set_aside = self.table(
            "set_aside", f"{SCHEMAS['log_messages']}, reason string"
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        delay = col("appended_at") - col("created_at")
        reason = (
            when(delay.isNull(), "without time")
            .when(delay > seconds_to_interval(self._tolerance), "late")
            .when(delay < seconds_to_interval(-self._tolerance), "ahead")
        )
        rejected_df = messages.filter(reason.isNotNull()).withColumn("reason", reason)
        valid_df = messages.filter(reason.isNull())
        counts = only_words(
            count_per_batch(valid_df, "msg_value", "created_at", self.interval)
        )
        with alongside(self.spark, lambda: self.set_aside.write(batch_id, rejected_df)):
            self.counts.write(
                batch_id, counts.withColumnRenamed("batch_start", "window_start")
            )

    def result(self) -> DataFrame:
        return self.counts.read()
