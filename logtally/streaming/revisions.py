"""Stateful word counts with session expiry, content deduplication and retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from logtally.functions.clock import (
    SECONDS_PER_MINUTE,
    seconds_to_interval,
    epoch_micros,
)
from logtally.functions.text import split_words
from logtally.keys import MESSAGE_KEY, PARTITION_KEY
from logtally.operators.counting import explode_array_pair
from logtally.operators.spells import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from logtally.session import alongside, cached
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.batch_table import (
    WIDEST_SPAN,
    UpsertTable,
    SnapshotTable,
    make_sum_merge,
    unchanged,
)
from logtally.sinks.layouts import BucketedLayout
from logtally.sources.log import MessageLog
from logtally.streaming.job import LogJob, StreamJob

_MESSAGE_KEY_COLUMNS = [*PARTITION_KEY, "msg_key"]


class ExpiringWordCount(LogJob):
    """Keeps running totals in bounded `state`, moving idle words to `expired`.

    A word expires after more than `idle_timeout` seconds of inactivity, measured against the latest
    append time seen. A late message is still counted: it forms its own session, which `result`
    merges with any adjoining sessions.
    """

    def __init__(
        self,
        log: MessageLog,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
        idle_timeout: int = 5 * SECONDS_PER_MINUTE,
    ) -> None:
        super().__init__(log, folder, interval)
        self._idle = idle_timeout
        self.state = SnapshotTable(self.spark, self.path("state"), SESSION_SCHEMA)
        self.expired = self.table("expired", SESSION_SCHEMA)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        partial_sessions = build_partial_sessions(messages, self._idle).unionByName(
            self.state.read(before=batch_id)
        )
        with cached(merge_sessions(partial_sessions, self._idle)) as sessions:
            latest_time = sessions.agg(F.max("last_seen")).scalar()
            is_expired = (
                col("last_seen") + seconds_to_interval(self._idle) < latest_time
            )
            self.expired.write(batch_id, sessions.filter(is_expired))
            self.state.write(batch_id, sessions.filter(~is_expired))

    def result(self) -> DataFrame:
        """Return all sessions for each word, both expired and open."""
        # The state table is written last, so it determines which batches are complete in both.
        next_batch_id = self.state.next_batch_id()
        partial_sessions = self.expired.read(before=next_batch_id).unionByName(
            self.state.read(before=next_batch_id)
        )
        return merge_sessions(partial_sessions, self._idle)


class DeduplicatedWordCount(LogJob):
    """Keeps running totals, deduplicating messages that a producer resent at a new offset.

    Duplicates have the same partition, key, value and event time; messages without an event time
    are always treated as unique. `totals` holds each word's deduplicated `total` and its count in
    the discarded duplicates (`resent`).
    """

    columns = ("msg_key", "msg_value", "created_at")

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log, folder, interval)
        self.totals = self.table(
            "totals", "word string, total bigint, resent bigint", make_sum_merge("word")
        )
        self._digests = self.state_table(
            "digests", "digest binary", unchanged, "digest"
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        with cached(_deduplicate_by_content(messages)) as deduplicated_df:
            flagged_df = self._mark_new(deduplicated_df, batch_id)
            new_count = col("is_new").cast("int")
            totals = (
                flagged_df.withColumn("word", explode(split_words(col("msg_value"))))
                .groupBy("word")
                .agg(
                    F.sum(new_count).alias("total"),
                    F.sum(col("copies") - new_count).alias("resent"),
                )
            )
            new_digests = flagged_df.filter("is_new AND is_timed")
            with alongside(
                self.spark, lambda: self._digests.write(batch_id, new_digests)
            ):
                self.totals.write(batch_id, totals)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _mark_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add an `is_new` column that is true if no earlier batch had the same content."""
        lookup_keys = df.filter("is_timed").select("digest")
        seen_digests = self._digests.read(batch_id, matching=lookup_keys).withColumn(
            "is_new", lit(False)
        )
        return df.join(seen_digests, "digest", "left").fillna({"is_new": True})


def _deduplicate_by_content(messages: DataFrame) -> DataFrame:
    """Return each distinct message with its number of `copies` and a SHA-256 `digest`.

    Later batches use the digest as the deduplication key.
    """
    created_at = col("created_at")
    fallback_offset = when(created_at.isNull(), col("msg_offset")).alias("own_offset")
    content = struct(
        *_MESSAGE_KEY_COLUMNS,
        "msg_value",
        "own_offset",
        epoch_micros(created_at).alias("micros")
    )
    return (
        messages.groupBy(
            *_MESSAGE_KEY_COLUMNS, "msg_value", created_at, fallback_offset
        )
        .agg(count("*").alias("copies"))
        .select(
            unhex(sha2(to_json(content), 256)).alias("digest"),
            created_at.isNotNull().alias("is_timed"),
            "msg_value",
            "copies",
        )
    )


class LatestValueWordCount(StreamJob):
    """Counts the words in each key's latest value, retracting them when the value is replaced.

    The value with the highest offset wins, so duplicates and late arrivals have no effect. A
    deleted key keeps a tombstone with its offset in `values` so an older message cannot restore it.
    """

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log.spark, folder, interval)
        self._log = log
        self.values = UpsertTable(
            self.spark,
            self.path("values"),
            "topic string, partition_no int, msg_key string, msg_offset bigint, msg_value string",
            _MESSAGE_KEY_COLUMNS,
            WIDEST_SPAN,
            BucketedLayout(*_MESSAGE_KEY_COLUMNS),
        )
        self._counts = self.table(
            "counts",
            "topic string, word string, n bigint",
            make_sum_merge("topic", "word"),
        )

    def source(self) -> DataFrame:
        messages = self._log.stream(self.interval).select(
            *MESSAGE_KEY, "msg_key", "msg_value"
        )
        return messages.filter(col("msg_key").isNotNull())

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy(*_MESSAGE_KEY_COLUMNS).agg(
            F.max("msg_offset").alias("msg_offset"),
            max_by("msg_value", "msg_offset").alias("msg_value"),
        )
        previous_df = self.values.read(
            before=batch_id, matching=latest_df.select(*_MESSAGE_KEY_COLUMNS)
        )
        joined_df = latest_df.join(
            previous_df.toDF(*_MESSAGE_KEY_COLUMNS, "old_offset", "old_value"),
            _MESSAGE_KEY_COLUMNS,
            "left",
        )
        is_newer = col("old_offset").isNull() | (col("msg_offset") > col("old_offset"))
        with cached(joined_df.filter(is_newer)) as changes:
            added = split_words(col("msg_value"))
            removed = split_words(col("old_value"))
            deltas = (
                explode_array_pair(changes, added, removed, ["topic"])
                .groupBy("topic", "word")
                .agg(F.sum(when(col("in_first"), 1).otherwise(-1)).alias("n"))
            )
            with alongside(self.spark, lambda: self.values.write(batch_id, changes)):
                self._counts.write(batch_id, deltas.filter(col("n") != 0))

    def result(self) -> DataFrame:
        """Return the count `n` of each word in each topic's latest values."""
        return self._counts.read().filter(col("n") > 0)
