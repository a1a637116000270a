"""Streaming jobs that process all available input from the tables in a data directory.

Each function returns its job's output. When rerun with the same `output`, a job resumes from its
checkpoint and reads only the files added to the tables since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.counting import explode_unit_counts
from logtally.operators.files import explode_file_lines
from logtally.operators.groups import subscriptions
from logtally.session import new_temp_path
from logtally.sinks.offset_store import copy_of_store
from logtally.sources.log import FileLog, BinaryFileLog
from logtally.sources.tables import read_table, read_text_table, stream_table
from logtally.streaming.consumer import DirectWordCount
from logtally.streaming.lines import (
    CombinedWordCount,
    LineWordCount,
    WallClockWordCount,
)
from logtally.streaming.per_batch import (
    BatchWordCount,
    EventTimeWordCount,
    SubscribedWordCount,
)
from logtally.streaming.revisions import (
    ExpiringWordCount,
    LatestValueWordCount,
    DeduplicatedWordCount,
)
from logtally.streaming.running import (
    HeavyHittersWordCount,
    RunningTotals,
    RunningWordCount,
)
from logtally.streaming.tables import GroupOffsets


def socket_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in the socket lines per one-second batch."""
    output = output or new_temp_path(spark, "socket_word_count")
    return (
        LineWordCount(stream_table(spark, data_dir, "socket_lines"), output)
        .run()
        .result()
    )


def running_line_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running word totals over socket lines, emitting the full state after each batch."""
    words_df = explode_unit_counts(
        stream_table(spark, data_dir, "socket_lines"), "line_text"
    )
    output = output or new_temp_path(spark, "running_line_word_count")
    return RunningTotals(words_df, output, complete=True).run().result()


def wall_clock_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quiet_batches: int = 2,
) -> DataFrame:
    """Count words in lines and messages per second of processing time until both are idle."""
    lines_df = stream_table(spark, data_dir, "socket_lines")
    log = FileLog.in_folder(spark, data_dir)
    job = WallClockWordCount(
        lines_df, output or new_temp_path(spark, "wall_clock_word_count"), log=log
    )
    return job.run_until_quiet(quiet_batches).result()


def subscribed_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words per consumer group and minute across the group's subscribed topics."""
    subscriptions_df = subscriptions(read_table(spark, data_dir, "consumer_groups"))
    output = output or new_temp_path(spark, "subscribed_word_count")
    job = SubscribedWordCount(
        FileLog.in_folder(spark, data_dir), subscriptions_df, output
    )
    return job.run().result()


def direct_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count log words per five-second batch, resuming from and advancing the stored offsets."""
    output = output or new_temp_path(spark, "direct_word_count")
    offset_store = copy_of_store(spark, data_dir, output)
    return (
        DirectWordCount(FileLog.in_folder(spark, data_dir), offset_store, output)
        .run()
        .result()
    )


def running_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running word totals over the log, resuming from and advancing the stored offsets."""
    output = output or new_temp_path(spark, "running_word_count")
    offset_store = copy_of_store(spark, data_dir, output)
    return (
        RunningWordCount(FileLog.in_folder(spark, data_dir), offset_store, output)
        .run()
        .result()
    )


def wire_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode binary records on read and count their words per five-second batch."""
    output = output or new_temp_path(spark, "wire_word_count")
    return (
        BatchWordCount(BinaryFileLog.in_folder(spark, data_dir), output).run().result()
    )


def event_time_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words per one-minute event-time window, excluding quarantined messages."""
    output = output or new_temp_path(spark, "event_time_word_count")
    return EventTimeWordCount(FileLog.in_folder(spark, data_dir), output).run().result()


def expiring_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each word per session window, with an inactivity timeout of five minutes."""
    output = output or new_temp_path(spark, "expiring_word_count")
    return ExpiringWordCount(FileLog.in_folder(spark, data_dir), output).run().result()


def resend_free_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute deduplicated word totals, with a separate count for producer retries."""
    output = output or new_temp_path(spark, "resend_free_word_count")
    return (
        DeduplicatedWordCount(FileLog.in_folder(spark, data_dir), output).run().result()
    )


def latest_value_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words per topic, using only the latest value of each message key."""
    output = output or new_temp_path(spark, "latest_value_word_count")
    return (
        LatestValueWordCount(FileLog.in_folder(spark, data_dir), output).run().result()
    )


def approx_heavy_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find heavy hitters (at least 0.1% of the log's words) using fixed-size state."""
    output = output or new_temp_path(spark, "approx_heavy_words")
    return (
        HeavyHittersWordCount(FileLog.in_folder(spark, data_dir), output).run().result()
    )


def backfill_then_stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill word totals from text files, then update them from socket lines and the log."""
    job = CombinedWordCount(
        explode_file_lines(read_text_table(spark, data_dir, "text_files")),
        stream_table(spark, data_dir, "socket_lines"),
        FileLog.in_folder(spark, data_dir),
        output or new_temp_path(spark, "backfill_then_stream_word_count"),
    )
    return job.run().result()


def latest_group_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each consumer group's latest offsets from the stream of offset commits."""
    output = output or new_temp_path(spark, "latest_group_offsets")
    return (
        GroupOffsets(stream_table(spark, data_dir, "offset_commits"), output)
        .run()
        .result()
    )
