"""Audit and recovery queries over the ledger of offset ranges planned by past consumer runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.keys import CONSUMER_KEY
from logtally.operators import ledger
from logtally.operators.commits import parse_valid_commits
from logtally.operators.groups import count_words_in_ranges
from logtally.session import materialize, new_temp_path
from logtally.sinks.batch_table import SnapshotTable
from logtally.sinks.folders import write_table
from logtally.sinks.offset_store import ManyGroupStore, group_offset_store
from logtally.sources.log import FileLog
from logtally.sources.tables import read_table, read_tables
from logtally.streaming.groups import GroupRunningCount


def _read_ranges_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "batch_ranges", "log_messages")


def range_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and inverted offset ranges across consecutive batches."""
    return ledger.find_discontinuities(read_table(spark, data_dir, "batch_ranges"))


def consumer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each group's outages, with their stop and resume times."""
    return ledger.find_outages(
        *read_tables(spark, data_dir, "batch_ranges", "consumer_groups")
    )


def ledger_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each group's finished ranges into contiguous ranges and write the compacted ledger."""
    compacted_ranges = ledger.compact_ranges(
        read_table(spark, data_dir, "batch_ranges")
    )
    return write_table(
        compacted_ranges, output or new_temp_path(spark, "ledger_compaction")
    )


def ledger_recovery_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a lost offset store with offsets from which each group can resume without data loss."""
    offsets = materialize(
        ledger.get_recovery_offsets(read_table(spark, data_dir, "batch_ranges"))
    )
    store = group_offset_store(
        spark, output or new_temp_path(spark, "ledger_recovery_offsets")
    )
    store.upsert(offsets.withColumnRenamed("safe_offset", "next_offset"))
    return offsets


def running_count_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover each group's totals and offsets from the ledger and the log, then resume counting.

    The `offsets` store is seeded by `ledger_recovery_offsets`, and the initial state holds the
    group's word counts below those offsets. Later runs in `output` only read new messages.
    """
    output = output or new_temp_path(spark, "running_count_recovery")
    ranges, messages = _read_ranges_and_log(spark, data_dir)
    start_offsets = materialize(
        ranges.groupBy(*CONSUMER_KEY).agg(F.min("from_offset").alias("from_offset"))
    )
    store = ManyGroupStore(
        spark, f"{output}/offsets", start_offsets.select(*CONSUMER_KEY)
    )
    job = GroupRunningCount(FileLog.in_folder(spark, data_dir), store, output)
    if not job.has_state():
        recovery_offsets = ledger_recovery_offsets(spark, data_dir, f"{output}/offsets")
        processed_ranges = start_offsets.join(
            recovery_offsets.withColumnRenamed("safe_offset", "until_offset"),
            CONSUMER_KEY,
        )
        job.restore(count_words_in_ranges(processed_ranges, messages))
    return job.run().result()


def commit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges that were finished but never committed, or committed but never finished."""
    ranges, commit_records = read_tables(
        spark, data_dir, "batch_ranges", "offset_commits"
    )
    return ledger.commit_mismatches(ranges, parse_valid_commits(commit_records))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each group lost, processed once or processed more than once."""
    return ledger.compute_delivery_stats(*_read_ranges_and_log(spark, data_dir))


def delivery_word_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each group's word counts caused by lost and reprocessed batches."""
    return ledger.compute_word_count_drift(*_read_ranges_and_log(spark, data_dir))


def replay_failed_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word counts of unfinished batches, replacing any previous replay.

    Stored offsets are neither read nor modified.
    """
    replay_table = SnapshotTable(
        spark,
        output or new_temp_path(spark, "replay_failed_batches"),
        "group_name string, batch_no bigint, word string, n bigint",
    )
    counts = ledger.count_failed_words(*_read_ranges_and_log(spark, data_dir))
    return replay_table.write(replay_table.next_batch_id(), counts)


def message_read_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's latency from message append to first successful read."""
    return ledger.compute_read_latency(*_read_ranges_and_log(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past batch's lag behind the log end offsets as of its batch time."""
    return ledger.compute_lag_history(*_read_ranges_and_log(spark, data_dir))
