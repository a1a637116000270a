"""Time-series views of a streamed log, derived from per-batch tables maintained by streaming jobs.

Late-arriving messages update every row they affect. When rerun with the same `output`, a job
resumes from its checkpoint and reads only the files added to the log since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.clock import SECONDS_PER_MINUTE
from logtally.keys import PARTITION_KEY
from logtally.operators import history
from logtally.operators.batch_ranges import uncapped_ranges
from logtally.operators.counting import top_words_per_group
from logtally.operators.log import with_commit_record
from logtally.operators.offset_tree import with_start_offsets
from logtally.session import new_temp_path
from logtally.settings import LOG_BATCH_SECONDS, LONG_PREVIEW_ROWS, SHORT_PREVIEW_ROWS
from logtally.sources.log import FileLog
from logtally.sources.tables import read_tables
from logtally.streaming.history import RunningChanges, RunningSnapshots
from logtally.streaming.per_batch import BatchLedger, BatchWordCount


def _counts(
    spark: SparkSession, data_dir: str, output: str | None, seconds: int
) -> DataFrame:
    output_dir = output or new_temp_path(spark, "batch_word_count")
    return (
        BatchWordCount(FileLog.in_folder(spark, data_dir), output_dir, seconds)
        .run()
        .counts.read()
    )


def _compute_batch_ranges(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output_dir = output or new_temp_path(spark, "batch_ledger")
    return BatchLedger(FileLog.in_folder(spark, data_dir), output_dir).run().result()


def batch_record_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the messages in each five-second batch and the empty batches directly before it."""
    return history.batch_sizes(
        _compute_batch_ranges(spark, data_dir, output), LOG_BATCH_SECONDS
    )


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each partition's offset range per batch, with its offset store commit record."""
    return with_commit_record(
        _compute_batch_ranges(spark, data_dir, output).drop("null_values")
    )


def planned_batch_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return contiguous offset ranges from the stored offsets onward, empty for idle partitions.

    Every partition that is listed, has a stored offset or has a message gets a range in every
    five-second batch. Empty batches are included unless the gap lasts more than an hour.
    """
    topic_partitions, offset_nodes = read_tables(
        spark, data_dir, "topic_partitions", "offset_nodes"
    )
    arrivals = _compute_batch_ranges(spark, data_dir, output).withColumnRenamed(
        "until_offset", "end_offset"
    )
    partitions = topic_partitions.unionByName(
        arrivals.select(*PARTITION_KEY)
    ).distinct()
    start_offsets = with_start_offsets(partitions, offset_nodes, "full").withColumn(
        "next_offset", col("start_offset")
    )
    ranges = uncapped_ranges(arrivals, start_offsets, PARTITION_KEY, LOG_BATCH_SECONDS)
    return ranges.select("batch_start", *PARTITION_KEY, "from_offset", "until_offset")


def batch_top_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = LONG_PREVIEW_ROWS,
) -> DataFrame:
    """Return the most frequent words in each five-second batch."""
    counts = history.only_words(_counts(spark, data_dir, output, LOG_BATCH_SECONDS))
    return top_words_per_group(counts, ["batch_start"], "n", limit)


def running_count_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write running totals for only the words updated in each five-second batch."""
    output = output or new_temp_path(spark, "running_count_changes")
    return RunningChanges(FileLog.in_folder(spark, data_dir), output).run().result()


def running_count_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a full snapshot of the running counts after every minute, each to its own directory."""
    output = output or new_temp_path(spark, "running_count_snapshots")
    return (
        RunningSnapshots(FileLog.in_folder(spark, data_dir), output, SECONDS_PER_MINUTE)
        .run()
        .result()
    )


def running_top_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = SHORT_PREVIEW_ROWS,
) -> DataFrame:
    """Return the top words by running count after each five-second batch."""
    counts = _counts(spark, data_dir, output, LOG_BATCH_SECONDS)
    return history.running_leaders(counts, LOG_BATCH_SECONDS, limit)


def sliding_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words over a five-minute window that slides every minute."""
    return history.sliding_counts(
        _counts(spark, data_dir, output, SECONDS_PER_MINUTE),
        SECONDS_PER_MINUTE,
        5 * SECONDS_PER_MINUTE,
    )


def trending_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return words that occur more often in a minute than in the previous five minutes combined."""
    counts = _counts(spark, data_dir, output, SECONDS_PER_MINUTE)
    return history.trending(counts, SECONDS_PER_MINUTE, look_back=5, min_count=5)
