"""Consumer group queries: subscriptions, offsets, lag and log retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from logtally.keys import CONSUMER_KEY
from logtally.operators import groups
from logtally.operators.commits import get_committed_offsets
from logtally.operators.log import get_partition_bounds
from logtally.session import materialize, new_temp_path
from logtally.settings import MAX_RATE
from logtally.sinks.batch_table import BatchTable
from logtally.sinks.folders import write_table
from logtally.sinks.offset_store import ManyGroupStore, group_offset_store
from logtally.sources.log import FileLog
from logtally.sources.tables import UNLIMITED_FILES, read_table, read_tables, table_path
from logtally.streaming.groups import RateLimitedWordCount


def _read_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_committed_offsets(read_table(spark, data_dir, "offset_commits"))


def group_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each group's subscribed topics against the topic partition metadata."""
    group_configs, topic_partitions = read_tables(
        spark, data_dir, "consumer_groups", "topic_partitions"
    )
    return groups.check_subscriptions(group_configs, topic_partitions)


def group_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each group's start offsets from its commits, falling back to its reset policy."""
    group_configs, topic_partitions, messages = read_tables(
        spark, data_dir, "consumer_groups", "topic_partitions", "log_messages"
    )
    return groups.resolve_start_offsets(
        group_configs,
        topic_partitions,
        _read_committed_offsets(spark, data_dir),
        messages,
    )


def split_offset_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the shared offset store to one keyed by group, so groups can't overwrite each other."""
    group_configs, topic_partitions, nodes = read_tables(
        spark, data_dir, "consumer_groups", "topic_partitions", "offset_nodes"
    )
    offsets = materialize(
        groups.migrate_shared_offsets(
            group_configs,
            topic_partitions,
            _read_committed_offsets(spark, data_dir),
            nodes,
        )
    )
    group_offset_store(
        spark, output or new_temp_path(spark, "split_offset_store")
    ).upsert(offsets)
    return offsets


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each group's latest commit and each partition's end offset."""
    return groups.compute_consumer_lag(
        _read_committed_offsets(spark, data_dir),
        read_table(spark, data_dir, "log_messages"),
    )


def unread_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partitions that a group subscribes to but has never consumed."""
    tables = read_tables(
        spark, data_dir, "consumer_groups", "batch_ranges", "log_messages"
    )
    return groups.find_unconsumed_partitions(*tables)


def linked_consumer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of groups linked by shared topics.

    Groups in the same component must migrate offset stores together.
    """
    return groups.find_group_components(read_table(spark, data_dir, "consumer_groups"))


def group_resume_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the words in each group's unread messages, then store every group's next offsets.

    The first run in `output` starts from the committed offsets; later runs resume from the stored
    offsets. If a run fails before storing its offsets, the next run overwrites its output.
    """
    output = output or new_temp_path(spark, "group_resume_word_count")
    group_configs, messages = read_tables(
        spark, data_dir, "consumer_groups", "log_messages"
    )
    store = group_offset_store(spark, f"{output}/offsets")
    batch_id = store.next_batch_id()
    stored_offsets = store.read()
    offsets = stored_offsets.unionByName(
        _read_committed_offsets(spark, data_dir).join(
            stored_offsets, CONSUMER_KEY, "left_anti"
        )
    )
    positions = materialize(
        groups.positions(group_configs, offsets, get_partition_bounds(messages))
    )
    counts_table = BatchTable(
        spark, f"{output}/counts", "group_name string, word string, n bigint"
    )
    word_counts = counts_table.write(
        batch_id, groups.count_unread_words(positions, messages)
    )
    store.write(
        batch_id,
        positions.withColumn("next_offset", greatest("next_offset", "end_offset")),
    )
    return word_counts


def group_consumer_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rate: int = MAX_RATE,
) -> DataFrame:
    """Run all groups with a per-partition rate limit and return the offset ranges they consumed.

    The job counts each group's words per batch and maintains the `offsets` store in `output`,
    seeded from the committed offsets. It sets its own batch boundaries, so it reads all pending
    files at once.
    """
    output = output or new_temp_path(spark, "group_consumer_ledger")
    group_configs, topic_partitions = read_tables(
        spark, data_dir, "consumer_groups", "topic_partitions"
    )
    log = FileLog(
        spark,
        table_path(data_dir, "log_messages"),
        None,
        UNLIMITED_FILES,
        topic_partitions,
    )
    store = ManyGroupStore(
        spark, f"{output}/offsets", groups.subscriptions(group_configs)
    )
    if not store.table.next_batch_id():
        store.table.upsert(_read_committed_offsets(spark, data_dir))
    return (
        RateLimitedWordCount(log, store, output, max_rate=max_rate)
        .run()
        .result()
        .drop("finished")
    )


def consumed_log_trim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the log without the messages that all subscribers have consumed.

    The source log is not modified.
    """
    group_configs, messages = read_tables(
        spark, data_dir, "consumer_groups", "log_messages"
    )
    retention = groups.Retention(
        messages, group_configs, _read_committed_offsets(spark, data_dir)
    )
    write_table(retention.kept(), output or new_temp_path(spark, "consumed_log_trim"))
    return retention.summary()
