"""Offset store maintenance: reading, bootstrapping, validating and updating offsets."""

from pyspark.sql import DataFrame, SparkSession

from logtally.keys import PARTITION_KEY, CONSUMER_KEY
from logtally.operators import commits, offset_tree
from logtally.operators.log import get_partition_bounds
from logtally.session import materialize, new_temp_path
from logtally.sinks.folders import write_table
from logtally.sinks.offset_store import commit_quarantine, copy_of_store
from logtally.sources.tables import read_table, read_tables


def stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the offset tree into a table of offsets, flagging invalid nodes."""
    return offset_tree.list_offsets(read_table(spark, data_dir, "offset_nodes"))


def offset_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every offset tree node with its child count, flagging unexpected and orphaned nodes."""
    return offset_tree.audit_tree(read_table(spark, data_dir, "offset_nodes"))


def bootstrap_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each partition's start offset, initializing missing ones to 0 in a copy of the store."""
    store = copy_of_store(
        spark, data_dir, output or new_temp_path(spark, "bootstrap_offsets")
    )
    topic_partitions, messages = read_tables(
        spark, data_dir, "topic_partitions", "log_messages"
    )
    partitions = materialize(
        topic_partitions.unionByName(messages.select(*PARTITION_KEY)).distinct()
    )
    start_offsets = offset_tree.with_start_offsets(partitions, store.nodes())
    store.bootstrap(partitions)
    return start_offsets


def stored_offset_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the stored offsets against the log and write a corrected copy of the store."""
    nodes, topic_partitions, messages = read_tables(
        spark, data_dir, "offset_nodes", "topic_partitions", "log_messages"
    )
    checked_offsets = materialize(
        offset_tree.check_offsets(
            nodes, topic_partitions, get_partition_bounds(messages)
        )
    )
    output = output or new_temp_path(spark, "stored_offset_check")
    write_table(offset_tree.apply_offset_corrections(nodes, checked_offsets), output)
    return checked_offsets


def prune_offset_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the store without the subtrees of deleted topics.

    Without pruning, a recreated topic would be read from the deleted topic's stale offsets.
    """
    nodes, topic_partitions, messages = read_tables(
        spark, data_dir, "offset_nodes", "topic_partitions", "log_messages"
    )
    topics = topic_partitions.select("topic").union(messages.select("topic"))
    flagged_nodes = materialize(offset_tree.mark_deleted_topics(nodes, topics))
    retained_nodes = flagged_nodes.filter("NOT deleted").select(*nodes.columns)
    write_table(retained_nodes, output or new_temp_path(spark, "prune_offset_store"))
    return flagged_nodes


def parse_offset_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse commit records into the typed `commits` table, routing malformed ones to `quarantine`."""
    output = output or new_temp_path(spark, "parse_offset_records")
    commit_records = read_table(spark, data_dir, "offset_commits")
    valid_commits = write_table(
        commits.parse_valid_commits(commit_records).distinct(), f"{output}/commits"
    )
    malformed_commits = write_table(
        commits.find_malformed_commits(commit_records), f"{output}/quarantine"
    )
    all_commits = valid_commits.unionByName(malformed_commits, allowMissingColumns=True)
    return all_commits.select("commit_id", *CONSUMER_KEY, "next_offset", "problem")


def offset_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all commits into a copy of the store, routing malformed ones to `quarantine`."""
    output = output or new_temp_path(spark, "offset_store_upsert")
    store = copy_of_store(spark, data_dir, output)
    commit_records = read_table(spark, data_dir, "offset_commits")
    nodes_before = store.nodes()
    latest_writes = materialize(commits.get_latest_writes(commit_records))
    store.set_offsets(latest_writes)
    commit_quarantine(spark, f"{output}/quarantine").upsert(
        commits.find_malformed_commits(commit_records)
    )
    return offset_tree.classify_upsert_outcomes(
        nodes_before, store.nodes(), latest_writes
    )


def shared_offset_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partitions where groups overwrite each other's offsets in a shared store."""
    return commits.find_shared_partitions(read_table(spark, data_dir, "offset_commits"))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound an offset, and count the messages each exposes to reprocessing."""
    return commits.find_offset_rewinds(
        *read_tables(spark, data_dir, "offset_commits", "log_messages")
    )
