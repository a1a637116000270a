"""Parse consumer group offset commits and analyze their history.

`commit_id` defines the write order. The last write wins even if it moves an offset backwards,
because that is how a group requests a replay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, when

from logtally.functions.offsets import (
    is_commit_record,
    parse_commit_record,
    record_problem,
)
from logtally.keys import PARTITION_KEY, CONSUMER_KEY
from logtally.operators.offset_ranges import count_in_ranges
from logtally.operators.ordered import with_even_slices, with_previous_row
from logtally.session import materialize


def parse_valid_commits(records: DataFrame) -> DataFrame:
    """Parse well-formed records, replacing their text with typed columns. Duplicates are kept."""
    text = col("record_text")
    return (
        records.filter(is_commit_record(text))
        .withColumns(parse_commit_record(text))
        .drop("record_text")
    )


def find_malformed_commits(records: DataFrame) -> DataFrame:
    """Return the distinct malformed records with their validation error in `problem`."""
    validated = records.withColumn("problem", record_problem(col("record_text")))
    return validated.filter(col("problem").isNotNull()).distinct()


def get_latest_commits(records: DataFrame) -> DataFrame:
    """Return each consumer's latest commit and the `highest_offset` it ever committed."""
    commits = parse_valid_commits(records).withColumn(
        "highest_offset", col("next_offset")
    )
    return merge_latest_commits(commits)


def merge_latest_commits(latest: DataFrame) -> DataFrame:
    """Merge `get_latest_commits` results from several, possibly overlapping, sets of records."""
    return latest.groupBy(*CONSUMER_KEY).agg(
        max_by("next_offset", "commit_id").alias("next_offset"),
        F.max("commit_id").alias("commit_id"),
        max_by("committed_at", "commit_id").alias("committed_at"),
        F.max("highest_offset").alias("highest_offset"),
    )


def get_committed_offsets(records: DataFrame) -> DataFrame:
    """Return each consumer's current `next_offset`."""
    return get_latest_commits(records).select(*CONSUMER_KEY, "next_offset")


def get_latest_writes(records: DataFrame) -> DataFrame:
    """Return each partition's latest `next_offset` and number of `writes` across all groups."""
    commits = (
        parse_valid_commits(records)
        .select("commit_id", *PARTITION_KEY, "next_offset")
        .distinct()
    )
    return commits.groupBy(*PARTITION_KEY).agg(
        max_by("next_offset", "commit_id").alias("next_offset"),
        count("*").alias("writes"),
    )


def _with_previous_commit(
    records: DataFrame, keys: list[str], *columns: str
) -> DataFrame:
    """Return distinct valid commits with `columns` of the key's preceding commit as `previous`."""
    commits = (
        parse_valid_commits(records)
        .select("commit_id", *CONSUMER_KEY, "next_offset")
        .distinct()
    )
    sliced = with_even_slices(materialize(commits), "commit_id", "slice")
    return with_previous_row(sliced, keys, "commit_id", ["slice"], *columns)


def find_offset_rewinds(records: DataFrame, log: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer, with the number of messages to replay (`reopened`)."""
    ranges = _with_previous_commit(records, CONSUMER_KEY, "next_offset").select(
        "commit_id",
        *CONSUMER_KEY,
        col("previous.next_offset").alias("until_offset"),
        col("next_offset").alias("from_offset"),
    )
    rewinds = count_in_ranges(
        ranges.filter(col("from_offset") < col("until_offset")), log
    )
    return rewinds.withColumnsRenamed(
        {
            "until_offset": "previous_offset",
            "from_offset": "next_offset",
            "messages": "reopened",
        }
    )


def find_shared_partitions(records: DataFrame) -> DataFrame:
    """Find partitions where multiple groups overwrite the same stored offset.

    A takeover is a commit that directly follows another group's commit. `max_skip` and `max_rewind`
    are the largest forward and backward offset changes caused by a takeover.
    """
    is_takeover = col("previous.group_name") != col("group_name")
    offset_delta = when(is_takeover, col("next_offset") - col("previous.next_offset"))
    per_group = (
        _with_previous_commit(records, PARTITION_KEY, "group_name", "next_offset")
        .groupBy(*CONSUMER_KEY)
        .agg(
            count("*").alias("commits"),
            count(offset_delta).alias("takeovers"),
            F.max(offset_delta).alias("skip"),
            F.max(-offset_delta).alias("rewind"),
            F.max("commit_id").alias("commit_id"),
        )
    )
    per_partition = per_group.groupBy(*PARTITION_KEY).agg(
        count("*").alias("group_count"),
        F.sum("commits").alias("commits"),
        F.sum("takeovers").alias("takeovers"),
        greatest(F.max("skip"), lit(0)).alias("max_skip"),
        greatest(F.max("rewind"), lit(0)).alias("max_rewind"),
        max_by("group_name", "commit_id").alias("last_group"),
    )
    return per_partition.filter(col("group_count") > 1)
