"""Consumer group subscriptions, positions and lag.

`offsets` always holds each consumer's `next_offset`, as returned by `get_committed_offsets`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    greatest,
    lead,
    lit,
    md5,
    sequence,
    sort_array,
    stack,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from logtally.functions.offsets import resets_to_earliest, split_topics
from logtally.keys import MESSAGE_KEY, PARTITION_KEY, CONSUMER_KEY
from logtally.operators.graph import connected_components
from logtally.operators.log import get_partition_bounds, get_partition_sizes
from logtally.operators.offset_ranges import BacklogIndex, join_ranges
from logtally.operators.offset_sets import (
    block_index,
    count_messages,
    build_offset_bitmaps,
)
from logtally.operators.offset_tree import with_start_offsets
from logtally.operators.packed_counts import (
    count_words_packed,
    estimate_task_count,
    pack,
    unpack_counts,
)
from logtally.operators.repeats import deduplicate_messages
from logtally.operators.spreading import Lookup
from logtally.session import materialize
from logtally.settings import LOG_BATCH_SECONDS


def batch_seconds() -> Column:
    """Return a group's batch interval, falling back to the default if it is null or invalid."""
    configured = col("batch_seconds")
    return when(configured >= 1, configured).otherwise(LOG_BATCH_SECONDS).cast("bigint")


def count_topic_mentions(groups: DataFrame) -> DataFrame:
    """Count how often each topic appears in a group's `topic_list` (`mentions`)."""
    group_topics = groups.select(
        "group_name", explode(split_topics(col("topic_list"))).alias("topic")
    )
    return group_topics.groupBy("group_name", "topic").agg(count("*").alias("mentions"))


def subscriptions(groups: DataFrame, *setting_cols: str) -> DataFrame:
    """Return one row per group and distinct topic, including the group's `setting_cols`."""
    topics = array_distinct(split_topics(col("topic_list")))
    return groups.select("group_name", explode(topics).alias("topic"), *setting_cols)


def get_topic_sets(group_topics: DataFrame) -> DataFrame:
    """Aggregate `subscriptions` rows into each group's `topics` and their hash (`topic_set`)."""
    topics = sort_array(collect_set("topic")).alias("topics")
    digest = unhex(md5(to_json("topics")))
    return (
        group_topics.groupBy("group_name").agg(topics).withColumn("topic_set", digest)
    )


def check_subscriptions(groups: DataFrame, listing: DataFrame) -> DataFrame:
    """Validate `count_topic_mentions` against the listing; misspelt topics are not `listed`."""
    partition_counts = listing.groupBy("topic").agg(count("*").alias("partition_count"))
    joined = (
        count_topic_mentions(groups)
        .join(partition_counts, "topic", "left")
        .fillna({"partition_count": 0})
    )
    is_listed = (col("partition_count") > 0).alias("listed")
    return joined.select(
        "group_name", "topic", "mentions", "partition_count", is_listed
    )


def _expand_to_consumers(
    groups: DataFrame, partitions: DataFrame, *setting_cols: str
) -> DataFrame:
    """Join each row of `partitions` to every group that subscribes to its topic."""
    subscription_lookup = Lookup(subscriptions(groups, *setting_cols), ["topic"])
    return subscription_lookup.join(partitions, spread=col("partition_no"))


def resolve_start_offsets(
    groups: DataFrame, listing: DataFrame, offsets: DataFrame, log: DataFrame
) -> DataFrame:
    """Resolve each consumer's start offset from its commit if in range, else its reset policy."""
    bounds = (
        listing.distinct()
        .join(get_partition_bounds(log), PARTITION_KEY, "left")
        .fillna(0)
    )
    consumers = _expand_to_consumers(groups, bounds, "reset_policy").join(
        offsets, CONSUMER_KEY, "left"
    )
    committed = col("next_offset")
    first = col("first_offset")
    end = col("end_offset")
    in_range = committed.between(first, end)
    use_earliest = resets_to_earliest(col("reset_policy"))
    return consumers.select(
        *CONSUMER_KEY,
        when(in_range, committed)
        .when(use_earliest, first)
        .otherwise(end)
        .alias("start_offset"),
        when(in_range, "committed")
        .when(use_earliest, "earliest")
        .otherwise("latest")
        .alias("origin"),
    )


def positions(groups: DataFrame, offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return every consumer of the partitions in `bounds` with its `next_offset` (default 0)."""
    return (
        _expand_to_consumers(groups, bounds)
        .join(offsets, CONSUMER_KEY, "left")
        .fillna({"next_offset": 0})
    )


def migrate_shared_offsets(
    groups: DataFrame, listing: DataFrame, offsets: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute each consumer's `next_offset` for migrating from shared `nodes` to per-group stores.

    A group consumes every partition it has committed, plus every listed, stored or committed
    partition of its topics. The `origin` is, in order of precedence, its own `commit`, the `shared`
    node in the offset tree, or `new` with offset 0. `shift` is the number of offsets a restart from
    the shared node would have skipped or, if negative, replayed.
    """
    known_partitions = listing.unionByName(offsets.select(*PARTITION_KEY)).distinct()
    start_offsets = materialize(with_start_offsets(known_partitions, nodes, "full"))
    subscribed = _expand_to_consumers(
        groups, start_offsets.select(*PARTITION_KEY)
    ).join(offsets, CONSUMER_KEY, "full")
    consumers = Lookup(start_offsets, PARTITION_KEY).join(
        subscribed, spread=col("group_name")
    )
    committed_offset = col("next_offset")
    shared_offset = col("start_offset")
    origin = (
        when(committed_offset.isNotNull(), "commit")
        .when(col("origin") == "stored", "shared")
        .otherwise("new")
    )
    return consumers.select(
        *CONSUMER_KEY,
        coalesce(committed_offset, shared_offset).alias("next_offset"),
        origin.alias("origin"),
        zeroifnull(shared_offset - committed_offset).alias("shift"),
    )


def compute_consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each consumer's offset lag, unread message count and oldest unread timestamp."""
    backlog = BacklogIndex(log)
    lag = backlog.with_size_and_age(materialize(offsets), "next_offset")
    return lag.join(backlog.ends(), PARTITION_KEY, "left").select(
        *CONSUMER_KEY,
        "next_offset",
        "end_offset",
        (col("end_offset") - col("next_offset")).alias("offset_lag"),
        col("backlog").alias("unread"),
        col("oldest_at").alias("oldest_unread_at"),
    )


def find_unconsumed_partitions(
    groups: DataFrame, ranges: DataFrame, log: DataFrame
) -> DataFrame:
    """Find non-empty subscribed partitions for which a group has never planned an offset range."""
    started_consumers = ranges.select(*CONSUMER_KEY).distinct()
    started_topics = started_consumers.groupBy("group_name", "topic").agg(
        lit(True).alias("topic_started")
    )
    return (
        _expand_to_consumers(groups, get_partition_sizes(log))
        .join(started_consumers, CONSUMER_KEY, "left_anti")
        .join(started_topics, ["group_name", "topic"], "left")
        .fillna({"topic_started": False})
        .select(*CONSUMER_KEY, "messages", "oldest_at", "topic_started")
    )


def count_unread_words(consumers: DataFrame, log: DataFrame) -> DataFrame:
    """Count words per group in the messages at or after its `positions`."""
    start = greatest("next_offset", "first_offset")
    end = col("end_offset")
    unread_ranges = consumers.withColumns({"from_offset": start, "until_offset": end})
    return count_words_in_ranges(unread_ranges, log)


def count_words_in_ranges(
    ranges: DataFrame, log: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Count words per group in its consumers' ranges from `from_offset` to `until_offset`.

    The range endpoints split each partition into segments, and each segment is counted once. Suffix
    sums give the counts after each boundary, and a range is the difference of two suffix sums. No
    text is therefore duplicated or tokenized per group, and each consumer joins to at most two rows
    per word. Counts are shuffled in packed form, first by log partition and then by group.

    The log's size and offset gaps come from its offset bitmaps. Pass `blocks` to avoid a log scan.
    """
    if blocks is None:
        blocks = materialize(build_offset_bitmaps(log))
    start = col("from_offset")
    until = col("until_offset")
    boundary_no = col("cut_no")
    signed_endpoints = stack(lit(2), start, lit(1), until, lit(-1))
    endpoints = ranges.filter(start < until).select(
        *CONSUMER_KEY, signed_endpoints.alias("from_offset", "sign")
    )
    offset_window = Window.partitionBy(*PARTITION_KEY).orderBy(start)
    boundaries = materialize(
        endpoints.withColumn("cut_no", dense_rank().over(offset_window))
        .withColumn("until_offset", lead(start).over(offset_window))
        .withColumn("last_cut", F.max(start).over(Window.partitionBy(*PARTITION_KEY)))
        .filter(start < col("last_cut"))
        .drop("last_cut")
    )
    # Among consumers that share a boundary, only the last row is followed by a higher offset.
    segments = boundaries.filter(start < until).select(
        *PARTITION_KEY, boundary_no, start, until
    )
    message_count = blocks.agg(zeroifnull(F.sum(bit_count("mask")))).first()[0]
    spark = log.sparkSession
    source_keys = [*PARTITION_KEY, "lane"]
    target_keys = ["group_name", "lane"]
    num_tasks = estimate_task_count(spark, message_count)
    num_buckets = spark.sparkContext.defaultParallelism
    packed_counts = count_words_packed(
        join_ranges(segments, log, blocks=blocks), ["cut_no"], num_tasks, num_buckets
    )
    suffix_window = Window.partitionBy(*source_keys, "word").orderBy(boundary_no.desc())
    # A long segment has several rows per word. They all get the same sum, so keep only the last.
    suffix_sums = (
        unpack_counts(packed_counts.repartition(num_tasks, *source_keys))
        .withColumn("n", F.sum("n").over(suffix_window))
        .withColumn("since", lead(boundary_no, default=0).over(suffix_window) + 1)
        .filter(col("since") <= boundary_no)
        .select(
            *source_keys,
            explode(sequence("since", boundary_no)).alias("cut_no"),
            "word",
            "n",
        )
    )
    consumer_counts = (
        Lookup(
            boundaries.select(*CONSUMER_KEY, boundary_no, "sign"),
            [*PARTITION_KEY, "cut_no"],
        )
        .join(suffix_sums, spread=col("word"))
        .groupBy(*CONSUMER_KEY, "lane", "word")
        .agg(F.sum(col("sign") * col("n")).alias("n"))
        .filter(col("n") > 0)
    )
    shuffled_counts = unpack_counts(
        pack(consumer_counts, [*CONSUMER_KEY, "lane"]).repartition(
            num_tasks, *target_keys
        )
    )
    return (
        shuffled_counts.groupBy(*target_keys, "word")
        .agg(F.sum("n").alias("n"))
        .drop("lane")
    )


class Retention:
    """Retention policy that keeps each partition from its slowest consumer's position onwards."""

    def __init__(self, log: DataFrame, groups: DataFrame, offsets: DataFrame) -> None:
        self._log = log
        consumers = positions(groups, offsets, log.select(*PARTITION_KEY).distinct())
        min_offsets = consumers.groupBy(*PARTITION_KEY).agg(
            F.min("next_offset").alias("keep_from")
        )
        self._slowest = Lookup(materialize(min_offsets), PARTITION_KEY)

    def kept(self) -> DataFrame:
        """Return the retained messages, deduplicated and otherwise unchanged."""
        payload_cols = [name for name in self._log.columns if name not in MESSAGE_KEY]
        return deduplicate_messages(
            self._log,
            *payload_cols,
            wanted=lambda log: self._marked(log).filter("needed"),
        )

    def summary(self) -> DataFrame:
        """Return each partition's `keep_from` offset and `dropped` and `kept` message counts."""
        counts = count_messages(
            self._marked(self._log), [*PARTITION_KEY, "keep_from", "needed"]
        )
        retained_count = F.sum(when(col("needed"), col("messages")).otherwise(0))
        return counts.groupBy(*PARTITION_KEY, "keep_from").agg(
            (F.sum("messages") - retained_count).alias("dropped"),
            retained_count.alias("kept"),
        )

    def _marked(self, log: DataFrame) -> DataFrame:
        offset = col("msg_offset")
        joined = self._slowest.join(log, block_index(offset), "left").fillna(
            {"keep_from": 0}
        )
        return joined.withColumn("needed", offset >= col("keep_from"))


def find_group_components(groups: DataFrame) -> DataFrame:
    """Find connected components of groups that share topics, labelled by minimum group name."""
    group_topics = subscriptions(groups)
    group = col("group_name")
    # Link each subscriber to the topic's first subscriber to avoid enumerating all pairs.
    first_subscribers = materialize(
        group_topics.groupBy("topic").agg(F.min("group_name").alias("first"))
    )
    edges = (
        Lookup(first_subscribers, ["topic"])
        .join(group_topics, group)
        .select(group, "first")
    )
    components = connected_components(edges).toDF("group_name", "set_name")
    topic_counts = first_subscribers.groupBy(col("first").alias("group_name")).agg(
        count("*").alias("topics")
    )
    labelled_groups = (
        groups.select("group_name")
        .join(components, "group_name", "left")
        .withColumn("set_name", coalesce("set_name", "group_name"))
    )
    component_sizes = (
        labelled_groups.join(topic_counts, "group_name", "left")
        .fillna({"topics": 0})
        .groupBy("set_name")
        .agg(count("*").alias("group_count"), F.sum("topics").alias("topic_count"))
    )
    return (
        Lookup(materialize(component_sizes), ["set_name"])
        .join(labelled_groups, group)
        .select(group, *component_sizes.columns)
    )
