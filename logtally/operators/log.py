"""Decode and profile a message log: partition bounds, offset gaps, skew and seek offsets.

A log may contain duplicates: rows with the same partition and offset are the same message. No
window here runs over individual messages; a per-partition window has at most one row per time
interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    try_divide,
    zeroifnull,
)

from logtally.functions.aggregates import arg_max
from logtally.functions.clock import batch_start
from logtally.functions.offsets import format_commit_record
from logtally.functions.text import decode_utf8, is_utf8
from logtally.keys import MESSAGE_KEY, PARTITION_KEY
from logtally.operators.offset_sets import (
    BLOCK_SIZE,
    mask_from_offset,
    last_offset_in,
    build_offset_bitmaps,
)
from logtally.operators.ordered import (
    COUNTER_SLICES,
    max_aggregate,
    with_preceding_aggregates,
)
from logtally.operators.repeats import deduplicate_messages
from logtally.operators.timeline import Timeline
from logtally.session import materialize


def decode_records(records: DataFrame) -> DataFrame:
    """Decode raw keys and values as UTF-8. Invalid bytes are replaced and flagged without raising."""
    key = col("key_bytes")
    value = col("value_bytes")
    return deduplicate_messages(records, key, value).select(
        *MESSAGE_KEY,
        decode_utf8(key).alias("msg_key"),
        decode_utf8(value).alias("msg_value"),
        (is_utf8(key) & is_utf8(value)).alias("well_formed"),
    )


def get_partition_bounds(log: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each partition's `first_offset` (inclusive) and `end_offset` (exclusive)."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def get_partition_sizes(log: DataFrame) -> DataFrame:
    """Return each partition's distinct `messages` count and earliest append time (`oldest_at`)."""
    blocks = build_offset_bitmaps(log, oldest_at=F.min("appended_at"))
    return blocks.groupBy(*PARTITION_KEY).agg(
        F.sum(bit_count("mask")).alias("messages"),
        F.min("oldest_at").alias("oldest_at"),
    )


def get_batch_ranges(messages: DataFrame, interval_seconds: int) -> DataFrame:
    """Return the offset range and size per batch and partition. Expects deduplicated messages."""
    batched = messages.select("*", batch_start("appended_at", interval_seconds))
    return batched.groupBy("batch_start", *PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("messages"),
        count_if(col("msg_value").isNull()).alias("null_values"),
    )


def merge_ranges_per_batch(ranges: DataFrame) -> DataFrame:
    """Merge `get_batch_ranges` results computed from disjoint sets of messages."""
    return ranges.groupBy("batch_start", *PARTITION_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
        F.sum("null_values").alias("null_values"),
    )


def with_commit_record(ranges: DataFrame) -> DataFrame:
    """Add `record_text`, the record that commits each range's end offset to the offset store."""
    record = format_commit_record(
        col("topic"), col("partition_no"), col("until_offset")
    )
    return ranges.withColumn("record_text", record)


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition.

    A gap ends at each message whose preceding offset is missing, and starts right after the
    previous message.
    """
    block = col("block")
    mask = col("mask")
    offset = col("until_offset")
    blocks = with_preceding_aggregates(
        build_offset_bitmaps(log),
        PARTITION_KEY,
        block,
        COUNTER_SLICES,
        before_block=max_aggregate(last_offset_in(block, mask)),
    )
    run_starts = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    previous_in_block = last_offset_in(
        block, mask.bitwiseAND(bitwise_not(mask_from_offset(offset)))
    )
    is_contiguous = (bit_count(mask) == BLOCK_SIZE) & (
        col("before_block") == block * BLOCK_SIZE - 1
    )
    return (
        blocks.filter(~is_contiguous)
        .withColumn("bit", explode(sequence(lit(0), lit(BLOCK_SIZE - 1))))
        .filter(bit_get(run_starts, col("bit")) == 1)
        .withColumn("until_offset", block * BLOCK_SIZE + col("bit"))
        .select(
            *PARTITION_KEY,
            (coalesce(previous_in_block, "before_block") + 1).alias("from_offset"),
            offset,
        )
        .withColumn("missing", offset - col("from_offset"))
        .filter(col("missing") > 0)
    )


def get_seek_offsets(log: DataFrame, interval_seconds: int) -> DataFrame:
    """Return the seek offset for each partition and each interval with traffic.

    Reading from that offset covers every message appended since the interval started, even if
    timestamps are out of order. A partition with no such messages is marked `at_end`.
    """
    spans = materialize(
        log.select(*MESSAGE_KEY, batch_start("appended_at", interval_seconds))
        .groupBy(*PARTITION_KEY, "batch_start")
        .agg(F.min("msg_offset").alias("first"), (F.max("msg_offset") + 1).alias("end"))
    )
    timeline = Timeline.of(spans)
    salt = struct(*PARTITION_KEY)
    active_ticks = timeline.locate(spans, salt).select(*PARTITION_KEY, "tick", "first")
    end_offsets = spans.groupBy(*PARTITION_KEY).agg(
        lit(timeline.length).alias("tick"), F.max("end").alias("first")
    )
    descending_window = Window.partitionBy(*PARTITION_KEY).orderBy(desc("tick"))
    seek_offsets = active_ticks.unionByName(end_offsets).select(
        *PARTITION_KEY,
        F.min("first").over(descending_window).alias("start_offset"),
        (col("tick") == timeline.length).alias("at_end"),
        (lead("tick", default=-1).over(descending_window) + 1).alias("first_tick"),
        least(col("tick") + 1, lit(timeline.length)).alias("end_tick"),
    )
    return timeline.repeat(seek_offsets, "first_tick", "end_tick", salt).select(
        col("batch_start").alias("seek_time"), *PARTITION_KEY, "start_offset", "at_end"
    )


def compute_topic_skew(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each topic's size, busiest partition and key, and skew (max / mean partition size)."""
    value_bytes = zeroifnull(octet_length("msg_value")).alias("value_bytes")
    key_counts = materialize(
        deduplicate_messages(log, "msg_key", value_bytes)
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(count("*").alias("n"), F.sum("value_bytes").alias("value_bytes"))
    )
    listed_partitions = listing.select(
        *PARTITION_KEY, lit(0).alias("n"), lit(0).alias("value_bytes")
    )
    topic_stats = (
        key_counts.drop("msg_key")
        .unionByName(listed_partitions)
        .groupBy(*PARTITION_KEY)
        .agg(F.sum("n").alias("n"), F.sum("value_bytes").alias("value_bytes"))
        .groupBy("topic")
        .agg(
            count("*").alias("partition_count"),
            F.sum("n").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            arg_max("partition_no", "n").alias("busiest_partition"),
            try_divide(F.max("n") * count("*"), F.sum("n")).alias("skew"),
        )
        .filter(col("messages") > 0)
    )
    top_keys = (
        key_counts.filter(col("msg_key").isNotNull())
        .groupBy("topic", "msg_key")
        .agg(F.sum("n").alias("n"))
        .groupBy("topic")
        .agg(
            arg_max("msg_key", "n").alias("top_key"),
            F.max("n").alias("top_key_messages"),
        )
    )
    return topic_stats.join(top_keys, "topic", "left").fillna({"top_key_messages": 0})
