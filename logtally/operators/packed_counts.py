"""Packed word counts, whose shuffle size is little more than the size of the words themselves.

With a high-cardinality grouping key, a task sees most (key, word) pairs only once, so map-side
aggregation would still shuffle a full row for nearly every word. It is cheaper to repartition the
texts by key, count locally, and pack the counts of many words into a single row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    shiftright,
    split,
    struct,
)

from logtally.keys import MESSAGE_KEY, PARTITION_KEY
from logtally.operators.counting import count_words

# Number of messages whose word counts fit in the memory of one task.
MESSAGES_PER_TASK = 100_000
# Split each log partition into slices of 2**14 offsets to spread hot partitions across tasks.
_SLICE_BITS = 14
# Safe as a delimiter because words never contain spaces.
_SEPARATOR = " "


def estimate_task_count(spark: SparkSession, message_count: int) -> int:
    """Return the number of tasks to use for counting the words of `message_count` messages."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(message_count / MESSAGES_PER_TASK),
    )


def count_words_packed(
    log: DataFrame, group_cols: Sequence[str], num_tasks: int, num_buckets: int
) -> DataFrame:
    """Count words in the deduplicated messages, packed by partition, `group_cols` and `lane`.

    A word always hashes to the same bucket (`lane`), but may appear in several packed rows within
    it. The texts are shuffled only once, and deduplication reuses that shuffle.
    """
    keys = [*PARTITION_KEY, *group_cols, "slice"]
    offset_slice = shiftright("msg_offset", _SLICE_BITS).alias("slice")
    texts = log.select(
        *MESSAGE_KEY, *group_cols, offset_slice, "msg_value"
    ).repartition(num_tasks, *keys)
    counts = count_words(texts.distinct(), "msg_value", keys)
    return pack(
        counts.withColumn("lane", pmod(F.hash("word"), lit(num_buckets))),
        [*keys, "lane"],
    )


def pack(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pack each group's (`word`, `n`) rows into one row of delimited strings, `words` and `ns`."""

    def concat_field(field: str) -> Column:
        return array_join(col("pairs")[field].cast("array<string>"), _SEPARATOR)

    grouped = counts.groupBy(*group_cols).agg(
        collect_list(struct("word", "n")).alias("pairs")
    )
    return grouped.select(
        *group_cols, concat_field("word").alias("words"), concat_field("n").alias("ns")
    )


def unpack_counts(packed_counts: DataFrame) -> DataFrame:
    """Explode packed counts into one (`word`, `n`) row per word, keeping the other columns."""
    words = split("words", _SEPARATOR).alias("word")
    counts = split("ns", _SEPARATOR).cast("array<bigint>").alias("n")
    return packed_counts.select("*", inline(arrays_zip(words, counts))).drop(
        "words", "ns"
    )
