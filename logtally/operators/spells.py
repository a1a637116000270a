"""Sessionization of word occurrences: a session ends when a word exceeds the idle timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from logtally.functions.clock import batch_start, seconds_to_interval
from logtally.functions.text import split_words

SESSION_SCHEMA = (
    "word string, first_seen timestamp_ntz, last_seen timestamp_ntz, total bigint"
)


def build_partial_sessions(messages: DataFrame, idle_seconds: int) -> DataFrame:
    """Aggregate each word per tumbling window of `idle_seconds`, too short for a session break."""
    appended_at = col("appended_at")
    occurrences = messages.select(
        "msg_value", appended_at, batch_start(appended_at, idle_seconds)
    ).select(
        explode(split_words(col("msg_value"))).alias("word"),
        "batch_start",
        appended_at.alias("first_seen"),
        appended_at.alias("last_seen"),
        lit(1).alias("total"),
    )
    return _merge_by_session(occurrences, col("batch_start"))


def merge_sessions(partial_sessions: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge each word's partial sessions that overlap or are at most `idle_seconds` apart.

    The number of partial sessions per word depends on the time span, not on the word's frequency.
    """
    window = Window.partitionBy("word").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "breaks", col("first_seen") > previous_end + seconds_to_interval(idle_seconds)
    )
    sessionized = flagged.withColumn("spell", count_if("breaks").over(window))
    return _merge_by_session(sessionized, col("spell"))


def _merge_by_session(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
    merged = partial_sessions.groupBy("word", session_key).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("total").alias("total"),
    )
    return merged.drop(session_key)
