"""Vocabulary statistics for a log: word profiles, topic keywords, bigrams and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, concat, count, inline, lit

from logtally.functions.aggregates import arg_max
from logtally.functions.text import non_empty_words
from logtally.operators.counting import (
    count_words,
    top_words_per_group,
    aggregate_by_word,
)
from logtally.operators.graph import page_rank
from logtally.operators.spreading import Lookup
from logtally.session import materialize


def profile_words(messages: DataFrame) -> DataFrame:
    """Return each word's occurrence, message and topic counts, first/last seen and top topic."""
    per_topic = aggregate_by_word(
        messages,
        "msg_value",
        by=["topic"],
        first_seen=F.min("appended_at"),
        last_seen=F.max("appended_at"),
    )
    return per_topic.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.sum("holders").alias("messages"),
        count("*").alias("topic_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        arg_max("topic", "n").alias("top_topic"),
    )


def key_words(messages: DataFrame, limit: int) -> DataFrame:
    """Return each topic's top words by count, weighted by the topic's share of the word's total."""
    counts = count_words(messages, "msg_value", by=["topic"], splitter=non_empty_words)
    # Frequent words cannot skew this window: each word has only one row per topic at this point.
    total = F.sum("n").over(Window.partitionBy("word"))
    score = col("n").cast("double") * col("n") / col("total")
    scored = counts.withColumn("total", total).withColumn("score", score)
    return top_words_per_group(scored, ["topic"], "score", limit)


def _count_bigrams(messages: DataFrame) -> DataFrame:
    """Count adjacent word pairs. The word that starts a message has a null `first_word`."""
    words = messages.select(non_empty_words(col("msg_value")).alias("second_word"))
    previous_words = concat(array(lit(None).cast("string")), "second_word").alias(
        "first_word"
    )
    bigrams = words.select(inline(arrays_zip(previous_words, "second_word")))
    return (
        bigrams.filter(col("second_word").isNotNull())
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("n"))
    )


def compute_bigram_stats(messages: DataFrame) -> DataFrame:
    """Return each bigram's count and its share of all bigrams with the same first word."""
    bigrams = materialize(
        _count_bigrams(messages).filter(col("first_word").isNotNull())
    )
    totals = materialize(bigrams.groupBy("first_word").agg(F.sum("n").alias("total")))
    joined = Lookup(totals, ["first_word"]).join(bigrams, spread=col("second_word"))
    return joined.select(
        *bigrams.columns, (col("n") / col("total")).alias("follow_share")
    )


def rank_words(
    messages: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each word in the directed bigram graph."""
    edges = _count_bigrams(messages).toDF("source", "target", "weight")
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "word")
