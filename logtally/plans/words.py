"""Vocabulary statistics for a stored log: totals, profiles, bigrams, ranks and estimates."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import history, sketches, vocabulary
from logtally.operators.counting import count_words
from logtally.operators.repeats import deduplicate_messages
from logtally.session import new_temp_path
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.folders import write_table
from logtally.sinks.word_totals import ShardedTotals, WordState
from logtally.sources.tables import read_table


def _read_distinct_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return deduplicate_messages(
        read_table(spark, data_dir, "log_messages"), "msg_value", *columns
    )


def word_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the log's word counts into the saved state, using 64-bit totals to avoid overflow."""
    state = WordState(spark, output or new_temp_path(spark, "word_state_merge"))
    state.load(read_table(spark, data_dir, "word_state"))
    state.add(1, count_words(_read_distinct_messages(spark, data_dir), "msg_value"))
    return state.read()


def sharded_word_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log's word totals in 16 shards, so that a word lookup reads only one."""
    sharded_totals = ShardedTotals(
        spark, output or new_temp_path(spark, "sharded_word_totals")
    )
    counts_df = count_words(_read_distinct_messages(spark, data_dir), "msg_value")
    return sharded_totals.write(counts_df.withColumnRenamed("n", "total"))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-batch growth in state size of a running word count."""
    # Only the set of distinct words matters here, so deduplication is unnecessary.
    messages_df = read_table(spark, data_dir, "log_messages")
    counts_df = history.count_per_batch(
        messages_df, "msg_value", "appended_at", LOG_BATCH_SECONDS
    )
    return history.vocabulary_growth(counts_df, LOG_BATCH_SECONDS)


def word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence, message and topic counts, and first and last seen times."""
    return vocabulary.profile_words(
        _read_distinct_messages(spark, data_dir, "appended_at")
    )


def topic_key_words(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the keywords that best distinguish each topic from the rest of the log."""
    return vocabulary.key_words(_read_distinct_messages(spark, data_dir), limit)


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bigram statistics, which help identify collocations."""
    return vocabulary.compute_bigram_stats(_read_distinct_messages(spark, data_dir))


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the directed bigram graph."""
    return vocabulary.rank_words(_read_distinct_messages(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per topic and overall, to size the state of a running count."""
    return sketches.estimate_vocabulary_sizes(_read_distinct_messages(spark, data_dir))


def approx_word_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of the log and estimate the frequency of each saved word."""
    sketch = sketches.CountMinSketch()
    output = output or new_temp_path(spark, "approx_word_frequencies")
    sketch_df = write_table(
        sketch.summarize(_read_distinct_messages(spark, data_dir)), output
    )
    return sketch.estimate(sketch_df, read_table(spark, data_dir, "word_state"))
