"""Approximate aggregations using sketches whose size is independent of the vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from logtally.functions.clock import micros_between
from logtally.functions.text import split_words
from logtally.operators.repeats import deduplicate_messages
from logtally.session import materialize, with_session_config

# 2**13 registers give a standard error of 1.2% in at most 8 kB.
_REGISTER_BITS = 13
# A KLL sketch of this size has a rank error within 0.3 percentage points at 99% confidence.
_QUANTILE_SKETCH_SIZE = 1000
# By default, a task falls back to sort-based aggregation above 128 groups instead of keeping their
# sketches in memory. This many of the sketches used here fit in about 100 MB.
_SKETCHES_PER_TASK = 4096


def _sketch_per_topic(df: DataFrame, *aggregates: Column) -> DataFrame:
    config = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _SKETCHES_PER_TASK
        )
    }
    return materialize(
        with_session_config(df, config).groupBy("topic").agg(*aggregates)
    )


def estimate_vocabulary_sizes(messages: DataFrame) -> DataFrame:
    """Return exact `occurrences` and a HyperLogLog estimate of `distinct_words` for each topic.

    The row with a null topic covers the whole log and is the union of the per-topic sketches.
    """
    word = col("word")
    words = messages.select(
        "topic", explode_outer(split_words(col("msg_value"))).alias("word")
    )
    # Hash the words first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(word.isNotNull(), xxhash64(word)), _REGISTER_BITS)
    topic_sketches = _sketch_per_topic(
        words, count(word).alias("n"), sketch.alias("sketch")
    )
    global_sketch = topic_sketches.agg(
        zeroifnull(F.sum("n")).alias("n"), hll_union_agg("sketch").alias("sketch")
    )
    return topic_sketches.unionByName(global_sketch, allowMissingColumns=True).select(
        "topic",
        col("n").alias("occurrences"),
        hll_sketch_estimate("sketch").alias("distinct_words"),
    )


def estimate_append_delay_quantiles(
    log: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Return an observed producer-to-log delay near each requested percentile (`pct`) per topic."""
    delay = micros_between(col("created_at"), col("appended_at")).alias("delay")
    topic_sketches = _sketch_per_topic(
        deduplicate_messages(log.filter(col("created_at").isNotNull()), delay),
        count("*").alias("messages"),
        kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = lit([percent / 100 for percent in percents])
    quantiles = arrays_zip(
        lit(list(percents)).alias("pct"),
        kll_sketch_get_quantile_bigint("sketch", ranks).alias("delay_us"),
    )
    topic_quantiles = topic_sketches.select("topic", "messages", inline(quantiles))
    return topic_quantiles.select("topic", "pct", "messages", "delay_us")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored in at most depth * width rows.

    It never underestimates. The probability of overestimating by more than k / width of all
    occurrences is at most k ** -depth. With the default dimensions, the error exceeds 0.01% of all
    occurrences for at most about one word in 280.
    """

    depth: int = 3
    width: int = 2**16

    def summarize(self, messages: DataFrame) -> DataFrame:
        """Return the count `n` of each non-empty `cell`. Sketches merge by summing per cell."""
        words = messages.select(explode(split_words(col("msg_value"))).alias("word"))
        return words.select(self._cells()).groupBy("cell").agg(count("*").alias("n"))

    def estimate(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Return a count `estimate` for each distinct `word`."""
        # The sketch's size is bounded by its dimensions, so it is always safe to broadcast.
        cell_counts = words.select("word", self._cells()).join(
            broadcast(sketch), "cell", "left"
        )
        return cell_counts.groupBy("word").agg(F.min(zeroifnull("n")).alias("estimate"))

    def _cells(self) -> Column:
        cells = [
            row * self.width + pmod(xxhash64(lit(row), "word"), lit(self.width))
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")


@dataclass(frozen=True)
class HeavyHitters:
    """A mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).

    Finds every word that makes up at least 1 / `rarity` of all occurrences, and none below half
    that threshold. A summary is a table of counters (`word`, `n`) in which the row with a null word
    holds the exact total.
    """

    rarity: int = 1000

    @property
    def counters(self) -> int:
        """The maximum number of words in a summary."""
        return 4 * self.rarity

    def update(self, summary: DataFrame, counts: DataFrame) -> DataFrame:
        """Merge a batch of word counts into the summary.

        Keeps the highest counts and decrements each by the highest evicted count.
        """
        word, n = col("word"), col("n")
        total = counts.unionByName(summary.filter(word.isNull())).agg(
            F.sum(n).alias("n")
        )
        top_counts = (
            counts.unionByName(summary.filter(word.isNotNull()))
            .groupBy(word)
            .agg(F.sum(n).alias("n"))
            .orderBy(n.desc())
            .limit(self.counters + 1)
        )
        # An unpartitioned window is safe here because the limit above bounds the row count.
        window = Window.partitionBy()
        decrement = when(
            count(n).over(window) > self.counters, F.min(n).over(window)
        ).otherwise(0)
        retained_counts = top_counts.select(word, (n - decrement).alias("n")).filter(
            n > 0
        )
        return retained_counts.unionByName(total, allowMissingColumns=True)

    def report(self, summary: DataFrame) -> DataFrame:
        """Return the heavy hitters. Each `estimate` undercounts by at most 25% of the threshold."""
        word = col("word")
        occurrences = summary.filter(word.isNull()).agg(F.sum("n")).scalar()
        words = summary.filter(word.isNotNull()).select(
            word, col("n").alias("estimate"), occurrences.alias("occurrences")
        )
        return words.filter(col("estimate") * (2 * self.rarity) >= col("occurrences"))
