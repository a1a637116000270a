"""Multinomial naive Bayes text classifier with the model stored as a DataFrame.

MLlib's classifier stores a weight for every label and word in a single matrix, so it needs a capped
or hashed vocabulary. A DataFrame supports an exact vocabulary of any size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    lit,
    log1p,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from logtally.functions.text import non_empty_words
from logtally.operators.spreading import Lookup
from logtally.session import materialize

# Logarithms are summed as fixed-point integers. Integer sums are order-independent, so identical
# texts always get identical scores.
_LOG_FIXED_POINT_SCALE = 10**9
# Maximum number of labels scored in one pass over the texts, using one column per label.
_LABELS_PER_PASS = 32


@dataclass(frozen=True)
class NaiveBayes:
    """Count-based naive Bayes model with add-one (Laplace) smoothing.

    For each `label` and `word`, `counts` holds the occurrence count `n` and the number of training
    `texts` that start with the word. Summing `texts` per label gives the label's document count.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, label_col: str) -> "NaiveBayes":
        """Train a model to predict `label_col` from the words in `text_col`."""
        indexed_words = posexplode(non_empty_words(col(text_col))).alias(
            "place", "word"
        )
        return cls(
            df.select(col(label_col).alias("label"), indexed_words)
            .groupBy("label", "word")
            .agg(count("*").alias("n"), count_if(col("place") == 0).alias("texts"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a model written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "NaiveBayes":
        """Write the model to a new directory and return it reloaded from there."""
        self.counts.write.parquet(path)
        return self.load(self.counts.sparkSession, path)

    def predict(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return the `predicted` label for each row of `df`, uniquely identified by `keys`.

        Out-of-vocabulary words are ignored, ties go to the smallest label, and a model with no
        labels predicts null. Two values per label are collected to the driver to build the query,
        so use at most a few hundred labels. The number of words and texts is not limited.
        """
        label_stats = (
            self.counts.groupBy("label")
            .agg(F.sum("texts").alias("texts"), F.sum("n").alias("occurrences"))
            .collect()
        )
        if not label_stats:
            return df.select(*keys, lit(None).cast("string").alias("predicted"))
        words = df.select(
            *keys, explode_outer(non_empty_words(col(text_col))).alias("word")
        )
        word_counts = materialize(
            words.groupBy(*keys, "word").agg(count("*").alias("uses"))
        )
        batch_results = [
            self._best(word_counts, keys, batch)
            for batch in batched(label_stats, _LABELS_PER_PASS)
        ]
        predictions = reduce(DataFrame.unionByName, batch_results)
        if len(batch_results) > 1:
            predictions = predictions.groupBy(*keys).agg(F.min("best").alias("best"))
        return predictions.select(*keys, col("best.label").alias("predicted"))

    def _best(
        self, word_counts: DataFrame, keys: Sequence[str], label_stats: Sequence[Row]
    ) -> DataFrame:
        """Return each text's `best` label as a struct of `cost` (the negated score) and `label`."""
        stats_by_column = {
            f"label_{index}": stats for index, stats in enumerate(label_stats)
        }
        log_count = floor(log1p("n") * _LOG_FIXED_POINT_SCALE)
        log_counts = [
            F.max(when(col("label") == stats.label, log_count).otherwise(0)).alias(
                column
            )
            for column, stats in stats_by_column.items()
        ]
        weights = Lookup(
            materialize(self.counts.groupBy("word").agg(*log_counts)), ["word"]
        )
        vocab_size = weights.row_count
        costs = []
        for column, stats in stats_by_column.items():
            word_cost = _log(stats.occurrences + vocab_size) - col(column)
            cost = zeroifnull(F.sum(col("uses") * word_cost)) - _log(stats.texts)
            costs.append(struct(cost.alias("cost"), lit(stats.label).alias("label")))
        weighted = weights.join(word_counts, spread=struct(*keys), how="left")
        return weighted.groupBy(*keys).agg(array_min(array(*costs)).alias("best"))


def _log(value: int) -> int:
    return math.floor(math.log(value) * _LOG_FIXED_POINT_SCALE)
