"""Score document quality with Bradley-Terry pairwise ranking.

A document's strength is a sum of piecewise linear functions of its text metrics. The probability
that one document is preferred to another is the logistic function of the difference in their
strengths. The weights minimise the logistic loss over preference pairs using Newton's method, with
the gradient and Hessian aggregated in Spark. The threshold between good and bad documents is then
set at a quantile of the strengths across the whole corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logtally.llm.arrays import sizes_to_offsets
from logtally.llm.documents import text_or_empty
from logtally.operators.spreading import Lookup
from logtally.session import materialize

# Metrics computed for each text, all between 0 and 1.
QUALITY_METRICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "line_ends",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
)
# Metric values at which the slope of the piecewise linear function may change.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.6, 0.8, 1])
_NUM_WEIGHTS = len(QUALITY_METRICS) * (len(_KNOTS) - 1)

_DOCUMENTS_PER_BUCKET = 256
_MOST_NEWTON_STEPS, _CONVERGED_LOSS = 100, 1e-3
_STRENGTH_BINS = 2**12


def score_quality(
    docs: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `strength` and a `score` that is 0.5 at the threshold.

    `labels` has a `doc_id` and a `quality` of 0 or 1, where 1 is preferred. The threshold is the
    `drop_share` quantile of all strengths, defaulting to the quantile that best fits the labels.
    Documents with equal strength always fall on the same side of it.

    A score depends only on the full text, and null text is treated as empty. Null labels, labels
    for unknown ids and ids with tied labels are ignored. Unless both classes are present, all
    strengths are 0 and all documents pass, except when every label is 0. Duplicate rows produce
    duplicate results, and empty input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(docs))
    mean_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(avg("quality"))
    )
    untied_labels = mean_labels.toDF("doc_id", "share").filter(col("share") != 0.5)
    majority_labels = materialize(
        untied_labels.select("doc_id", (col("share") > 0.5).alias("good"))
    )
    metrics_with_labels = Lookup(majority_labels, ["doc_id"]).join(
        metrics, spread=None, how="left"
    )
    strength = log_strength(fit_weights(build_preference_pairs(metrics_with_labels)))
    threshold = _compute_strength_threshold(
        materialize(metrics_with_labels.select("good", strength.alias("strength"))),
        drop_share,
    )
    score = (1 + tanh((col("strength") - threshold) / 2)) / 2
    return metrics.select("doc_id", strength.alias("strength")).withColumn(
        "score", score
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and a `measures` array of metrics in `QUALITY_METRICS` order."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "chars": length(text),
            "words": regexp_extract_all(text, lit(r"\S+"), 0),
            "lines": split(text, "\n"),
        }
    )

    def capped_ratio(numerator: Column, denominator: Column) -> Column:
        return least(numerator / greatest(denominator, lit(1)), lit(1.0))

    def count_chars(pattern: str) -> Column:
        return col("chars") - length(regexp_replace(text, pattern, ""))

    n_chars, n_words = col("chars"), size(words)
    bigram_hashes = zip_with(
        words,
        F.slice(words, 2, n_words),
        lambda word, next_word: xxhash64(word, next_word),
    )
    metrics = {
        "length": capped_ratio(log1p(n_words), lit(12)),
        "word_length": capped_ratio(n_chars / 16, n_words),
        "capitals": capped_ratio(count_chars(r"\p{Lu}+"), n_chars),
        "digits": capped_ratio(count_chars("[0-9]+"), n_chars),
        "symbols": capped_ratio(count_chars(r"[^\p{L}\s.,\p{M}\p{N}]+"), n_chars),
        "stops": capped_ratio(count_chars("[.,]+"), n_words),
        "line_ends": capped_ratio(size(lines) - 1, n_words),
        "distinct_words": capped_ratio(size(array_distinct(words)), n_words),
        "distinct_word_pairs": capped_ratio(
            size(array_distinct(bigram_hashes)), n_words
        ),
        "distinct_lines": capped_ratio(size(array_distinct(lines)), size(lines)),
    }
    return tokenized.select(
        "doc_id", array(*map(metrics.get, QUALITY_METRICS)).alias("measures")
    )


def build_preference_pairs(metrics_with_labels: DataFrame) -> DataFrame:
    """Pair the metrics of a `better` and a `worse` document, based on the boolean `good` label.

    Ids are hashed into small buckets. Within a bucket, the minority class is reused round-robin
    until every document is paired, so there are fewer pairs than documents.
    """
    labelled = metrics_with_labels.filter(col("good").isNotNull())
    documents = materialize(
        labelled.groupBy("doc_id", "good").agg(F.min("measures").alias("measures"))
    )
    id_hash = xxhash64("doc_id")
    is_good = col("good")
    buckets = documents.groupBy(
        pmod(id_hash, lit(documents.count() // _DOCUMENTS_PER_BUCKET + 1))
    ).agg(
        *(
            sort_array(
                collect_list(when(condition, struct(id_hash, "measures")))
            ).alias(side)
            for side, condition in (("better", is_good), ("worse", ~is_good))
        )
    )

    def build_pair(index: Column) -> Column:
        sides = ("better", "worse")
        return struct(*(col(s)[index % size(s)]["measures"].alias(s) for s in sides))

    sizes = size("better"), size("worse")
    pair_indices = sequence(lit(1), greatest(*sizes))
    return buckets.filter(least(*sizes) > 0).select(
        inline(transform(pair_indices, build_pair))
    )


def fit_weights(pairs: DataFrame, ridge: float = 1.0) -> np.ndarray:
    """Fit L2-regularised weights that rank each pair's `better` metrics above its `worse` ones."""
    pairs = materialize(pairs)
    weights = np.zeros(_NUM_WEIGHTS)
    for _ in range(_MOST_NEWTON_STEPS):
        partial_sums = pairs.mapInArrow(
            partial(_compute_hessian_and_gradient, weights), "place bigint, term double"
        )
        augmented_matrix = np.column_stack(
            [ridge * np.eye(_NUM_WEIGHTS), ridge * weights]
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("term").alias("term")).toArrow()
        )
        augmented_matrix.flat[totals["place"].to_numpy()] += totals["term"].to_numpy()
        step = np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1])
        weights = weights - step
        if step @ augmented_matrix[:, -1] / 2 < _CONVERGED_LOSS:
            break
    # Round away floating-point differences caused by the order in which partial sums are added.
    return weights.round(6)


def log_strength(weights: np.ndarray) -> Column:
    """Compute the Bradley-Terry log-strength from the `measures` column."""

    def strength(metrics: pa.Array) -> pa.Array:
        return pa.array((_piecewise_linear_features(metrics) * weights).sum(axis=1))

    return arrow_udf(strength, "double")("measures")


def _piecewise_linear_features(metrics: pa.Array) -> np.ndarray:
    """Encode each metric as its relative position in each knot interval, clipped to [0, 1]."""
    values = metrics.flatten().to_numpy()[:, None]
    return np.clip((values - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1).reshape(
        -1, _NUM_WEIGHTS
    )


def _compute_hessian_and_gradient(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's Hessian of the logistic loss, with the gradient as the last column."""
    augmented_matrix = np.zeros((_NUM_WEIGHTS, _NUM_WEIGHTS + 1))
    for batch in batches:
        feature_diffs = _piecewise_linear_features(
            batch["better"]
        ) - _piecewise_linear_features(batch["worse"])
        misrank_prob = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        augmented_matrix[:, :-1] += (
            feature_diffs.T * (misrank_prob * (1 - misrank_prob))
        ) @ feature_diffs
        augmented_matrix[:, -1] -= misrank_prob @ feature_diffs
    nonzero_indices = np.flatnonzero(augmented_matrix)
    yield pa.record_batch(
        [nonzero_indices, augmented_matrix.flat[nonzero_indices]], ["place", "term"]
    )


def _compute_strength_threshold(
    scored_docs: DataFrame, drop_share: float | None
) -> float:
    """Compute the strength at a quantile of all documents from an exact, bounded-size histogram."""
    low, high = scored_docs.agg(F.min("strength"), F.max("strength")).first()
    if low is None:
        return 0.0
    strength = col("strength")
    is_good = col("good")
    bins = scored_docs.groupBy(
        floor((strength - low) / ((high - low) or 1) * _STRENGTH_BINS)
    ).agg(
        F.min(strength),
        F.max(strength),
        count("*"),
        count_if(is_good) - count_if(~is_good),
    )
    _, bin_mins, bin_maxes, bin_counts, net_good_counts = map(
        np.array, zip(*sorted(bins.collect()))
    )
    quantiles = sizes_to_offsets(bin_counts) / bin_counts.sum()
    thresholds = (np.append(low - 2, bin_maxes) + np.append(bin_mins, high + 2)) / 2
    if drop_share is None:
        net_errors = sizes_to_offsets(net_good_counts)
        drop_share = np.quantile(
            quantiles[net_errors == net_errors.min()], 0.5, method="lower"
        )
    return float(thresholds[np.abs(quantiles - drop_share).argmin()])
