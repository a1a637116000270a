"""Unsupervised theme extraction (topic modeling) from the words in a set of texts.

Texts are clustered by the cosine similarity of their TF-IDF vectors (spherical k-means) until
convergence. Weights and centroids are DataFrames over the exact vocabulary, so no word is hashed or
dropped.

With random initialization, k-means tends to merge small themes, because a text is closer to a mixed
centroid than to any single text. Initialization therefore uses the leading singular vectors of the
TF-IDF matrix, where the texts of a theme lie close together: it forms more clusters than themes in
that subspace and then merges the closest ones.

A word is distinctive for a theme if it is more frequent there than in the whole corpus. A text's
theme distribution reflects how its distinctive words are split among the themes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from logtally.functions.text import letter_runs
from logtally.operators.counting import count_words, top_words_per_group
from logtally.operators.spreading import Lookup
from logtally.session import materialize

_DIRECTIONS_PER_THEME = 2
_POWER_STEPS = 4
_CLUSTERS_PER_THEME = 3
_SEED = 1
# Maximum number of words treated as common, so that their vectors can be broadcast.
_COMMON_WORDS = 2**17
# Floating-point tolerance. A text is only reassigned for a larger gain, which ensures termination.
_ROUNDING = 1e-9
_KEY_WORDS = 8
# A word is distinctive for a theme to the extent that its count there exceeds the expected count by
# more than this many standard deviations.
_SIGNIFICANCE = 2


def compute_theme_distribution(
    rows: DataFrame, text: str, key: str, themes: int, tolerance: float = 0.0
) -> DataFrame:
    """Return one row per text and `theme`, with the text's `share` and the theme's `key_words`.

    `key` uniquely identifies a text, and each text's shares sum to 1. At most `themes` themes are
    found. A text without words gets one row with a null theme. Iteration stops once the fraction of
    texts reassigned in a pass is at most `tolerance`.
    """
    terms = _compute_tfidf(
        rows.select(col(key).alias("text"), lower(text).alias("body"))
    )
    empty_texts = rows.select(col(key).alias("text")).join(terms, "text", "left_anti")
    assignments = _refine_theme_assignments(
        terms, _initialize_themes(terms, themes), themes, tolerance
    )
    profiles = materialize(
        _build_theme_profiles(Lookup(assignments, ["text"]).join(terms, col("word")))
    )
    distinctive_words = Lookup(
        profiles.filter(col("vote") > 0).drop("excess"), ["word"]
    )
    votes = distinctive_words.join(terms, col("text")).select(
        "text", "theme", col("vote") * col("n")
    )
    # Add one vote for the assigned cluster, so texts with no distinctive words get a distribution.
    all_assignments = assignments.unionByName(empty_texts, allowMissingColumns=True)
    share = col("vote") / F.sum("vote").over(Window.partitionBy("text"))
    return (
        all_assignments.withColumn("vote", lit(1.0))
        .union(votes)
        .groupBy("text", "theme")
        .agg(F.sum("vote").alias("vote"))
        .withColumn("share", share)
        .join(broadcast(_extract_keywords(profiles)), "theme", "left")
        .select(col("text").alias(key), "theme", "share", "key_words")
    )


def _compute_tfidf(texts: DataFrame) -> DataFrame:
    """Return the count `n` and L2-normalized TF-IDF `weight` for each `text` and `word`.

    `text_no` and `word_no` are cheaper surrogate keys. Rare words have a negative `word_no`.
    """
    counts = materialize(count_words(texts, "body", ["text"], letter_runs))
    doc_freq = col("holders")
    word_id = col("number")
    words = counts.groupBy("word").agg(count("*").alias("holders"))
    words = materialize(words.withColumn("number", monotonically_increasing_id()))
    threshold = (
        words.orderBy(doc_freq.desc())
        .limit(_COMMON_WORDS)
        .agg(F.min(doc_freq))
        .first()[0]
    )
    vocabulary = words.select(
        "word",
        when(doc_freq > (threshold or 0), word_id)
        .otherwise(-1 - word_id)
        .alias("word_no"),
        log((texts.count() + 1) / doc_freq).alias("rarity"),
    )
    weight = (1 + log("n")) * col("rarity")
    text_window = Window.partitionBy("text")
    norm = sqrt(F.sum(weight * weight).over(text_window))
    text_no = F.min("term_no").over(text_window).alias("text_no")
    return materialize(
        Lookup(vocabulary, ["word"])
        .join(counts, spread=col("text"))
        .withColumn("term_no", monotonically_increasing_id())
        .select(
            "text", text_no, "word", "word_no", "n", (weight / norm).alias("weight")
        )
    )


def _weighted_sums(weight: Column, num_dims: int) -> Column:
    return array(*(F.sum(weight * col("vector")[i]) for i in range(num_dims)))


def _project_to_words(
    terms: DataFrame, text_vectors: Lookup, num_dims: int
) -> DataFrame:
    """Multiply text vectors by the transposed TF-IDF matrix to get one `vector` per `word_no`."""
    sums = _weighted_sums(col("weight"), num_dims).alias("vector")
    return materialize(
        text_vectors.join(terms, col("word_no")).groupBy("word_no").agg(sums)
    )


def _project_to_texts(
    terms: DataFrame, word_vectors: DataFrame, num_dims: int, key: str = "text_no"
) -> DataFrame:
    """Multiply word vectors by the TF-IDF matrix to get one `vector` per text.

    If the vectors are too large to broadcast together, those of common words are still broadcast,
    and only the few rows for rare words are shuffled.
    """
    lookup = Lookup(word_vectors, ["word_no"])
    spread = col(key)
    if lookup.is_broadcast:
        joined = lookup.join(terms, spread)
    else:
        common, rare = (
            Lookup(word_vectors.filter(predicate), ["word_no"]).join(
                terms.filter(predicate), spread
            )
            for predicate in (col("word_no") >= 0, col("word_no") < 0)
        )
        joined = common.unionByName(rare)
    return joined.groupBy(key).agg(
        _weighted_sums(col("weight"), num_dims).alias("vector")
    )


def _compute_gram_matrix(vectors: DataFrame, num_dims: int) -> np.ndarray:
    """Return the pairwise dot products of the columns of the matrix whose rows are `vectors`."""
    entries = vectors.select(posexplode("vector").alias("place", "value"), "vector")
    gram = np.zeros((num_dims, num_dims))
    for i, sums in (
        entries.groupBy("place").agg(_weighted_sums(col("value"), num_dims)).collect()
    ):
        gram[i] = sums
    return gram


def _initialize_themes(terms: DataFrame, themes: int) -> DataFrame:
    """Assign each `text` an initial `theme` by clustering SVD embeddings (subspace iteration)."""
    num_dims = _DIRECTIONS_PER_THEME * themes
    texts = materialize(terms.select("text", "text_no").distinct())
    if terms.isEmpty():
        return texts.withColumn("theme", lit(0))
    random_vector = array(*(F.hash("text", lit(i)) / 2**31 for i in range(num_dims)))
    embeddings = texts.select("text_no", random_vector.alias("vector"))
    for key in [*["text_no"] * (_POWER_STEPS - 1), "text"]:
        word_vectors = _project_to_words(
            terms, Lookup(materialize(embeddings), ["text_no"]), num_dims
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_gram_matrix(word_vectors, num_dims)
        )
        singular_values = np.sqrt(
            np.where(eigenvalues > _ROUNDING * eigenvalues.max(), eigenvalues, np.inf)
        )
        basis = terms.sparkSession.createDataFrame(
            [[(eigenvectors / singular_values).T.tolist()]]
        )
        embeddings = _project_to_texts(terms, word_vectors, num_dims, key).withColumn(
            "basis", basis.scalar()
        )
        embeddings = embeddings.select(
            key, transform("basis", _project_onto_axis).alias("vector")
        )
    # Cosine distance is undefined for zero vectors, so append a tiny component to every vector.
    padded = array_to_vector(array_append("vector", _ROUNDING))
    features = materialize(embeddings.select("text", padded.alias("features")))
    kmeans = KMeans(
        k=_CLUSTERS_PER_THEME * themes, distanceMeasure="cosine", seed=_SEED
    )
    model = kmeans.fit(features)
    cluster_to_theme = _merge_clusters(
        model.clusterCenters(), model.summary.clusterSizes, themes
    )
    theme = lit(cluster_to_theme)[col("prediction")].alias("theme")
    return materialize(
        model.transform(features).select("text", theme).join(texts, "text")
    )


def _project_onto_axis(axis: Column) -> Column:
    """Return the dot product of the `vector` column and `axis`."""
    products = zip_with("vector", axis, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _merge_clusters(
    centroids: Sequence[np.ndarray], sizes: Sequence[int], themes: int
) -> list[int]:
    """Map clusters to themes by repeatedly merging the pair with the smallest similarity loss."""
    sums = np.array(centroids) * np.array(sizes[: len(centroids)])[:, None]
    cluster_to_theme = np.arange(len(sums))
    while len(sums) > themes:
        gram = sums @ sums.T
        norms = np.sqrt(gram.diagonal())
        merged_norms = np.sqrt(np.add.outer(norms**2, norms**2) + 2 * gram)
        loss = np.add.outer(norms, norms) - merged_norms
        loss[np.tril_indices_from(loss)] = np.inf
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
        cluster_to_theme = np.where(
            cluster_to_theme == source,
            target,
            cluster_to_theme - (cluster_to_theme > source),
        )
    return cluster_to_theme.tolist()


def _refine_theme_assignments(
    terms: DataFrame, assignments: DataFrame, themes: int, tolerance: float
) -> DataFrame:
    """Reassign each `text` to the `theme` with the nearest centroid until convergence.

    A centroid is the sum of its text vectors, and each text stores its dot products (`dots`) with
    the centroids. Each pass therefore only applies the deltas from the texts just reassigned.
    """
    theme = col("theme")
    chosen = col("chosen")
    dots = col("dots")
    theme_ids = range(themes)
    one_hot = array(*((theme == i).cast("double") for i in theme_ids))
    delta = array(*((chosen == i).cast("double") - one_hot[i] for i in theme_ids))
    updated_dots = array(*(dots[i] + zeroifnull(col("vector")[i]) for i in theme_ids))
    # A centroid's squared norm is the sum of its dot products with the texts assigned to it.
    squared_norms_expr = array(
        *(zeroifnull(F.sum(one_hot[i] * dots[i])) for i in theme_ids)
    )

    def compute_dot_products(vectors: Lookup) -> DataFrame:
        return _project_to_texts(
            terms, _project_to_words(terms, vectors, themes), themes
        )

    initial_dots = compute_dot_products(
        Lookup(assignments.select("text_no", one_hot.alias("vector")), ["text_no"])
    )
    scored = materialize(
        assignments.drop("text").join(initial_dots.toDF("text_no", "dots"), "text_no")
    )
    while True:
        text_count, squared_norms = scored.agg(count("*"), squared_norms_expr).first()
        norms = lit(np.sqrt(squared_norms).tolist())
        cosines = zip_with(dots, norms, lambda dot, norm: try_divide(dot, norm))
        max_cosine = array_max("cosines")
        nearest_theme = array_position("cosines", max_cosine).cast("int") - 1
        next_theme = when(
            max_cosine > col("cosines")[theme] + _ROUNDING, nearest_theme
        ).otherwise(theme)
        candidates = scored.withColumn("cosines", cosines).withColumn(
            "chosen", next_theme
        )
        reassigned = materialize(
            candidates.filter(chosen != theme).select("text_no", theme, chosen)
        )
        deltas = Lookup(
            reassigned.select("text_no", delta.alias("vector")), ["text_no"]
        )
        new_assignments = candidates.select("text_no", chosen.alias("theme"), dots)
        if deltas.row_count <= tolerance * text_count:
            final_assignments = new_assignments.join(
                assignments.drop("theme"), "text_no"
            )
            return materialize(final_assignments.select("text", "theme"))
        with_deltas = new_assignments.join(
            compute_dot_products(deltas), "text_no", "left"
        )
        scored = materialize(
            with_deltas.withColumn("dots", updated_dots).drop("vector")
        )


def _build_theme_profiles(terms: DataFrame) -> DataFrame:
    """Return the `excess` over the expected count and `vote` per occurrence, by theme and word."""
    counts = materialize(terms.groupBy("theme", "word").agg(F.sum("n").alias("n")))
    theme_sizes = counts.groupBy("theme").agg(F.sum("n").alias("theme_n"))
    word_total = F.sum("n").over(Window.partitionBy("word"))
    expected = col("theme_n") / counts.agg(F.sum("n")).scalar() * col("word_n")
    excess = col("n") - expected
    vote = (excess - _SIGNIFICANCE * sqrt(expected)) / col("n")
    return (
        counts.withColumn("word_n", word_total)
        .join(broadcast(theme_sizes), "theme")
        .select("theme", "word", excess.alias("excess"), vote.alias("vote"))
    )


def _extract_keywords(profiles: DataFrame) -> DataFrame:
    """Return each theme's top words by `excess` as a space-separated string."""
    top_words = top_words_per_group(profiles, ["theme"], "excess", _KEY_WORDS)
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        array_join(sorted_words, " ").alias("key_words")
    )
