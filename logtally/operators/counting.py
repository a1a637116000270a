"""Word counts over any text column.

Counts are partially aggregated in the task that splits the text, so even a heavily skewed word is
shuffled only once per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    transform,
    when,
)

from logtally.functions.text import Splitter, split_words, words_of_lines


def count_words(
    df: DataFrame,
    text_col: str,
    by: Sequence[str] = (),
    splitter: Splitter = split_words,
) -> DataFrame:
    """Count the occurrences `n` of each `word` in `text_col`, grouped by the `by` columns."""
    words = df.select(*by, explode(splitter(col(text_col))).alias("word"))
    return words.groupBy(*by, "word").agg(count("*").alias("n"))


def explode_unit_counts(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str] = (),
    splitter: Splitter = split_words,
) -> DataFrame:
    """Return one (`word`, `n` = 1) row per occurrence, for a streaming aggregation to sum."""
    return df.select(
        *keep, explode(splitter(col(text_col))).alias("word"), lit(1).alias("n")
    )


def explode_words_with_position(
    df: DataFrame, text_col: str, keep: Sequence[str], splitter: Splitter = split_words
) -> DataFrame:
    """Return one row per occurrence, with its 1-based position in the text (`word_no`)."""
    words = df.select(
        *keep, posexplode(splitter(col(text_col))).alias("word_no", "word")
    )
    return words.withColumn("word_no", col("word_no") + 1)


def explode_array_pair(
    df: DataFrame, first: Column, second: Column, keep: Sequence[str]
) -> DataFrame:
    """Explode two arrays into `word` rows in one pass; `in_first` identifies the source array."""
    arrays = df.select(*keep, first.alias("_first"), second.alias("_second"))
    concatenated = arrays.select(
        *keep, size("_first").alias("_size"), concat("_first", "_second").alias("_both")
    )
    # An inner explode makes Spark filter out empty arrays first, which evaluates the arrays twice.
    exploded = concatenated.select(
        *keep, "_size", posexplode_outer("_both").alias("_index", "word")
    )
    return exploded.filter(col("_index").isNotNull()).select(
        *keep, "word", (col("_index") < col("_size")).alias("in_first")
    )


def aggregate_by_word(
    df: DataFrame,
    text_col: str,
    by: Sequence[str] = (),
    splitter: Splitter = split_words,
    **aggregates: Column,
) -> DataFrame:
    """Compute each word's count `n`, document frequency (`holders`) and any extra `aggregates`.

    Words are deduplicated within each row, which avoids a shuffle by row and word. The aggregates
    see each row several times, so they must be insensitive to duplicates, like `min` and `max`.
    """
    keep = [name for name in df.columns if name != text_col]
    words = df.withColumn(text_col, splitter(col(text_col)))
    exploded = explode_array_pair(words, col(text_col), array_distinct(text_col), keep)
    return exploded.groupBy(*by, "word").agg(
        count_if("in_first").alias("n"),
        count_if(~col("in_first")).alias("holders"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def count_normalized_words(
    df: DataFrame,
    text_col: str,
    splitter: Splitter,
    normalize: Callable[[Column], Column] = lower,
) -> DataFrame:
    """Count the tokens produced by `splitter`, grouped by their normalized form.

    Returns each word's count `n`, number of distinct `spellings` and document frequency (`holders`).
    """
    tokens = df.select(splitter(col(text_col)).alias("pieces"))
    normalized = array_distinct(transform("pieces", lambda token: normalize(token)))
    counts = (
        explode_array_pair(tokens, col("pieces"), normalized, ())
        .groupBy("word", "in_first")
        .count()
    )
    is_spelling = col("in_first")
    word = when(is_spelling, normalize(col("word"))).otherwise(col("word"))
    return counts.groupBy(word.alias("word")).agg(
        F.sum(when(is_spelling, col("count"))).alias("n"),
        count_if(is_spelling).alias("spellings"),
        F.sum(when(~is_spelling, col("count"))).alias("holders"),
    )


def count_by_line_and_value(
    df: DataFrame, text_col: str, by: Sequence[str]
) -> DataFrame:
    """Count words treating each value both as a file (`line_n`) and as a message (`message_n`).

    The counts differ when a value contains line breaks, which delimit words only in files.
    """
    exploded = explode_array_pair(
        df, words_of_lines(col(text_col)), split_words(col(text_col)), by
    )
    return exploded.groupBy(*by, "word").agg(
        count_if("in_first").alias("line_n"),
        count_if(~col("in_first")).alias("message_n"),
    )


def top_words_per_group(
    df: DataFrame, by: Sequence[str], score_col: str, limit: int
) -> DataFrame:
    """Return each group's top `limit` words with their rank (`place`), breaking ties by word.

    Each task emits only its local top rows per group, so no group is ever fully sorted.
    """
    sort_order = [desc(score_col), asc("word")]
    if not by:
        df = df.orderBy(*sort_order).limit(limit)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    other_cols = [name for name in df.columns if name not in by]
    return df.select(*by, rank.alias("place"), *other_cols).filter(
        col("place") <= limit
    )


def top_words_with_share(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent words, each with its `share` of the total word count."""
    total_count = counts.agg(F.sum("n")).scalar()
    return top_words_per_group(counts, (), "n", limit).withColumn(
        "share", col("n") / total_count
    )
