"""Transformations for whole-file DataFrames and the text output of earlier word count runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, when

from logtally.functions.pairs import INT32_DIGITS, pair_count, pair_word, unwrap_int32
from logtally.functions.text import split_lines, without_byte_order_mark
from logtally.operators.counting import count_words


def explode_file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """Return one row per line of each `file_text`, with a 1-based `line_no`."""
    lines = split_lines(without_byte_order_mark(col("file_text")))
    numbered = files.select(
        "file_path", *keep, posexplode(lines).alias("line_no", "line_text")
    )
    return numbered.withColumn("line_no", col("line_no").cast("bigint") + 1)


def file_word_stats(lines: DataFrame) -> DataFrame:
    """Compute each word's count, file count, and first and last file modification dates."""
    dated_lines = lines.withColumn("day", col("modified_at").cast("date"))
    return (
        count_words(dated_lines, "line_text", by=["file_path", "day"])
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("file_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def merge_file_word_stats(stats: DataFrame) -> DataFrame:
    """Merge `file_word_stats` results from disjoint sets of files."""
    return stats.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.sum("file_count").alias("file_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def parse_count_pairs(lines: DataFrame, max_digits: int = INT32_DIGITS) -> DataFrame:
    """Parse `word` and `n` from each `line_text`; both are null unless it is `well_formed`."""
    line = col("line_text")
    is_well_formed = col("n").isNotNull()
    parsed = lines.withColumn("n", pair_count(line, max_digits))
    return parsed.select(
        *lines.columns,
        when(is_well_formed, pair_word(line)).alias("word"),
        "n",
        is_well_formed.alias("well_formed"),
    )


def sum_counts_across_runs(pairs: DataFrame) -> DataFrame:
    """Sum each word's overflow-corrected counts as `n`, and count its `runs` and `lines`.

    Malformed lines from `parse_count_pairs` are counted in the row with a null word.
    """
    per_run = pairs.groupBy("word", "run_id").agg(
        F.sum(unwrap_int32(col("n"))).alias("n"), count("*").alias("lines")
    )
    return per_run.groupBy("word").agg(
        F.sum("n").alias("n"), count("*").alias("runs"), F.sum("lines").alias("lines")
    )
