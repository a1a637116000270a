"""Batch word counts over files, lines, text columns and the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.batch import merge_count_lines
from logtally.functions.pairs import INT32_DIGITS, render_pair
from logtally.functions.text import Splitter, letter_runs
from logtally.operators import counting, files
from logtally.session import new_temp_path
from logtally.sinks.folders import write_table
from logtally.sources.tables import read_table, read_text_table


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of the text files, with its file path and line number."""
    return files.explode_file_lines(read_table(spark, data_dir, "text_files"))


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word of the socket lines with its position, as input for word aggregations."""
    lines_df = read_table(spark, data_dir, "socket_lines")
    return counting.explode_words_with_position(lines_df, "line_text", keep=["line_id"])


def top_words(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most frequent words in the text files, with their share of all words."""
    lines_df = files.explode_file_lines(read_text_table(spark, data_dir, "text_files"))
    return counting.top_words_with_share(
        counting.count_words(lines_df, "line_text"), limit
    )


def column_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document words per language, tokenizing both line by line and by whole value."""
    documents_df = read_text_table(spark, data_dir, "documents")
    return counting.count_by_line_and_value(documents_df, "text", by=["lang"])


def folded_word_count(
    spark: SparkSession, data_dir: str, splitter: Splitter = letter_runs
) -> DataFrame:
    """Count lowercased words in the text files, tokenized by `splitter` instead of on spaces."""
    texts_df = read_text_table(spark, data_dir, "text_files")
    counts_df = counting.count_normalized_words(texts_df, "file_text", splitter)
    return counts_df.withColumnRenamed("holders", "file_count")


def parse_saved_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse saved `(word,count)` lines into a `pairs` table; malformed ones go to `quarantine`."""
    output = output or new_temp_path(spark, "parse_saved_pairs")
    parsed_df = files.parse_count_pairs(read_table(spark, data_dir, "saved_pairs"))
    well_formed = col("well_formed")
    pairs_df = write_table(
        parsed_df.filter(well_formed).drop("line_text"), f"{output}/pairs"
    )
    malformed_df = write_table(
        parsed_df.filter(~well_formed).drop("word", "n"), f"{output}/quarantine"
    )
    return pairs_df.unionByName(
        malformed_df.drop("line_text"), allowMissingColumns=True
    )


def merge_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the counts from previous runs and write them as text to the new directory `output`."""
    output = output or new_temp_path(spark, "merge_saved_counts")
    merged_df = merge_count_lines(
        read_table(spark, data_dir, "saved_pairs"), output, INT32_DIGITS
    )
    return merged_df.withColumn("pair_text", render_pair(col("word"), col("n")))
