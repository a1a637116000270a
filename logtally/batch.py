"""Batch jobs that read text files and write `(word,count)` lines to a new directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.pairs import INT64_DIGITS
from logtally.functions.text import Splitter, split_words
from logtally.operators.counting import count_words
from logtally.operators.files import parse_count_pairs, sum_counts_across_runs
from logtally.session import materialize
from logtally.sinks.folders import require_path_absent, write_pairs
from logtally.sources.text_files import read_lines, read_pairs, read_runs

logger = logging.getLogger(__name__)


def count_text_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    splitter: Splitter = split_words,
) -> DataFrame:
    """Count words in `input_path` (a file, directory or glob) and write them to `output_dir`.

    Returns the written pairs. Fails without side effects if `output_dir` already exists.
    """
    require_path_absent(spark, output_dir)
    write_pairs(
        count_words(read_lines(spark, input_path), "line_text", splitter=splitter),
        output_dir,
    )
    return read_pairs(spark, output_dir)


def merge_count_folders(
    spark: SparkSession, input_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Merge the output directories of previous word count runs; see `merge_count_lines`."""
    return merge_count_lines(read_runs(spark, input_dirs), output_dir, INT64_DIGITS)


def merge_count_lines(
    lines_df: DataFrame, output_dir: str, max_digits: int
) -> DataFrame:
    """Sum the counts in the output lines (`run_id`, `line_text`) of earlier runs into `output_dir`.

    Returns each word's total `n` and the number of `runs` that contain it. Lines that are malformed
    or whose count has more than `max_digits` digits are skipped, and the number skipped is logged.
    Fails without side effects if `output_dir` already exists.
    """
    require_path_absent(lines_df.sparkSession, output_dir)
    totals_df = materialize(
        sum_counts_across_runs(parse_count_pairs(lines_df, max_digits))
    )
    merged_df = totals_df.filter(col("word").isNotNull()).drop("lines")
    write_pairs(merged_df, output_dir)
    malformed_row = totals_df.filter(col("word").isNull()).first()
    malformed_count = malformed_row.lines if malformed_row else 0
    level = logging.WARNING if malformed_count else logging.INFO
    logger.log(
        level, "Ignored %d lines that are not (word,count) pairs.", malformed_count
    )
    return merged_df
