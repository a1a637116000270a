"""Line-based readers for text files on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from logtally.functions.clock import to_utc_ntz
from logtally.functions.pairs import pair_count, pair_word
from logtally.functions.text import decode_utf8
from logtally.sources.tables import get_rate_limit_options


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read the UTF-8 files under `paths`, returning one row (`line_text`) per line.

    Lines end at LF, CRLF or CR, and byte-order marks are stripped. Large files are split across
    tasks, and compression is detected from the file extension.
    """
    lines = spark.read.text(paths, recursiveFileLookup=True)
    return lines.select(decode_utf8(col("value")).alias("line_text"))


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts (`word`, `n`) from a directory written by `write_pairs`."""
    line = col("value")
    return spark.read.text(path).select(
        pair_word(line).alias("word"), pair_count(line).alias("n")
    )


def read_runs(spark: SparkSession, run_dirs: Sequence[str]) -> DataFrame:
    """Read lines (`line_text`) from `run_dirs`, with each line's directory as its `run_id`."""
    parent_dir = regexp_extract("_metadata.file_path", "(.*)/", 1)
    lines = spark.read.text(list(run_dirs))
    return lines.select(
        parent_dir.alias("run_id"), decode_utf8(col("value")).alias("line_text")
    )


def stream_file_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Recursively stream lines from files under `path`, with their `file_path` and `modified_at`.

    A large file is split across tasks, but never across micro-batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **get_rate_limit_options(spark, max_files)
    )
    return reader.text(path).select(
        "_metadata.file_path",
        to_utc_ntz(col("_metadata.file_modification_time")).alias("modified_at"),
        decode_utf8(col("value")).alias("line_text"),
    )
