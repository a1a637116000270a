"""Streaming line sources. Each returns the columns `received_at` and `line_text`."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.clock import to_utc_ntz
from logtally.functions.text import decode_utf8
from logtally.sources.tables import (
    SCHEMAS,
    get_rate_limit_options,
    stream_parquet,
    to_stream_path,
)


def open_line_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Open a line stream from `source`: `socket://HOST:PORT`, `PATH.parquet` or a text path."""
    url = urlsplit(source)
    if url.scheme == "socket":
        if not url.hostname or not url.port:
            raise ValueError(f"Expected socket://HOST:PORT, got {source}.")
        return socket_lines(spark, url.hostname, url.port)
    if source.rstrip("/").endswith(".parquet"):
        return stream_recorded_lines(spark, source, max_files)
    return stream_text_lines(spark, source, max_files)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so a failure loses data."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return _to_timestamped_lines(reader.load(), "timestamp")


def stream_text_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from a directory of text files, using file modification time as `received_at`."""
    reader = spark.readStream.options(**get_rate_limit_options(spark, max_files))
    return _to_timestamped_lines(
        reader.text(to_stream_path(spark, path)), "_metadata.file_modification_time"
    )


def stream_recorded_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines that were recorded to Parquet with their arrival timestamps."""
    lines = stream_parquet(spark, path, SCHEMAS["socket_lines"], max_files)
    return lines.select("received_at", "line_text")


def _to_timestamped_lines(lines: DataFrame, timestamp_col: str) -> DataFrame:
    return lines.select(
        to_utc_ntz(col(timestamp_col)).alias("received_at"),
        decode_utf8(col("value")).alias("line_text"),
    )
