"""Batch and streaming readers for the Parquet tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logtally.filesystem import Folder, escape_glob
from logtally.operators.spreading import repartition_evenly

SCHEMAS = {
    "log_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_key string, msg_value string, "
        "created_at timestamp_ntz, appended_at timestamp_ntz"
    ),
    "wire_records": (
        "topic string, partition_no int, msg_offset bigint, key_bytes binary, value_bytes binary, "
        "appended_at timestamp_ntz"
    ),
    "topic_partitions": "topic string, partition_no int",
    "consumer_groups": (
        "group_name string, topic_list string, reset_policy string, batch_seconds int, max_rate int"
    ),
    "offset_nodes": "node_path string, node_data string",
    "offset_commits": (
        "commit_id bigint, group_name string, committed_at timestamp_ntz, record_text string"
    ),
    "batch_ranges": (
        "group_name string, batch_no bigint, batch_time timestamp_ntz, topic string, "
        "partition_no int, from_offset bigint, until_offset bigint, finished boolean"
    ),
    "word_state": "word string, total int",
    "text_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "socket_lines": "line_id bigint, received_at timestamp_ntz, line_text string",
    "saved_pairs": "run_id bigint, file_name string, line_no bigint, line_text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

MAX_BATCH_BYTES_KEY = "spark.logtally.maxBatchBytes"
# A per-batch file limit high enough to be effectively unlimited.
UNLIMITED_FILES = 2**31 - 1
# Small enough per core that a micro-batch fits in the cache and is cheap to retry.
_BATCH_BYTES_PER_CORE = 256 * 2**20
# By default, file streams skip files over a week older than the newest, such as restored files.
_MAX_FILE_AGE = "36500d"
# Parquet's default row group size.
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of long texts, partitioned so that tokenization can use all cores."""
    return ensure_scan_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_scan_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df`, a scan of the table at `path`, if it would otherwise run as one task.

    Spark splits scans at row group boundaries, so a single file no larger than one row group is
    read by a single task. Only such tables are repartitioned; larger ones are never shuffled.
    """
    file = Folder(df.sparkSession, path)
    return (
        repartition_evenly(df)
        if file.is_file() and file.size() <= _ROW_GROUP_BYTES
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` as a file stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    reader = spark.readStream.schema(schema).options(
        **get_rate_limit_options(spark, max_files)
    )
    return reader.parquet(to_stream_path(spark, path))


def get_rate_limit_options(
    spark: SparkSession, max_files: int | None
) -> dict[str, int | str]:
    """Return reader options that limit the size of a micro-batch.

    Uses `max_files` if given, otherwise `spark.logtally.maxBatchBytes`, whose default scales with
    the cluster's parallelism.
    """
    if max_files:
        return {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": max_files}
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, str(default_bytes))
    return {"maxFileAge": _MAX_FILE_AGE, "maxBytesPerTrigger": max_bytes}


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file streams accept only directories and globs."""
    if not Folder(spark, path).is_file():
        return path
    return f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"
