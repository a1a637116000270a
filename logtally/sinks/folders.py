"""Write-once outputs. Each writer fails without changing anything if its directory exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.filesystem import Folder
from logtally.functions.pairs import render_pair


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output directory already exists, before any results are computed."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"The output folder {path} exists already.")


def write_pairs(counts_df: DataFrame, path: str) -> None:
    """Write counts (`word`, `n`) as text files with one `(word,n)` line per row."""
    counts_df.select(render_pair(col("word"), col("n"))).write.mode(
        "errorifexists"
    ).text(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a Parquet table and return the saved rows."""
    if partition_by:
        df = rebalance_for_write(df, *partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def rebalance_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Colocate rows by `columns` before writing; Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", *columns)
