"""Parquet storage layouts that enable data skipping on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, translate, xxhash64

from logtally.sinks.folders import rebalance_for_write

_NUM_BUCKETS = 2**12
_ROW_GROUP_BYTES = 2**20


class Layout:
    """The default layout, with no sorting or partitioning."""

    def writer(self, df: DataFrame, long_lived: bool) -> DataFrameWriter:
        """Return a writer for `df`; `long_lived` marks data that justifies a shuffle."""
        return df.write

    def read(
        self,
        spark: SparkSession,
        schema: str,
        paths: Sequence[str],
        matching: DataFrame | None,
    ) -> DataFrame:
        """Read `paths`, filtering with a left semi join against `matching` if it is given."""
        df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )


class BucketedLayout(Layout):
    """A layout that sorts rows into small row groups by a hash of `keys`.

    Lookups push a bucket filter down to the scan, so fetching a few keys from a large table reads
    only a few row groups.
    """

    def __init__(self, *keys: str) -> None:
        self._keys = keys

    def writer(self, df: DataFrame, long_lived: bool) -> DataFrameWriter:
        df = df.select("*", self._bucket())
        if long_lived:
            df = rebalance_for_write(df, "bucket")
        writer = df.sortWithinPartitions("bucket").write
        return writer.option("parquet.block.size", _ROW_GROUP_BYTES)

    def read(
        self,
        spark: SparkSession,
        schema: str,
        paths: Sequence[str],
        matching: DataFrame | None,
    ) -> DataFrame:
        df = super().read(spark, f"{schema}, bucket int", paths, matching)
        if matching is not None:
            buckets = matching.select(self._bucket()).distinct().collect()
            bucket_list_sql = ", ".join(str(row.bucket) for row in buckets)
            df = df.filter(f"bucket IN ({bucket_list_sql or 'NULL'})")
        return df.drop("bucket")

    def _bucket(self) -> Column:
        return (
            pmod(xxhash64(*self._keys), lit(_NUM_BUCKETS)).cast("int").alias("bucket")
        )


class TimePartitionedLayout(Layout):
    """A layout with one independently readable `at=TIME` partition per value of a time column."""

    def __init__(self, time_column: str) -> None:
        self._time = time_column

    def writer(self, df: DataFrame, long_lived: bool) -> DataFrameWriter:
        partition_value = translate(col(self._time).cast("string"), " :", "T")
        return rebalance_for_write(
            df.withColumn("at", partition_value), "at"
        ).write.partitionBy("at")
