"""Append-only Parquet tables partitioned by time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logtally.filesystem import Folder
from logtally.sinks.folders import rebalance_for_write
from logtally.sources.tables import empty_table

_MAX_LISTED_PERIODS = 256


class PeriodPartitionedTable:
    """A table partitioned by the numeric or date column named by `period`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: str = "period"
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._period = period

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append `df` in the table schema. `gather` adds a shuffle to produce fewer files."""
        df = df.to(StructType.fromDDL(self._schema))
        if gather:
            df = rebalance_for_write(df, self._period)
        df.write.mode("append").partitionBy(self._period).parquet(self._root.path)

    def read(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if nothing has been written."""
        return self._scan([self._root])

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read a subset of the table that includes every period present in `df`.

        A typical batch touches few partitions, which are read directly by path, so the cost does
        not grow with the table. Backfills over many periods use Spark's partition discovery and
        pruning instead.
        """
        if not self._root.exists():
            return self._scan([])
        periods_df = df.select(self._period).distinct()
        period_rows = periods_df.limit(_MAX_LISTED_PERIODS + 1).collect()
        if len(period_rows) > _MAX_LISTED_PERIODS:
            min_period, max_period = periods_df.agg(
                F.min(self._period), F.max(self._period)
            ).first()
            return self.read().filter(col(self._period).between(min_period, max_period))
        return self._scan(
            [self._root / f"{self._period}={value}" for (value,) in period_rows]
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*paths)
