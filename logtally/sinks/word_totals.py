"""Word totals that persist across job runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from logtally.functions.pairs import unwrap_int32
from logtally.sinks.batch_table import BatchTable, make_sum_merge
from logtally.sinks.folders import write_table


class WordState:
    """64-bit word totals initialized from a saved 32-bit state.

    Each word has its saved `old_total`, the count `added` since, and their sum, `total`. An update
    writes only the words in its batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "word string, old_total bigint, added bigint, total bigint"
        self._table = BatchTable(spark, path, schema, make_sum_merge("word"))

    def load(self, saved_df: DataFrame) -> None:
        """Load the saved totals, correcting any that overflowed int32."""
        total = unwrap_int32(col("total"))
        columns = {"old_total": total, "added": lit(0), "total": total}
        self._table.write(0, saved_df.withColumns(columns))

    def add(self, batch_id: int, counts_df: DataFrame) -> None:
        """Add a batch of counts idempotently. Batch IDs start at 1."""
        if batch_id < 1:
            raise ValueError(f"Batches are numbered from 1, got {batch_id}.")
        n = col("n")
        self._table.write(
            batch_id, counts_df.select("word", n.alias("added"), n.alias("total"))
        )

    def read(self) -> DataFrame:
        """Return one row per word; `old_total` is null for words not in the saved state."""
        return self._table.read()


class ShardedTotals:
    """Word totals hash-partitioned by word into a fixed number of shards."""

    def __init__(self, spark: SparkSession, path: str, shards: int = 16) -> None:
        self._spark = spark
        self._path = path
        self._shards = shards

    def write(self, totals_df: DataFrame) -> DataFrame:
        """Write totals (`word`, `total`) and return them with a `shard` column."""
        sharded_df = totals_df.select(
            "word", "total", self._shard_of(col("word")).alias("shard")
        )
        return write_table(sharded_df, self._path, ["shard"])

    def lookup(self, word: str) -> DataFrame:
        """Return the row for `word`, scanning only its shard."""
        df = self._spark.read.schema("word string, total bigint, shard int").parquet(
            self._path
        )
        return df.filter(
            (col("shard") == self._shard_of(lit(word))) & (col("word") == word)
        )

    def _shard_of(self, word: Column) -> Column:
        return pmod(xxhash64(word), lit(self._shards)).cast("int")
