"""Join and explode helpers that avoid data skew."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from logtally.session import materialize

BROADCAST_LIMIT_SETTING = "spark.logtally.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_SALTS_PER_TASK = 4
_EXPAND_STEP = 2**16


class Lookup:
    """A lookup table for joining to a large DataFrame whose join keys may be skewed.

    The table's size is measured once. If it fits within `spark.logtally.maxBroadcastBytes`, it is
    broadcast to avoid a shuffle. Otherwise both sides are shuffled: hot keys are detected and
    salted, and only their lookup rows are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = list(keys)
        max_bytes = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        self.row_count, size_bytes = _get_row_count_and_size(table)
        self.is_broadcast = size_bytes <= int(max_bytes)

    def by(self, keys: Sequence[str]) -> "Lookup":
        """Return a copy with different join keys, reusing the measured table size."""
        rekeyed = copy.copy(self)
        rekeyed._keys = list(keys)
        return rekeyed

    def join(
        self, df: DataFrame, spread: Column | None, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the lookup table.

        `spread` is hashed to derive the salt and can be any expression that varies within a join
        key. Pass None if the keys are so selective that only duplicates of one row can cause skew,
        which Spark's built-in skew join handles.
        """
        if self.is_broadcast:
            return df.join(broadcast(self._table), self._keys, how)
        # The merge hints stop Spark from auto-broadcasting based on an underestimated size.
        if spread is None:
            return df.join(self._table.hint("merge"), self._keys, how)
        hot_keys = broadcast(self._hot_keys(df))
        num_salts = coalesce("_salts", lit(1))
        row_salt = pmod(xxhash64(spread), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_df, replicated_table = (
            side.join(hot_keys, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
            for side, salt in ((df, row_salt), (self._table, all_salts))
        )
        return salted_df.join(
            replicated_table.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys whose join output exceeds one bucket, with their salt count (`_salts`).

        The output is divided into a few equal buckets per task, which bounds the number of hot keys
        regardless of the data.
        """
        spark = df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = _SALTS_PER_TASK * max(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        )
        is_lookup_row = col("_is_entry")
        output_rows = count_if(~is_lookup_row) * greatest(
            count_if(is_lookup_row), lit(1.0)
        )
        key_loads = (
            df.select(*self._keys, lit(False).alias("_is_entry"))
            .union(self._table.select(*self._keys, lit(True)))
            .groupBy(*self._keys)
            .agg(output_rows.alias("_load"))
            .filter(col("_load") > 0)
        )
        num_salts = ceil(
            col("_load") * num_buckets / key_loads.agg(F.sum("_load")).scalar()
        )
        return materialize(
            key_loads.select(*self._keys, num_salts.alias("_salts")).filter(
                "_salts > 1"
            )
        )


def _get_row_count_and_size(table: DataFrame) -> tuple[int, int]:
    row_size = _estimate_size_bytes(struct("*"), table.schema)
    return table.agg(F.count("*"), zeroifnull(F.sum(row_size))).first()


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: eight bytes per field plus string and binary lengths."""
    field_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            field_size,
        )
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, field_size, lambda acc, size: acc + size), field_size
        )
    if isinstance(data_type, StringType | BinaryType):
        return field_size + zeroifnull(octet_length(value))
    return field_size


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across all cores, ahead of an expensive or high fan-out step."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repeat_rows(df: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Repeat each row `count` times with a 0-based `index_col`; large counts span many tasks."""
    chunks = (
        df.withColumn("_last", count.cast("bigint") - 1)
        .filter(col("_last") >= 0)
        .withColumn("_first", explode(sequence(lit(0), "_last", lit(_EXPAND_STEP))))
    )
    indices = sequence("_first", least("_last", col("_first") + (_EXPAND_STEP - 1)))
    return (
        repartition_evenly(chunks)
        .withColumn(index_col, explode(indices))
        .drop("_first", "_last")
    )
