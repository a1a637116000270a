"""Running aggregates, previous-row lookups and exact percentiles for keys too large for one task.

A plain window sorts all rows of a key in one task, and one log partition or consumer group may hold
a third of a table. To handle this skew, each key is split into consecutive slices. One window runs
within each slice, a second runs over one summary row per slice, and the results are combined.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    greatest,
    least,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from logtally.operators.spreading import Lookup
from logtally.session import materialize

Slices = Sequence[int | str]

# Slice widths, in bits of the position, for each kind of ordering column used in the library.
OFFSET_SLICES = (16,)
COUNTER_SLICES = (12,)

_EVEN_SLICES_PER_CORE = 4
_MAX_EVEN_SLICES = 2**14


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate of `value` that can be computed by merging partial results.

    Applying `finish` to the result of `aggregate` must return the type of `value`, so that results
    can be re-aggregated. `combine` merges two partial results, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def total(value: Column) -> PartialAggregate:
    """Return a sum aggregate, which is 0 for empty input."""
    return PartialAggregate(value, F.sum, operator.add, zeroifnull)


def max_aggregate(value: Column) -> PartialAggregate:
    """Return a max aggregate, which is null for empty input."""
    return PartialAggregate(value, F.max, greatest)


def lowest(value: Column) -> PartialAggregate:
    """Return a min aggregate, which is null for empty input."""
    return PartialAggregate(value, F.min, least)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    slices: Slices,
    **aggregates: PartialAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the key's rows with a strictly lower `position`.

    `position` must be an integer and `keys` must be non-null. Each entry in `slices` adds a level
    whose slices span 2**entry units of the level below. The first entry may instead name a column
    added by `with_even_slices`. Slices only affect performance. `rows` is read twice, so materialize
    it first if it is expensive to compute.
    """
    order_col = f"_place{len(slices)}"
    slice_col = f"_slice{len(slices)}"
    rows = rows.withColumn(order_col, position.cast("bigint"))
    if not slices:
        return _with_window_aggregates(rows, keys, order_col, aggregates).drop(
            order_col
        )

    if isinstance(slices[0], str):
        rows = rows.withColumnRenamed(slices[0], slice_col)
    else:
        rows = rows.withColumn(slice_col, shiftright(order_col, slices[0]))
    summaries = rows.groupBy(*keys, slice_col).agg(
        *(
            agg.finish(agg.aggregate(agg.value)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    summary_aggs = {
        f"_{name}": replace(agg, value=col(name)) for name, agg in aggregates.items()
    }
    preceding_slices = with_preceding_aggregates(
        summaries, keys, col(slice_col), slices[1:], **summary_aggs
    )
    combined = {
        name: agg.combine(col(f"_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return (
        _with_window_aggregates(rows, [*keys, slice_col], order_col, aggregates)
        .join(preceding_slices.drop(*aggregates), [*keys, slice_col])
        .withColumns(combined)
        .drop(order_col, slice_col, *summary_aggs)
    )


def with_following_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    slices: Slices,
    **aggregates: PartialAggregate,
) -> DataFrame:
    """Like `with_preceding_aggregates`, but over the key's rows with a strictly higher `position`."""
    return with_preceding_aggregates(
        rows, keys, bitwise_not(position), slices, **aggregates
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    slices: Slices,
    *columns: str,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's previous row, or null for the first row."""
    row_struct = struct(position_col, *columns)
    return with_preceding_aggregates(
        rows, keys, col(position_col), slices, previous=max_aggregate(row_struct)
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, PartialAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg.finish(agg.aggregate(agg.value).over(window))
            for name, agg in aggregates.items()
        }
    )


def with_even_slices(rows: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Add `output_col`, which buckets rows by `position_col` into slices of roughly equal size.

    Use this when the distribution of positions is unknown. It costs an extra pass over that column.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = min(_EVEN_SLICES_PER_CORE * parallelism, _MAX_EVEN_SLICES)
    quantiles = rows.approxQuantile(
        position_col, [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    splits = sorted({-math.inf, *(quantiles or [0.0]), math.inf})
    return Bucketizer(
        splits=splits, inputCol=position_col, outputCol=output_col
    ).transform(rows)


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slice_bits: int,
    **percentiles: int,
) -> DataFrame:
    """Return each key's `count` and, for each percentile p, the value at rank ceil(p * count / 100).

    A first pass counts the values in slices of width 2**slice_bits. Only the slices that contain a
    target rank are then sorted, with equal values collapsed into one row.
    """
    sliced = materialize(
        rows.select(*keys, value_col, shiftright(value_col, slice_bits).alias("slice"))
    )
    size = col("size")
    count_below = col("below")
    count = col("count")
    rank_conditions = {
        name: (count_below * 100 < count * percentile)
        & (count * percentile <= (count_below + size) * 100)
        for name, percentile in percentiles.items()
    }
    key_window = Window.partitionBy(*keys)
    slice_window = Window.partitionBy(*keys, "slice")
    target_slices = (
        sliced.groupBy(*keys, "slice")
        .agg(F.count("*").alias("size"))
        .withColumn("below", F.sum(size).over(key_window.orderBy("slice")) - size)
        .withColumn("count", F.sum(size).over(key_window))
        .filter(reduce(operator.or_, rank_conditions.values()))
        .drop("size")
    )
    percentile_aggs = [
        F.max(when(condition, col(value_col))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return (
        Lookup(materialize(target_slices), [*keys, "slice"])
        .join(sliced, spread=col(value_col))
        .groupBy(*keys, "slice", "below", "count", value_col)
        .agg(F.count("*").alias("size"))
        .withColumn(
            "below",
            count_below + F.sum(size).over(slice_window.orderBy(value_col)) - size,
        )
        .groupBy(*keys, "count")
        .agg(*percentile_aggs)
    )
