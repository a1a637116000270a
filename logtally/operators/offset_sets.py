"""Offset sets as bitmaps: a `block` is 64 consecutive offsets and `mask` has one bit per offset.

Setting a bit is idempotent, so partial aggregation removes duplicate rows and up to 64 messages
are shuffled as a single row. Blocks also give offset joins a join key that is not skewed by hot
partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    instr,
    length,
    lit,
    reverse,
    shiftright,
    when,
)

from logtally.keys import PARTITION_KEY

BLOCK_BITS = 6
BLOCK_SIZE = 2**BLOCK_BITS
BLOCK_KEY = [*PARTITION_KEY, "block"]


def block_index(offset: Column) -> Column:
    """Return the index of the block that contains `offset`."""
    return shiftright(offset, BLOCK_BITS)


def _shift_to_offset(pattern: int, offset: Column) -> Column:
    bit_index = offset.bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(pattern).cast("bigint"), bit_index)


def offset_mask(offset: Column) -> Column:
    """Return a mask with only the bit for `offset` set."""
    return _shift_to_offset(1, offset)


def mask_from_offset(offset: Column) -> Column:
    """Return a mask with the bits set for `offset` and all later offsets in its block."""
    return _shift_to_offset(-1, offset)


def first_offset_in(block: Column, mask: Column) -> Column:
    """Return the lowest offset in a mask, or null if the mask is empty."""
    return when(mask != 0, block * BLOCK_SIZE + instr(reverse(F.bin(mask)), "1") - 1)


def last_offset_in(block: Column, mask: Column) -> Column:
    """Return the highest offset in a mask, or null if the mask is empty."""
    return when(mask != 0, block * BLOCK_SIZE + length(F.bin(mask)) - 1)


def build_offset_bitmaps(
    log: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Build a bitmap for each non-empty block, grouped by partition and the `by` columns."""
    keys = dict.fromkeys([*by, *PARTITION_KEY])
    return log.groupBy(*keys, block_index(col("msg_offset")).alias("block")).agg(
        bit_or(offset_mask(col("msg_offset"))).alias("mask"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def get_block_boundary_offsets(blocks: DataFrame) -> DataFrame:
    """Return each block's first and last `msg_offset`, as a smaller log with the same bounds."""
    block, mask = col("block"), col("mask")
    boundaries = array(first_offset_in(block, mask), last_offset_in(block, mask))
    return blocks.select(*PARTITION_KEY, explode(boundaries).alias("msg_offset"))


def count_messages(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct `messages`, grouped by the `by` columns."""
    return (
        build_offset_bitmaps(log, by)
        .groupBy(*by)
        .agg(F.sum(bit_count("mask")).alias("messages"))
    )


def get_enclosing_ranges(blocks: DataFrame) -> DataFrame:
    """Return each partition's smallest enclosing offset range and its `messages` count."""
    block, mask = col("block"), col("mask")
    return blocks.groupBy(*PARTITION_KEY).agg(
        F.min(first_offset_in(block, mask)).alias("from_offset"),
        (F.max(last_offset_in(block, mask)) + 1).alias("until_offset"),
        F.sum(bit_count(mask)).alias("messages"),
    )
