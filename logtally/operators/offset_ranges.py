"""Count and fetch the messages in offset ranges.

A range is a row with a partition, `from_offset` (inclusive) and `until_offset` (exclusive). The log
may contain duplicate rows. Ranges may overlap, be empty or inverted, or span gaps of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    explode,
    greatest,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    stack,
    zeroifnull,
)

from logtally.keys import MESSAGE_KEY, PARTITION_KEY
from logtally.operators.offset_sets import (
    BLOCK_KEY,
    BLOCK_BITS,
    mask_from_offset,
    block_index,
    get_enclosing_ranges,
    build_offset_bitmaps,
)
from logtally.operators.ordered import (
    COUNTER_SLICES,
    lowest,
    total,
    with_following_aggregates,
)
from logtally.operators.spreading import Lookup, repartition_evenly
from logtally.session import materialize

# Maximum size of a join-key cell, in offset bits. A single cell must not overload a task.
_MAX_CELL_BITS = 18
# Very wide ranges are pruned using coarser cells first, each spanning 2**12 cells of the next level.
_NARROWING_BITS = 12
_CELL_KEY = [*PARTITION_KEY, "cell"]


class BacklogIndex:
    """Index for looking up a log's backlog at or after any number of offsets.

    The log is aggregated once with `build_offset_bitmaps`. A backlog is then the remainder of the
    offset's own block plus a running total over later blocks, which avoids joining messages to
    offsets. Callers can pass precomputed `blocks`; age lookups require `oldest_in_block` in them.
    """

    def __init__(self, log: DataFrame, blocks: DataFrame | None = None) -> None:
        if blocks is None:
            blocks = materialize(
                build_offset_bitmaps(log, oldest_in_block=F.min("appended_at"))
            )
        self._log = log
        self._blocks = blocks

    def ends(self) -> DataFrame:
        """Return each partition's `end_offset`, the offset after its last message."""
        ranges = get_enclosing_ranges(self._blocks)
        return ranges.select(*PARTITION_KEY, col("until_offset").alias("end_offset"))

    def with_size(self, positions: DataFrame, offset_col: str) -> DataFrame:
        """Add `backlog`, the number of messages in the partition at or after `offset_col`."""
        return self._located(positions, offset_col).select(
            *positions.columns, "backlog"
        )

    def with_size_and_age(self, positions: DataFrame, offset_col: str) -> DataFrame:
        """Add `backlog` and `oldest_at`, the earliest append time in that backlog."""
        lookup_offsets = positions.select(
            *PARTITION_KEY, offset_col, block_index(col(offset_col)).alias("block")
        ).distinct()
        own_block_oldest = (
            Lookup(lookup_offsets, BLOCK_KEY)
            .join(
                self._log.withColumn("block", block_index(col("msg_offset"))),
                spread=None,
            )
            .filter(col("msg_offset") >= col(offset_col))
            .groupBy(*PARTITION_KEY, offset_col)
            .agg(F.min("appended_at").alias("oldest_in_own_block"))
        )
        oldest_at = F.least("oldest_in_own_block", "oldest_after_block").alias(
            "oldest_at"
        )
        with_backlog = self._located(positions, offset_col, ages=True)
        with_age = with_backlog.join(
            own_block_oldest, [*PARTITION_KEY, offset_col], "left"
        )
        return with_age.select(*positions.columns, "backlog", oldest_at)

    def _located(
        self, positions: DataFrame, offset_col: str, ages: bool = False
    ) -> DataFrame:
        positions = positions.withColumn("block", block_index(col(offset_col)))
        block_aggs = [zeroifnull(bit_or("mask")).alias("mask")]
        running_aggs = {"after_block": total(bit_count("mask"))}
        if ages:
            block_aggs.append(F.min("oldest_in_block").alias("oldest_in_block"))
            running_aggs["oldest_after_block"] = lowest(col("oldest_in_block"))
        # Add an empty block for offsets in a gap or past the end, so they still get running totals.
        blocks = materialize(
            self._blocks.unionByName(
                positions.select(*BLOCK_KEY), allowMissingColumns=True
            )
            .groupBy(*BLOCK_KEY)
            .agg(*block_aggs)
        )
        totals = with_following_aggregates(
            blocks, PARTITION_KEY, col("block"), COUNTER_SLICES, **running_aggs
        )
        own_block_count = bit_count(
            col("mask").bitwiseAND(mask_from_offset(col(offset_col)))
        )
        return positions.join(totals, BLOCK_KEY).withColumn(
            "backlog", own_block_count + col("after_block")
        )


def count_in_ranges(
    ranges: DataFrame, log: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Add the `messages` count to each range. `ranges` must be distinct and can be of any width.

    The count is the backlog at the range's start minus the backlog at its end. If the log's offset
    bitmaps are passed as `blocks`, the log itself is not scanned.
    """
    ranges = materialize(ranges)
    until = greatest("from_offset", "until_offset")
    signed_endpoints = stack(lit(2), "from_offset", lit(1), until, lit(-1))
    endpoints = ranges.select("*", signed_endpoints.alias("end", "sign"))
    backlogs = BacklogIndex(log, blocks).with_size(endpoints, "end")
    message_count = F.sum(col("sign") * col("backlog"))
    return backlogs.groupBy(*ranges.columns).agg(message_count.alias("messages"))


def messages_in_ranges(ranges: DataFrame, log: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct messages within any range, with the given `columns` from either table."""
    return join_ranges(ranges, log).select(*MESSAGE_KEY, *columns).distinct()


def join_ranges(
    ranges: DataFrame,
    log: DataFrame,
    least: str | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Join each range to the log rows it contains, with columns from both. Duplicates are kept.

    Offsets are binned into cells about as wide as a typical range, and ranges are split into one
    segment per `cell`. This turns the range join into an equi-join that spreads a hot partition
    over many keys. Among segments that differ only in the column named by `least`, only the one
    with the minimum value is joined. If the log's offset bitmaps are passed as `blocks`, they are
    used to find gaps and only the join scans the log.
    """
    start = col("from_offset")
    until = col("until_offset")
    offset = col("msg_offset")
    if blocks is None:
        blocks = log.withColumn("block", block_index(offset))
    ranges = materialize(ranges.filter(start < until))
    width_bits = log2(until.cast("decimal(20,0)") - start)
    avg_bits, max_bits = ranges.agg(avg(width_bits), F.max(width_bits)).first()
    cell_bits = min(max(int(avg_bits or 0), BLOCK_BITS), _MAX_CELL_BITS)
    for coarse_bits in reversed(
        range(cell_bits + _NARROWING_BITS, int(max_bits or 0), _NARROWING_BITS)
    ):
        ranges = _drop_empty_cells(ranges, blocks, coarse_bits)
    segments = _split_into_cells(ranges, cell_bits)
    if least:
        segments = segments.groupBy(*segments.drop(least).columns).agg(
            F.min(least).alias(least)
        )
    return (
        Lookup(segments, _CELL_KEY)
        .join(_with_cell(log, cell_bits), spread=None)
        .filter((start <= offset) & (offset < until))
        .drop("from_offset", "until_offset")
    )


def _drop_empty_cells(
    ranges: DataFrame, blocks: DataFrame, cell_bits: int
) -> DataFrame:
    """Prune cells with no messages, so cost scales with message count rather than range width."""
    cell = shiftright("block", cell_bits - BLOCK_BITS).alias("cell")
    non_empty_cells = blocks.select(*PARTITION_KEY, cell).distinct()
    return repartition_evenly(
        materialize(
            _split_into_cells(ranges, cell_bits).join(
                non_empty_cells, _CELL_KEY, "left_semi"
            )
        )
    )


def _with_cell(log: DataFrame, cell_bits: int) -> DataFrame:
    return log.withColumn("cell", shiftright("msg_offset", cell_bits))


def _split_into_cells(ranges: DataFrame, cell_bits: int) -> DataFrame:
    """Explode ranges into one row per overlapping `cell` of 2**cell_bits offsets, clipped to it."""
    first = col("from_offset")
    last = col("until_offset") - 1
    cells = sequence(shiftright(first, cell_bits), shiftright(last, cell_bits))
    cell_start = shiftleft("cell", cell_bits)
    return ranges.withColumn("cell", explode(cells)).withColumns(
        {
            "from_offset": greatest(first, cell_start),
            "until_offset": F.least(last, cell_start + (2**cell_bits - 1)) + 1,
        }
    )
