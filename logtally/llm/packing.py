"""Pack pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Sequential best-fit decreasing takes pieces from longest to shortest and puts each into the smallest
gap (a sequence's free space) that fits it. Here, each step does so for a whole band of lengths:

1. Gaps are expanded into slots. Slots and pending pieces are range-sorted together, largest first.
2. In that order, each slot is pushed onto a stack and each piece pops the top slot, its best fit.
   The stack depth is a prefix sum, so each task derives it from the counts of earlier partitions.
3. Pieces competing for the same slot are separated by rank: each has its own stack depth and takes
   the last slot pushed at that depth.
4. Gaps shrink by the size of their pieces. Pieces that found the stack empty retry in the next step.

Every step is materialized, so losing an executor only reruns its own tasks. The driver collects
only the counts by size (at most twice the capacity), which determine how many sequences to open.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from logtally.operators.spreading import Lookup
from logtally.session import materialize
from logtally.sources.tables import empty_table

# Gaps have a null item and pending pieces a null sequence_id. Placed pieces have every field set.
_STATE_SCHEMA = "item bigint, sequence_id bigint, size bigint, offset bigint"


def pack(pieces: DataFrame, capacity: int = 2048, band_ratio: int = 4) -> DataFrame:
    """Assign each row of `pieces` a zero-based `sequence_id` and a contiguous `offset` within it.

    Raises ValueError unless every row has a `length` from 1 to `capacity`. Each step handles pieces
    down to 1/`band_ratio` of the longest pending length; a smaller ratio packs slightly tighter but
    takes more steps. Ties are broken by input order, and duplicate rows are placed separately.
    Existing `sequence_id` and `offset` columns are replaced. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    item = col("item")
    size = col("size")
    # Materialize to keep the generated ids stable; they could change if recomputed.
    items = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("item"),
            col("length").cast("bigint").alias("size"),
        )
    )
    unplaced_counts = _count_by_size(items, capacity)[0]
    if unplaced_counts[0]:
        raise ValueError(
            f"{unplaced_counts[0]} pieces have no length from 1 to {capacity}."
        )

    state = empty_table(spark, _STATE_SCHEMA)
    states = [state]
    gap_counts = np.zeros_like(unplaced_counts)
    n_sequences = 0
    lower_bound = capacity
    while unplaced_counts.any():
        upper_bound = lower_bound
        lower_bound = min(lower_bound, (_max_size(unplaced_counts) - 1) // band_ratio)
        pending_counts = np.where(
            np.arange(capacity + 1) > lower_bound, unplaced_counts, 0
        )
        n_new = _min_new_sequences(pending_counts, gap_counts)
        gap_counts[capacity] += n_new
        new_sequences = spark.range(n_sequences, n_sequences + n_new).toDF(
            "sequence_id"
        )
        inputs = [
            state.filter(col("offset").isNull()),
            items.filter(size.between(lower_bound + 1, upper_bound)).select(item, size),
            new_sequences.withColumn("size", lit(capacity)),
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
        )
        assigned = _assign_pieces_to_slots(
            combined, _slots_per_gap(pending_counts, gap_counts)
        )
        state = materialize(
            _update_state(assigned, combined.filter(item.isNull()), capacity)
        )
        states.append(state)
        n_sequences += n_new
        retry_counts, gap_counts = _count_by_size(
            state.filter(col("offset").isNull()), capacity
        )
        unplaced_counts += retry_counts - pending_counts

    placements = (
        reduce(DataFrame.union, states).filter(col("offset").isNotNull()).drop("size")
    )
    packed = Lookup(placements, ["item"]).join(items, spread=None)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated token `ids`, `doc_ids` and `offsets`.

    The data collected per group is bounded by the sequence capacity.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _count_by_size(df: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of piece sizes and gap sizes, with out-of-range sizes in bucket 0."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, bucket, count in (
        df.groupBy(col("item").isNull(), size).count().collect()
    ):
        counts[int(is_gap), bucket] = count
    return counts


def _max_size(counts: np.ndarray) -> int:
    return int(np.flatnonzero(counts)[-1])


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, so that none is opened unnecessarily.

    Pieces of at least a given size only fit into gaps of at least that size, which gives one bound
    by total volume and another by count.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    excess_volume, pieces_at_least, gaps_at_least = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (
            (pending_counts - gap_counts) * sizes,
            pending_counts,
            gap_counts,
        )
    )
    volume_bound = -(-excess_volume.max() // capacity)
    count_bounds = (
        -(
            (gaps_at_least[size::size].sum() - pieces_at_least[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(pending_counts)
    )
    return int(max(0, volume_bound, *count_bounds))


def _slots_per_gap(pending_counts: np.ndarray, gap_counts: np.ndarray) -> Column:
    """Return how many pieces a gap of a given `size` can accept in this step.

    A gap gets one slot for each time the longest piece fits, so no assignment can overflow it, or
    a single slot if only shorter pieces fit. Larger gaps get no slots once the smaller gaps have
    enough for every piece.
    """
    size = col("size")
    shortest = int(np.flatnonzero(pending_counts)[0])
    longest = _max_size(pending_counts)
    n_slots = when(size < shortest, 0).when(size < longest, 1)
    shortfall = pending_counts.sum() - np.cumsum(
        gap_counts * (np.arange(len(gap_counts)) // longest)
    )
    if shortfall[-1] <= 0:
        cutoff_size = int(np.argmax(shortfall <= 0))
        cutoff_slots = int(-(-shortfall[cutoff_size - 1] // gap_counts[cutoff_size]))
        n_slots = n_slots.when(size > cutoff_size, 0).when(
            size == cutoff_size, cutoff_slots
        )
    return n_slots.otherwise(floor(size / longest)).cast("int")


def _assign_pieces_to_slots(df: DataFrame, n_slots: Column) -> DataFrame:
    """Return the pieces in `df` with the `sequence_id` of their slot, or null if unassigned."""
    is_slot = col("is_seat")
    position = col("place")
    sorted_df = materialize(
        df.withColumn("is_seat", col("item").isNull())
        .withColumn(
            "copy", explode(array_repeat(is_slot, when(is_slot, n_slots).otherwise(1)))
        )
        .select("item", "sequence_id", "size", "is_seat")
        .orderBy(desc("size"), desc("is_seat"), desc("sequence_id"), "item")
        .withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    # The rows are sorted, so there are at most two runs per size plus one per partition.
    run_keys = ["range", "size", "is_seat"]
    runs = sorted_df.groupBy(*run_keys).agg(
        F.min(position).alias("first"),
        F.sum(when(is_slot, 1).otherwise(-1)).alias("change"),
    )
    start_depth = F.sum("change").over(Window.orderBy("first")) - col("change")
    rank = position - col("first")
    stack_depth = col("piled") + when(is_slot, rank + 1).otherwise(-rank)
    # Slots and pieces alternate at each depth, and each size crosses it at most once each way.
    previous_slot = lag("sequence_id").over(
        Window.partitionBy(stack_depth).orderBy(position)
    )
    return (
        sorted_df.join(broadcast(runs.withColumn("piled", start_depth)), run_keys)
        .select("item", previous_slot.alias("sequence_id"), "size")
        .filter(col("item").isNotNull())
    )


def _update_state(pieces: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to each gap's pieces, longest first, and shrink the gap to the space left."""
    is_gap = col("item").isNull()
    size = col("size")
    has_sequence = isnotnull("sequence_id")
    sequence_window = Window.partitionBy("sequence_id", "alone")
    ordered_window = sequence_window.orderBy(is_gap.desc(), size.desc(), "item")
    free_space = F.sum(when(is_gap, size).otherwise(-size))
    return (
        gaps.drop("offset")
        .unionByName(pieces)
        .withColumn("alone", when(~has_sequence, col("item")))
        .select(
            "item",
            "sequence_id",
            when(is_gap, free_space.over(sequence_window))
            .otherwise(size)
            .alias("size"),
            when(
                has_sequence & ~is_gap,
                capacity - free_space.over(ordered_window) - size,
            ).alias("offset"),
        )
        .filter(size > 0)
    )
