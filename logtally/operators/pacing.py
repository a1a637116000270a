"""Rate-limited batch planning for an existing backlog and for newly arriving messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, least, lit, when

from logtally.functions.clock import floor_divide, interval_no, interval_start
from logtally.keys import MESSAGE_KEY, PARTITION_KEY, CONSUMER_KEY
from logtally.operators.groups import batch_seconds, subscriptions
from logtally.operators.log import get_partition_bounds
from logtally.operators.offset_sets import block_index, count_messages
from logtally.operators.offset_tree import with_start_offsets
from logtally.operators.spreading import Lookup, repeat_rows
from logtally.session import materialize

# Sentinel for "no rate limit", so that unlimited consumer groups still match in an equi-join.
_NO_CAP = 0
_RATE_LIMIT_KEY = ["seconds", "cap"]


def _batches_needed(message_count: Column, cap: Column | int) -> Column:
    return floor_divide(message_count + cap - 1, cap)


def plan_backlog_batches(
    log: DataFrame, offset_nodes: DataFrame, cap: int
) -> DataFrame:
    """Split each partition into batches of at most `cap` offsets, starting at its stored offset."""
    start = col("start_offset")
    offset = col("msg_offset")
    backlog_ranges = materialize(
        with_start_offsets(get_partition_bounds(log), offset_nodes).select(
            *PARTITION_KEY,
            greatest(start, "first_offset").alias("start_offset"),
            "end_offset",
        )
    )
    unread = (
        Lookup(backlog_ranges, PARTITION_KEY)
        .join(log, block_index(offset))
        .filter(offset >= start)
    )
    batch_key = ["batch_no", *PARTITION_KEY]
    batch_sizes = count_messages(
        unread.withColumn("batch_no", floor_divide(offset - start, cap)), batch_key
    )
    from_offset = start + col("batch_no") * cap
    plan = repeat_rows(
        backlog_ranges, "batch_no", _batches_needed(col("end_offset") - start, cap)
    ).select(
        *batch_key,
        from_offset.alias("from_offset"),
        least(from_offset + cap, "end_offset").alias("until_offset"),
    )
    return plan.join(batch_sizes, batch_key, "left").fillna({"messages": 0})


def simulate_rate_limited_batches(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `arrived`, `taken` and `waiting` message counts per consumer and batch.

    Consumer groups that read a topic with the same batch interval and rate limit share one
    computation.
    """
    seconds, rate = batch_seconds(), col("max_rate")
    groups_with_limits = groups.withColumns(
        {"seconds": seconds, "cap": when(rate >= 1, rate * seconds).otherwise(_NO_CAP)}
    )
    subscribers = subscriptions(groups_with_limits, *_RATE_LIMIT_KEY)
    message_times = log.select(
        *MESSAGE_KEY, interval_no(col("appended_at"), 1).alias("second")
    )
    arrivals = (
        Lookup(subscribers.select("topic", *_RATE_LIMIT_KEY).distinct(), ["topic"])
        .join(
            count_messages(message_times, [*PARTITION_KEY, "second"]),
            spread=col("second"),
        )
        .groupBy(
            *PARTITION_KEY,
            *_RATE_LIMIT_KEY,
            floor_divide(col("second"), col("seconds")).alias("batch"),
        )
        .agg(F.sum("messages").alias("arrived"))
    )
    batches = _drain_queues(_with_queue_depth(arrivals))
    batch_start = interval_start(col("batch"), col("seconds")).alias("batch_start")
    return (
        Lookup(subscribers, ["topic", *_RATE_LIMIT_KEY])
        .join(batches, spread=col("batch"))
        .select(*CONSUMER_KEY, batch_start, "arrived", "taken", "waiting")
    )


def _with_queue_depth(arrivals: DataFrame) -> DataFrame:
    """Add the queue depth (`queued`) of each batch with arrivals and the `gap` to the next one.

    The backlog is the maximum excess of arrivals over capacity since any earlier batch, so a
    running sum and a running minimum replace a loop. Each window partition has one row per batch.
    """
    window = Window.partitionBy(*PARTITION_KEY, *_RATE_LIMIT_KEY).orderBy("batch")
    arrived = col("arrived")
    batch = col("batch")
    cap = col("cap")
    capacity = (batch - F.min(batch).over(window)).cast("decimal(18,0)") * cap
    excess = col("excess")
    backlog = (excess - F.min(excess).over(window)).cast("bigint")
    is_uncapped = cap == _NO_CAP
    prior_arrivals = F.sum(arrived).over(window) - arrived
    return arrivals.withColumn("excess", prior_arrivals - capacity).withColumns(
        {
            "queued": arrived + when(is_uncapped, 0).otherwise(backlog),
            "limit": when(is_uncapped, arrived).otherwise(cap),
            "gap": lead(batch).over(window) - batch,
        }
    )


def _drain_queues(queues: DataFrame) -> DataFrame:
    """Emit one row per batch until each queue is empty or the next batch with arrivals starts."""
    step, limit = col("step"), col("limit")
    steps = repeat_rows(
        queues, "step", least("gap", _batches_needed(col("queued"), limit))
    )
    remaining = col("queued") - step * limit
    return steps.select(
        *PARTITION_KEY,
        *_RATE_LIMIT_KEY,
        (col("batch") + step).alias("batch"),
        when(step == 0, col("arrived")).otherwise(0).alias("arrived"),
        least(remaining, limit).alias("taken"),
        greatest(remaining - limit, lit(0)).alias("waiting"),
    )
