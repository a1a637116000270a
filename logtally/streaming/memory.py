"""State for deduplicating redelivered messages across micro-batches.

A watermark would bound this state by dropping late rows, and `dropDuplicates` without one keeps a
state row per message indefinitely. This store drops no late data and uses one bit per message.
Because a duplicate has the same timestamp as the original, the bitmaps are partitioned by that
timestamp, and each batch reads only the periods it touches.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, col, lit, zeroifnull

from logtally.functions.clock import SECONDS_PER_MINUTE, batch_start, interval_no
from logtally.operators.offset_sets import (
    BLOCK_KEY,
    offset_mask,
    block_index,
    build_offset_bitmaps,
)
from logtally.operators.repeats import Filter
from logtally.operators.spreading import Lookup
from logtally.session import alongside, cached
from logtally.sinks.period_table import PeriodPartitionedTable
from logtally.sources.log import MessageLog

_PERIOD_SECONDS = 10 * SECONDS_PER_MINUTE
_SCHEMA = "topic string, partition_no int, block bigint, mask bigint, batch_id bigint, period bigint"


class Delivery(NamedTuple):
    """A raw batch (`arrived`), its new `messages`, and their offset bitmaps by `batch_start`."""

    arrived: DataFrame
    messages: DataFrame
    blocks: DataFrame


class SeenOffsetStore:
    """Tracks the log offsets consumed so far by a job with batches of `interval` seconds."""

    def __init__(
        self, log: MessageLog, path: str, interval: int = _PERIOD_SECONDS
    ) -> None:
        self._log = log
        self._interval = interval
        self._table = PeriodPartitionedTable(log.spark, path, _SCHEMA)

    @contextmanager
    def first_deliveries(
        self,
        batch_df: DataFrame,
        batch_id: int,
        row_filter: Filter | None = None,
        copies: bool = False,
    ) -> Iterator[Delivery]:
        """Yield the messages that pass `row_filter` and were not seen in an earlier batch.

        Offsets are recorded while the `with` block runs. A retried batch ignores the offsets it
        recorded itself, so it gets the same messages. If the log never redelivers, nothing is
        recorded and the batch is cached so that it is fetched only once. With `copies`, duplicates
        of a new message within this batch are retained.
        """
        spark = self._log.spark
        filtered_df = row_filter(batch_df) if row_filter else batch_df
        windowed_df = filtered_df.select(
            "*", batch_start("appended_at", self._interval)
        )
        if not self._log.repeats:
            with cached(batch_df):
                yield Delivery(
                    batch_df,
                    filtered_df,
                    build_offset_bitmaps(windowed_df, ["batch_start"]),
                )
            return
        period = interval_no(col("appended_at"), _PERIOD_SECONDS)
        bitmaps = build_offset_bitmaps(
            windowed_df.withColumn("period", period), ["period", "batch_start"]
        )
        state_updates = bitmaps.groupBy("period", *BLOCK_KEY).agg(
            bit_or("mask").alias("mask"), lit(batch_id).alias("batch_id")
        )
        with cached(bitmaps), alongside(
            spark, lambda: self._table.append(state_updates)
        ):
            delivery = Delivery(
                batch_df, filtered_df if copies else filtered_df.distinct(), bitmaps
            )
            yield self._unseen(delivery, batch_id) if batch_id else delivery

    def _unseen(self, delivery: Delivery, batch_id: int) -> Delivery:
        """Remove the messages and offsets already seen in earlier batches.

        Bitmaps are compared first, so messages are joined only to the few blocks with duplicates.
        """
        raw_df, messages, bitmaps = delivery
        duplicate_blocks = Lookup(
            self._table.read_periods_of(bitmaps)
            .filter(col("batch_id") < batch_id)
            .withColumnRenamed("mask", "seen")
            .join(bitmaps, [*BLOCK_KEY, "period"])
            .filter(col("seen").bitwiseAND(col("mask")) != 0)
            .groupBy(*BLOCK_KEY)
            .agg(bit_or("seen").alias("seen")),
            BLOCK_KEY,
        )
        if not duplicate_blocks.row_count:
            return delivery

        def drop_seen(df: DataFrame) -> DataFrame:
            mask = col("mask").bitwiseAND(bitwise_not(zeroifnull("seen")))
            return (
                duplicate_blocks.join(df, None, "left")
                .filter(mask != 0)
                .withColumn("mask", mask)
            )

        offset = col("msg_offset")
        masked_df = messages.withColumns(
            {"block": block_index(offset), "mask": offset_mask(offset)}
        )
        return Delivery(
            raw_df, drop_seen(masked_df).select(*messages.columns), drop_seen(bitmaps)
        )
