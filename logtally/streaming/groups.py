"""Jobs that serve many consumer groups in one pass over the log, each from its own offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when, zeroifnull

from logtally.functions.clock import interval_no
from logtally.keys import MESSAGE_KEY, PARTITION_KEY, CONSUMER_KEY
from logtally.operators.batch_ranges import arrivals_of, capped_ranges
from logtally.operators.counting import count_words
from logtally.operators.groups import count_words_in_ranges
from logtally.operators.log import get_partition_bounds
from logtally.operators.offset_ranges import count_in_ranges, join_ranges
from logtally.operators.offset_sets import get_block_boundary_offsets
from logtally.operators.packed_counts import estimate_task_count
from logtally.operators.spreading import Lookup
from logtally.session import materialize, get_scan_size_bytes
from logtally.settings import LOG_BATCH_SECONDS, MAX_RATE
from logtally.sinks.batch_table import make_sum_merge, unchanged
from logtally.sinks.console import show_leaders
from logtally.sinks.offset_store import Store
from logtally.sources.log import MessageLog
from logtally.streaming.consumer import Commit, Consumer
from logtally.streaming.memory import Delivery

_BATCH_KEY = ["group_name", "batch_no"]
_RANGE_COLUMNS = [*_BATCH_KEY, *PARTITION_KEY, "from_offset", "until_offset"]
_STORED_ONLY = "only stored"
# A stored total takes only a few bytes, so a merge task of this size holds up to a million rows.
_TOTALS_BYTES_PER_TASK = 2**21
# Maximum number of messages in a batch that is counted in a single task.
_SMALL_BATCH_THRESHOLD = 2**14


def _clamp_start_offset() -> Column:
    """Return a consumer's `start_offset` (0 if null), clamped to at least `first_offset`."""
    return greatest(zeroifnull("start_offset"), "first_offset")


def _get_batch_bounds(messages: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Compute a micro-batch's offset bounds per partition, from its offset `blocks` if given.

    Spark cannot prune a micro-batch's columns, so any scan of `messages` also reads the payloads.
    """
    return materialize(
        get_partition_bounds(
            messages if blocks is None else get_block_boundary_offsets(blocks)
        )
    )


def _count_words_per_batch(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count words per group and batch, taking batch sizes from the `messages` column of `ranges`.

    A small batch has few repeated words, so shuffling its text to one task is cheaper than
    shuffling its counts. A batch too large for one task is pre-aggregated map-side instead.
    """
    sizes = ranges.groupBy(*_BATCH_KEY).agg(F.sum("messages").alias("messages"))
    total_size, max_size = (
        sizes.agg(F.sum("messages"), F.max("messages")).fillna(0).first()
    )
    salt = col("msg_offset")
    num_tasks = estimate_task_count(texts.sparkSession, total_size)
    if max_size <= _SMALL_BATCH_THRESHOLD:
        return count_words(
            texts.repartition(num_tasks, *_BATCH_KEY), "msg_value", by=_BATCH_KEY
        )
    large_batches = Lookup(
        materialize(sizes.filter(col("messages") > _SMALL_BATCH_THRESHOLD)), _BATCH_KEY
    )
    small_batch_texts = large_batches.join(texts, salt, "left_anti").repartition(
        num_tasks, *_BATCH_KEY
    )
    counts = count_words(small_batch_texts, "msg_value", by=_BATCH_KEY)
    return counts.union(
        count_words(large_batches.join(texts, salt, "semi"), "msg_value", by=_BATCH_KEY)
    )


class RateLimitedWordCount(Consumer):
    """Writes word `counts` per consumer group and batch, with a per-partition rate limit.

    An offset range spans at most `max_rate` offsets per second of the interval; 0 disables the
    limit. Batches cover consecutive intervals from the log's first message onward, and a lagging
    group gets extra batches until it catches up. Start offsets are clamped to the partition's first
    offset. A partition that exists only in the offset store gets no range until its first message.
    A message that arrives after its range was consumed is counted in the group's next batch.
    """

    works_by_ranges = True
    drops_copies = True

    def __init__(
        self,
        log: MessageLog,
        store: Store,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
        commit: Commit = Commit.AFTER_WORK,
        max_rate: int = MAX_RATE,
        preview: int = 0,
    ) -> None:
        super().__init__(log, store, folder, interval, commit)
        self._cap = max_rate * interval
        self._preview = preview
        self.counts = self.table(
            "counts",
            "group_name string, batch_no bigint, word string, n bigint",
            unchanged,
        )

    def stored_starts(self) -> DataFrame:
        first_offsets = materialize(
            self.log.first_offsets().withColumn("exists", lit(True))
        )
        stored_offsets = self.log.subscribed(
            self.store.starts(first_offsets.select(*PARTITION_KEY))
        )
        joined = Lookup(first_offsets, PARTITION_KEY).join(
            stored_offsets, col("group_name"), "left"
        )
        origin = when(col("exists"), col("origin")).otherwise(_STORED_ONLY)
        return joined.withColumns(
            {"start_offset": _clamp_start_offset(), "origin": origin}
        )

    def positions(self, batch_id: int) -> DataFrame:
        if batch_id:
            return super().positions(batch_id)
        stored_only = self.starts.read().filter(col("origin") == _STORED_ONLY)
        return super().positions(batch_id).join(stored_only, CONSUMER_KEY, "left_anti")

    def plan(self, delivery: Delivery, batch_id: int) -> DataFrame:
        arrivals = self.store.readers(arrivals_of(delivery.blocks))
        time_aggs = {"first_at": F.min("appended_at"), "last_at": F.max("appended_at")}
        bounds = materialize(get_partition_bounds(delivery.arrived, **time_aggs))
        positions = self._openings(bounds, batch_id)
        schedules = materialize(self._clocks(positions, bounds))
        active_ranges, idle_ranges = capped_ranges(
            arrivals, positions, schedules, self.interval, self._cap
        )
        read_ranges = self._taken(
            active_ranges, delivery.messages, delivery.blocks, batch_id
        )
        sized_ranges = count_in_ranges(read_ranges, delivery.messages, delivery.blocks)
        if batch_id:
            # Late-message ranges have no `batch_time`; add their counts to the consumer's first batch.
            count_with_late = F.sum("messages").over(
                Window.partitionBy(*_BATCH_KEY, *PARTITION_KEY)
            )
            sized_ranges = sized_ranges.withColumn("messages", count_with_late).filter(
                col("batch_time").isNotNull()
            )
        return sized_ranges.unionByName(idle_ranges.withColumn("messages", lit(0)))

    def work(self, delivery: Delivery, batch_id: int) -> None:
        self.process(delivery.messages, batch_id, delivery.blocks)

    def process(
        self, messages: DataFrame, batch_id: int, blocks: DataFrame | None = None
    ) -> None:
        # Idle ranges are stored in separate files, so this filter lets the scan skip them.
        ranges = self.ledger.read_since(batch_id).filter("messages > 0")
        read_ranges = self._taken(
            ranges.select(*_RANGE_COLUMNS), messages, blocks, batch_id
        )
        joined = join_ranges(read_ranges, messages, blocks=blocks)
        # Including `cell` lets deduplication reuse the join's partitioning, avoiding a shuffle.
        texts = joined.select(*_BATCH_KEY, *MESSAGE_KEY, "cell", "msg_value").distinct()
        saved_counts = self.counts.write(
            batch_id, _count_words_per_batch(texts, ranges)
        )
        show_leaders(
            saved_counts, f"Delivery {batch_id}", self._preview, per=_BATCH_KEY
        )

    def _openings(self, bounds: DataFrame, batch_id: int) -> DataFrame:
        """Return the current `positions` plus start positions for newly discovered partitions."""
        positions = self.positions(batch_id)
        start_offsets = self.starts.read()
        new_consumers = self.store.readers(bounds).join(
            positions, CONSUMER_KEY, "left_anti"
        )
        new_positions = new_consumers.join(
            start_offsets, CONSUMER_KEY, "left"
        ).withColumn("next_offset", _clamp_start_offset())
        all_positions = positions.unionByName(new_positions, allowMissingColumns=True)
        return materialize(all_positions.select(*positions.columns))

    def _clocks(self, positions: DataFrame, bounds: DataFrame) -> DataFrame:
        """Return each group's next batch and the number of batches to cover the latest arrival."""
        interval_bounds = (
            interval_no(ts, self.interval)
            for ts in (F.min("first_at"), F.max("last_at"))
        )
        first_interval, last_interval = map(lit, bounds.agg(*interval_bounds).first())
        next_interval = coalesce(
            interval_no(F.max("batch_time"), self.interval), first_interval
        )
        return positions.groupBy("group_name").agg(
            zeroifnull(F.max("batch_no") + 1).alias("batch_no"),
            next_interval.alias("interval_no"),
            zeroifnull(last_interval - next_interval + 1).alias("batches"),
        )

    def _taken(
        self,
        ranges: DataFrame,
        messages: DataFrame,
        blocks: DataFrame | None,
        batch_id: int,
    ) -> DataFrame:
        """Return `ranges` plus one range per consumer covering its late-arriving messages."""
        if not batch_id:
            return ranges
        consumers = self.positions(batch_id).join(
            self.starts.read(), CONSUMER_KEY, "left"
        )
        bounds = Lookup(_get_batch_bounds(messages, blocks), PARTITION_KEY)
        late_ranges = bounds.join(consumers, spread=col("group_name")).withColumns(
            {
                "batch_no": col("batch_no") + 1,
                "from_offset": greatest("start_offset", "first_offset"),
                "until_offset": col("next_offset"),
            }
        )
        late_ranges = late_ranges.select(*_RANGE_COLUMNS).filter(
            col("from_offset") < col("until_offset")
        )
        return ranges.unionByName(late_ranges, allowMissingColumns=True)


def _merge_totals(totals: DataFrame) -> DataFrame:
    """Sum totals by group and word, repartitioning first.

    Keys are unique within each file, so map-side aggregation would only waste memory.
    """
    keys = ("group_name", "word")
    num_cores = totals.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, get_scan_size_bytes(totals) // _TOTALS_BYTES_PER_TASK)
    return make_sum_merge(*keys)(totals.repartition(num_tasks, *keys))


class GroupRunningCount(Consumer):
    """Maintains all-time word `totals` per consumer group, starting from restored state.

    Each row has the `restored` count, the count `added` since then, and their `total`.
    """

    drops_copies = True

    def __init__(
        self,
        log: MessageLog,
        store: Store,
        folder: str,
        interval: int = LOG_BATCH_SECONDS,
    ) -> None:
        super().__init__(log, store, folder, interval)
        self.totals = self.table(
            "totals",
            "group_name string, word string, restored bigint, added bigint, total bigint",
            _merge_totals,
        )

    def has_state(self) -> bool:
        """Return whether totals have been restored or any micro-batch has been counted."""
        return self.totals.next_batch_id() > 0

    def restore(self, counts: DataFrame) -> None:
        """Seed the totals with counts (`group_name`, `word`, `n`) from before the stored offsets."""
        if self.has_state():
            raise ValueError(f"The job in {self.folder} has totals already.")
        self._add(0, counts, "restored")

    def work(self, delivery: Delivery, batch_id: int) -> None:
        self.process(delivery.messages, batch_id, delivery.blocks)

    def process(
        self, messages: DataFrame, batch_id: int, blocks: DataFrame | None = None
    ) -> None:
        bounds = _get_batch_bounds(messages, blocks)
        consumers = self.store.readers(bounds).join(
            self.starts.read(), CONSUMER_KEY, "left"
        )
        start = _clamp_start_offset()
        end = col("end_offset")
        unread_ranges = consumers.withColumns(
            {"from_offset": start, "until_offset": end}
        )
        self._add(
            batch_id + 1,
            count_words_in_ranges(unread_ranges, messages, blocks),
            "added",
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add(self, version: int, counts: DataFrame, target_col: str) -> None:
        defaults = {"restored": lit(0), "added": lit(0)}
        n = col("n")
        self.totals.write(
            version, counts.withColumns(defaults | {target_col: n, "total": n})
        )
