"""Audit the ledger of offset ranges planned by consumer runs and compute delivery metrics.

The ledger may contain duplicate rows. A range is completed only if it reported `finished`.
A consumer here is one consumer group on one partition (`CONSUMER_KEY`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    stack,
    when,
)

from logtally.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_divide,
    micros_between,
)
from logtally.functions.text import split_words
from logtally.keys import MESSAGE_KEY, PARTITION_KEY, CONSUMER_KEY
from logtally.operators.counting import count_words
from logtally.operators.groups import batch_seconds
from logtally.operators.offset_ranges import (
    count_in_ranges,
    join_ranges,
    messages_in_ranges,
)
from logtally.operators.ordered import (
    COUNTER_SLICES,
    OFFSET_SLICES,
    exact_percentiles,
    max_aggregate,
    total,
    with_even_slices,
    with_preceding_aggregates,
    with_previous_row,
)
from logtally.session import materialize

# Most delays are under a minute, so they need finer slices than timestamps: about one second each.
_DELAY_SLICE_BITS = 20


def _is_completed() -> Column:
    return col("finished") & (col("from_offset") < col("until_offset"))


def _has_failed() -> Column:
    return ~col("finished").eqNullSafe(True)


def find_discontinuities(ranges: DataFrame) -> DataFrame:
    """Return ranges that are inverted or don't start where the consumer's previous range ended."""
    start = col("from_offset")
    until = col("until_offset")
    planned = ranges.select(
        *CONSUMER_KEY, "batch_no", start, until, _has_failed().alias("failed")
    )
    with_previous = with_previous_row(
        planned.distinct(),
        CONSUMER_KEY,
        "batch_no",
        COUNTER_SLICES,
        "until_offset",
        "failed",
    )
    previous_until = col("previous.until_offset")
    is_inverted = start > until
    fault = (
        when(is_inverted, "inverted")
        .when(start > previous_until, "gap")
        .otherwise("overlap")
    )
    return with_previous.filter(is_inverted | (start != previous_until)).select(
        *CONSUMER_KEY,
        "batch_no",
        fault.alias("fault"),
        start,
        previous_until.alias("previous_until"),
        F.abs(start - when(is_inverted, until).otherwise(previous_until)).alias(
            "width"
        ),
        coalesce("previous.failed", lit(False)).alias("after_failure"),
    )


def find_outages(ranges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the gaps between a group's batches in which at least one scheduled batch was missed."""
    resumed_at = col("resumed_at")
    stopped_at = col("stopped_at")
    batch_times = ranges.select("group_name", col("batch_time").alias("resumed_at"))
    sliced = with_even_slices(
        batch_times.withColumn("micros", epoch_micros(resumed_at)), "micros", "slice"
    )
    gaps = with_preceding_aggregates(
        sliced.distinct(),
        ["group_name"],
        col("micros"),
        ["slice"],
        stopped_at=max_aggregate(resumed_at),
    )
    intervals = floor_divide(
        micros_between(stopped_at, resumed_at), batch_seconds() * MICROS_PER_SECOND
    )
    return (
        gaps.join(groups, "group_name", "left")
        .select(
            "group_name",
            stopped_at,
            resumed_at,
            (intervals - 1).alias("missed_batches"),
        )
        .filter(col("missed_batches") > 0)
    )


def compact_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each consumer's overlapping or adjacent completed ranges into contiguous intervals.

    A range starts a new interval if it begins after `reach`, the maximum end offset of all ranges
    that start before it. Every other range belongs to the most recently started interval.
    """
    start = col("from_offset")
    until = col("until_offset")
    max_prior_end = col("reach")
    completed = (
        ranges.filter(_is_completed())
        .select(*CONSUMER_KEY, start, until, "batch_no")
        .distinct()
    )
    unmerged = completed.withColumns(
        {"range_count": lit(1), "last_batch_no": col("batch_no")}
    )
    spans = materialize(_merge_spans(unmerged, start))
    with_prior_end = with_preceding_aggregates(
        spans, CONSUMER_KEY, start, OFFSET_SLICES, reach=max_aggregate(until)
    )
    new_start = when(max_prior_end.isNull() | (start > max_prior_end), start)
    labelled = with_preceding_aggregates(
        with_prior_end,
        CONSUMER_KEY,
        start,
        OFFSET_SLICES,
        opened=max_aggregate(new_start),
    )
    return _merge_spans(labelled, coalesce(new_start, "opened"))


def _merge_spans(spans: DataFrame, start: Column) -> DataFrame:
    return spans.groupBy(*CONSUMER_KEY, start.alias("from_offset")).agg(
        F.max("until_offset").alias("until_offset"),
        F.sum("range_count").alias("range_count"),
        F.max("last_batch_no").alias("last_batch_no"),
    )


def coverage(ranges: DataFrame) -> DataFrame:
    """Split each consumer's expected offsets into intervals covered by `reads` completed ranges.

    A consumer is expected to read from its lowest planned offset to its highest. The boundary
    deltas of adjacent ranges cancel out, so a healthy consumer reduces to a single interval. Every
    consumer also gets an empty interval at its start offset.
    """
    completed = ranges.filter(_is_completed()).select(
        *CONSUMER_KEY, "batch_no", "from_offset", "until_offset"
    )
    expected = ranges.groupBy(*CONSUMER_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        greatest(F.min("from_offset"), F.max("until_offset")).alias("until_offset"),
    )
    offset, delta = col("offset"), col("step")
    boundaries = materialize(
        _to_boundary_deltas(completed.distinct(), 1)
        .unionByName(_to_boundary_deltas(expected, 0))
        .groupBy(*CONSUMER_KEY, offset)
        .agg(F.sum(delta).alias("step"), bool_or(delta == 0).alias("is_bound"))
        .filter((delta != 0) | col("is_bound"))
    )
    intervals = with_preceding_aggregates(
        boundaries,
        CONSUMER_KEY,
        offset,
        OFFSET_SLICES,
        from_offset=max_aggregate(offset),
        reads=total(delta),
    )
    return intervals.select(
        *CONSUMER_KEY,
        coalesce("from_offset", offset).alias("from_offset"),
        offset.alias("until_offset"),
        "reads",
    )


def _to_boundary_deltas(ranges: DataFrame, weight: int) -> DataFrame:
    """Emit two rows per range: a delta of `+weight` at its start and `-weight` at its end."""
    deltas = stack(lit(2), "from_offset", lit(weight), "until_offset", lit(-weight))
    return ranges.select(*CONSUMER_KEY, deltas.alias("offset", "step"))


def get_recovery_offsets(ranges: DataFrame) -> DataFrame:
    """Return each consumer's latest position (`last_offset`) and first unprocessed offset (`safe_offset`)."""
    last_offsets = ranges.groupBy(*CONSUMER_KEY).agg(
        max_by("until_offset", "batch_no").alias("last_offset")
    )
    is_unprocessed = (col("reads") == 0) & (col("from_offset") < col("until_offset"))
    safe_offset = coalesce(
        F.min(when(is_unprocessed, col("from_offset"))), F.max("until_offset")
    )
    return last_offsets.join(
        coverage(ranges).groupBy(*CONSUMER_KEY).agg(safe_offset.alias("safe_offset")),
        CONSUMER_KEY,
    )


def commit_mismatches(ranges: DataFrame, commits: DataFrame) -> DataFrame:
    """Return non-empty ranges whose ledger status disagrees with the `parse_valid_commits` output.

    A completed range whose end offset was never committed is `uncommitted`: a restart right after
    it would have reprocessed it. A range whose end offset was committed although no range ending
    there ever finished is `unfinished`: a restart skipped it.
    """
    join_keys = [*CONSUMER_KEY, "until_offset"]
    attempts = (
        ranges.filter(col("from_offset") < col("until_offset"))
        .groupBy(*join_keys)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("batch_no").alias("last_batch_no"),
            bool_and(_has_failed()).alias("failed"),
        )
    )
    committed = commits.groupBy(
        *CONSUMER_KEY, col("next_offset").alias("until_offset")
    ).agg(F.min("commit_id").alias("commit_id"))
    failed = col("failed")
    fault = when(failed, "unfinished").otherwise("uncommitted").alias("fault")
    return (
        attempts.join(committed, join_keys, "left")
        .filter(failed == col("commit_id").isNotNull())
        .select(
            *CONSUMER_KEY,
            "from_offset",
            "until_offset",
            "last_batch_no",
            "commit_id",
            fault,
        )
    )


def compute_delivery_stats(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Count each consumer's expected messages (`due`), split into `lost`, `read_once` and `read_again`."""
    reads = col("reads")
    conditions = {"lost": reads == 0, "read_once": reads == 1, "read_again": reads > 1}
    sums = [
        F.sum(when(condition, col("messages")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    interval_counts = count_in_ranges(coverage(ranges), log)
    return interval_counts.groupBy(*CONSUMER_KEY).agg(
        F.sum("messages").alias("due"), *sums
    )


def compute_word_count_drift(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Count `missed` and overcounted (`extra`) occurrences per group and word, and the net correction."""
    reads = col("reads")
    drift_ranges = coverage(ranges).filter(reads != 1)
    return (
        messages_in_ranges(drift_ranges, log, "group_name", "reads", "msg_value")
        .withColumn("word", explode(split_words(col("msg_value"))))
        .groupBy("group_name", "word")
        .agg(
            count_if(reads == 0).alias("missed"),
            F.sum(greatest(reads - 1, lit(0))).alias("extra"),
        )
        .withColumn("correction", col("missed") - col("extra"))
    )


def count_failed_words(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Count words per batch in the ranges that failed or never reported a status."""
    batch_keys = ["group_name", "batch_no"]
    failed = ranges.filter(_has_failed()).select(
        *batch_keys, *PARTITION_KEY, "from_offset", "until_offset"
    )
    messages = messages_in_ranges(failed.distinct(), log, *batch_keys, "msg_value")
    return count_words(messages, "msg_value", by=batch_keys)


def compute_read_latency(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per group, from message append to first completed batch."""
    batch_micros = epoch_micros(col("batch_time")).alias("taken")
    completed = ranges.filter(_is_completed()).select(
        *CONSUMER_KEY, "from_offset", "until_offset", batch_micros
    )
    appends = log.select(
        *MESSAGE_KEY, epoch_micros(col("appended_at")).alias("appended")
    )
    # The grouping keys include both earlier shuffle keys, so the per-group rows aren't reshuffled.
    delays = (
        join_ranges(completed, appends.distinct(), least="taken")
        .groupBy("group_name", *appends.columns, "cell")
        .agg((F.min("taken") - col("appended")).alias("delay"))
    )
    percentiles = exact_percentiles(
        delays,
        ["group_name"],
        "delay",
        _DELAY_SLICE_BITS,
        median_us=50,
        p99_us=99,
        max_us=100,
    )
    return percentiles.withColumnRenamed("count", "messages")


def compute_lag_history(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Compute consumer lag per batch, relative to the log end offsets when the batch was planned.

    Appends and ranges are unioned into one timeline per partition, where a running maximum gives
    the log end offset as of each range.
    """
    batch_time = col("batch_time")
    appends = log.select(
        *PARTITION_KEY, col("appended_at").alias("batch_time"), "msg_offset"
    )
    events = materialize(
        ranges.unionByName(appends, allowMissingColumns=True)
        .groupBy(*CONSUMER_KEY, "batch_no", batch_time, "until_offset")
        .agg((F.max("msg_offset") + 1).alias("end_offset"))
        .withColumn("micros", epoch_micros(batch_time))
    )
    sliced = with_even_slices(events, "micros", "slice")
    with_log_end = with_preceding_aggregates(
        sliced,
        PARTITION_KEY,
        col("micros"),
        ["slice"],
        log_end=max_aggregate(col("end_offset")),
    )
    lag = greatest(col("log_end") - col("until_offset"), lit(0))
    return (
        with_log_end.filter(col("group_name").isNotNull())
        .groupBy("group_name", "batch_no")
        .agg(
            F.max(batch_time).alias("batch_time"),
            count("*").alias("partition_count"),
            count_if(lag > 0).alias("lagging"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
