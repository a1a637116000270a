"""Queries that read and profile a stored message log."""

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.clock import SECONDS_PER_MINUTE
from logtally.operators import forecast, log, pacing, sketches
from logtally.operators.offset_tree import StartOffsetFilter, stored_starts
from logtally.operators.repeats import deduplicate_messages
from logtally.settings import LOG_BATCH_SECONDS, MAX_RATE
from logtally.sources.tables import read_table, read_tables


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw records to text, flagging those that are not valid UTF-8."""
    return log.decode_records(read_table(spark, data_dir, "wire_records"))


def resume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages at or after the stored offsets."""
    messages, nodes = read_tables(spark, data_dir, "log_messages", "offset_nodes")
    return deduplicate_messages(
        messages, "msg_key", "msg_value", wanted=StartOffsetFilter(stored_starts(nodes))
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each partition's offsets."""
    return log.find_offset_gaps(read_table(spark, data_dir, "log_messages"))


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each minute, the seek offsets needed to read all messages from then on."""
    return log.get_seek_offsets(
        read_table(spark, data_dir, "log_messages"), SECONDS_PER_MINUTE
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's partition skew, which matters because rate limits are per partition."""
    return log.compute_topic_skew(
        *read_tables(spark, data_dir, "log_messages", "topic_partitions")
    )


def backlog_batch_plan(
    spark: SparkSession,
    data_dir: str,
    max_rate: int = MAX_RATE,
    interval: int = LOG_BATCH_SECONDS,
) -> DataFrame:
    """Plan the batches a rate-limited consumer needs to drain the backlog from the stored offsets."""
    messages, nodes = read_tables(spark, data_dir, "log_messages", "offset_nodes")
    return pacing.plan_backlog_batches(messages, nodes, cap=max_rate * interval)


def rate_capped_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each group's batch sizes and backlog under its own batch interval and rate limit."""
    return pacing.simulate_rate_limited_batches(
        *read_tables(spark, data_dir, "log_messages", "consumer_groups")
    )


def approx_append_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate producer-to-log latency quantiles, to help choose a watermark delay for late data."""
    messages = read_table(spark, data_dir, "log_messages")
    return sketches.estimate_append_delay_quantiles(messages, percents=(50, 95, 99))


def topic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each topic's message volume, holding out the last five minutes."""
    messages = read_table(spark, data_dir, "log_messages")
    backtest = forecast.backtest_volumes(messages, SECONDS_PER_MINUTE, horizon=5)
    return backtest.withColumnRenamed("interval_start", "minute_start")
