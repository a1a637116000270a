"""Tests for how many times consumers scan a batch and their own tables."""

import pytest
from pyspark.sql.functions import udf

from logtally.operators.groups import count_words_in_ranges
from tests.support import make_df, message, collect_sorted

RANGE_COLUMNS = ["partition_no", "batch_no", "from_offset", "until_offset", "messages"]
LARGE_OFFSET = 2**40
# Synthetic edge cases: a duplicate, a null value, an empty value, and an offset gap too wide to
# split into buckets.
LOG_MESSAGES = [
    *[message(63, "a b"), message(63, "a b"), message(64, None), message(65, "")],
    message(LARGE_OFFSET, "a", second=10),
]


class RowCounter:
    """Counts the rows Spark reads from instrumented DataFrames, using an accumulator."""

    def __init__(self, spark):
        self._taken = spark.sparkContext.accumulator(0)

    @property
    def rows(self):
        return self._taken.value

    def watch(self, df):
        accumulator = self._taken
        count_row_udf = udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.filter(count_row_udf())

    def watch_batches(self, job):
        original_on_batch = job.on_batch
        job.on_batch = lambda batch_df, batch_id: original_on_batch(
            self.watch(batch_df), batch_id
        )
        return job


def test_count_words_in_ranges_scans_ranges_once(spark):
    spans = {
        "all": (0, LARGE_OFFSET + 1),
        "twin": (0, LARGE_OFFSET + 1),
        "early": (63, 65),
        "open": (63, None),
    }
    ranges = [(name, 0, None, "news", 0, *span, None) for name, span in spans.items()]
    ranges.append(("no topic", 0, None, None, 0, 0, 99, None))
    ranges_counter = RowCounter(spark)
    log_counter = RowCounter(spark)
    counts_df = count_words_in_ranges(
        ranges_counter.watch(make_df(spark, "batch_ranges", ranges)),
        log_counter.watch(make_df(spark, "log_messages", LOG_MESSAGES)),
    )
    assert collect_sorted(counts_df) == [
        *[("all", "", 1), ("all", "a", 2), ("all", "b", 1)],
        *[("early", "a", 1), ("early", "b", 1)],
        *[("twin", "", 1), ("twin", "a", 2), ("twin", "b", 1)],
    ]
    assert (ranges_counter.rows, log_counter.rows) == (
        len(ranges),
        2 * len(LOG_MESSAGES),
    )
