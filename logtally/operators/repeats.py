"""Message deduplication for stored logs that may contain duplicate rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logtally.functions.clock import interval_no, interval_start
from logtally.keys import MESSAGE_KEY

Filter = Callable[[DataFrame], DataFrame]


def deduplicate_messages(
    log: DataFrame, *columns: str | Column, wanted: Filter | None = None
) -> DataFrame:
    """Return the message key and `columns` of each distinct message passing the `wanted` filter.

    Payloads are scanned once and shuffled once. The key includes the offset, so a hot partition or
    producer causes no skew, and duplicates within a task are removed map-side.
    """
    filtered = wanted(_prune_by_lower_bounds(log, wanted)) if wanted else log
    return filtered.select(*MESSAGE_KEY, *columns).distinct()


def _prune_by_lower_bounds(log: DataFrame, wanted: Filter) -> DataFrame:
    """Drop rows before the minimum offset or timestamp of the messages that pass `wanted`.

    A first pass finds both bounds without reading payloads. They are pushed down to the scan, which
    skips earlier files and pages whether the log is laid out by partition or by time.
    """
    offset = col("msg_offset")
    appended_at = col("appended_at")
    min_offset, min_second = (
        wanted(log).agg(F.min(offset), interval_no(F.min(appended_at), 1)).first()
    )
    if min_offset is None:
        return log.limit(0)
    return log.filter(
        (offset >= min_offset) & (appended_at >= interval_start(lit(min_second), 1))
    )
