"""Parquet tables with idempotent per-batch writes, so that any batch can be retried.

Plain Parquet has no transactions: an overwrite that fails partway loses both the old and new rows.
Writes therefore never modify existing files. Each goes to a new `FIRST-LAST/ATTEMPT` directory,
named after the span of batch IDs it covers, and is committed once Spark writes `_SUCCESS`. Readers
use the latest completed attempt, so failed writes are invisible and retries supersede earlier ones.

Batch directories are nested inside those of the wider spans that contain them, which keeps
directory listings small however long the job runs.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from logtally.filesystem import Folder
from logtally.sinks.layouts import Layout
from logtally.sources.tables import empty_table

MergeFunction = Callable[[DataFrame], DataFrame]

# Tiered compaction: every 16 batches are merged into one directory, and likewise for two more
# levels. Readers open few directories, and no batch has to rewrite a long history.
FAN_IN = 16
WIDEST_SPAN = FAN_IN**3


class BatchTable:
    """A table that accumulates the rows of all batches written so far.

    `merge` reduces rows from multiple batches to one per key. Its result must not depend on batch
    boundaries, and each batch's rows must already be merged. A table that is read by every batch
    should be fully compacted every `rewrite_every` batches, which bounds its directory count:
    use `FAN_IN` for a small table and `WIDEST_SPAN` for a large one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        rewrite_every: int | None = None,
        layout: Layout | None = None,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._rewrite_every = rewrite_every or math.inf
        self._layout = layout or Layout()

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write `rows` in the table schema, replacing earlier attempts; return the saved rows."""
        if self._merge:
            self._compact(batch_id)
        return self._save(batch_id, batch_id, rows)

    def append(self, build_batch: Callable[[int], DataFrame]) -> DataFrame:
        """Claim the next available batch ID and write `build_batch(batch_id)`.

        Retries with a new ID if compaction of that batch started before the write completed.
        """

        def get_claim_marker(batch_id: int) -> Folder:
            return _get_span_dir(self._root, batch_id, batch_id) / "_CLAIMED"

        while True:
            batch_id = next(
                candidate
                for candidate in count(self.next_batch_id())
                if get_claim_marker(candidate).claim()
            )
            saved_df = self.write(batch_id, build_batch(batch_id))
            if not get_claim_marker(batch_id - batch_id % FAN_IN + FAN_IN).exists():
                return saved_df

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below `before` and keys in `matching`.

        The result is a snapshot and does not reflect later writes.
        """
        return self._merged(list(_iter_covering_parts(self._root, before)), matching)

    def read_since(self, batch_id: int) -> DataFrame:
        """Read batches from `batch_id` onward, plus any earlier batches compacted with them."""
        return self._merged(
            list(
                takewhile(
                    lambda part: part.last >= batch_id, _iter_covering_parts(self._root)
                )
            )
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has a completed write."""
        span_dir = _get_span_dir(self._root, batch_id, batch_id)
        return _find_completed_attempt(span_dir, span_dir.names()) is not None

    def next_batch_id(self) -> int:
        """Return the ID following the last written batch, or 0 for a new table."""
        return next((part.last + 1 for part in _iter_covering_parts(self._root)), 0)

    def _save(self, first: int, last: int, rows: DataFrame) -> DataFrame:
        span_dir = _get_span_dir(self._root, first, last)
        attempt = max(map(int, filter(str.isdecimal, span_dir.names())), default=0) + 1
        path = (span_dir / f"{attempt:04d}").path
        writer = self._layout.writer(
            rows.to(StructType.fromDDL(self._schema)), first < last
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return self._merged([_Part(first, last, path)])

    def _compact(self, batch_id: int) -> None:
        """Compact batches before `batch_id`; a job that has reached it will not replay them."""
        span_width = 1
        while (
            batch_id
            and batch_id % (span_width * FAN_IN) == 0
            and span_width < WIDEST_SPAN
        ):
            span_width *= FAN_IN
        if span_width > 1:
            first = 0 if span_width >= self._rewrite_every else batch_id - span_width
            parts = list(
                takewhile(
                    lambda part: part.first >= first,
                    _iter_covering_parts(self._root, batch_id),
                )
            )
            if len(parts) > 1:
                self._save(first, batch_id - 1, self._merged(parts))

    def _merged(
        self, parts: Sequence["_Part"], matching: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._schema)
        rows = self._layout.read(
            self._spark, self._schema, [part.path for part in parts], matching
        )
        return self._merge(rows) if self._merge and len(parts) > 1 else rows


class SnapshotTable(BatchTable):
    """A table where each batch writes a full snapshot and only the latest one is read."""

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        return self._save(0, batch_id, rows)

    def has(self, batch_id: int) -> bool:
        return batch_id < self.next_batch_id()


class UpsertTable:
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rewrite_every: int | None = None,
        layout: Layout | None = None,
    ) -> None:
        self._keys = list(keys)
        versioned_schema = f"{schema}, version bigint"
        self._versions = BatchTable(
            spark, path, versioned_schema, self._newest, rewrite_every, layout
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert `rows` (one per key) and return the saved rows. Safe for concurrent writers."""
        saved_df = self._versions.append(
            lambda batch_id: rows.withColumn("version", lit(batch_id))
        )
        return saved_df.drop("version")

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Upsert `rows` as batch `batch_id`, replacing any earlier attempt at that batch."""
        saved_df = self._versions.write(
            batch_id, rows.withColumn("version", lit(batch_id))
        )
        return saved_df.drop("version")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key. See `BatchTable.read` for the arguments."""
        return self._versions.read(before, matching).drop("version")

    def next_batch_id(self) -> int:
        """Return the ID following the last written batch, or 0 for a new table."""
        return self._versions.next_batch_id()

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self._keys]
        latest_values = [max_by(name, "version").alias(name) for name in value_columns]
        return rows.groupBy(*self._keys).agg(*latest_values)


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    return merge


def unchanged(rows: DataFrame) -> DataFrame:
    """Return `rows` as is. Use as the merge function when batches never share a key."""
    return rows


def get_saved_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the table's latest write, or an empty list for a new table."""
    latest_part = next(_iter_covering_parts(Folder(spark, path)), None)
    return spark.read.parquet(latest_part.path).columns if latest_part else []


def list_superseded_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the table directories that are not needed for reads or for replaying the last batch."""
    root = Folder(spark, path)
    current_parts = list(_iter_covering_parts(root))
    if not current_parts:
        return []
    latest_batch_id = current_parts[0].last
    retained_paths = [
        part.path
        for part in [
            *current_parts,
            *_iter_covering_parts(root, before=latest_batch_id),
        ]
    ]

    def iter_superseded(folder: Folder) -> Iterator[str]:
        for _, last, span_dir in _list_spans(folder, folder.names()):
            if last < latest_batch_id and not any(
                path.startswith(f"{span_dir.path}/") for path in retained_paths
            ):
                yield span_dir.path
            else:
                yield from iter_superseded(span_dir)

    return sorted(iter_superseded(root))


class _Part(NamedTuple):
    first: int
    last: int
    path: str


def _iter_covering_parts(root: Folder, before: int | None = None) -> Iterator[_Part]:
    """Yield the widest completed parts that cover each batch exactly once, newest first."""
    upper_bound = math.inf if before is None else before
    stack = _list_spans(root, root.names())
    while stack:
        first, last, span_dir = stack.pop()
        if first >= upper_bound:
            continue
        child_names = span_dir.names()
        if last < upper_bound and (
            path := _find_completed_attempt(span_dir, child_names)
        ):
            yield _Part(first, last, path)
            upper_bound = first
        else:
            stack += _list_spans(span_dir, child_names)


def _list_spans(
    folder: Folder, child_names: Sequence[str]
) -> list[tuple[int, int, Folder]]:
    """List spans as (first batch, last batch, directory), sorted by last batch, then width."""
    matches = (re.fullmatch(r"(\d{10})-(\d{10})", name) for name in child_names)
    spans = [
        (int(match[1]), int(match[2]), folder / match[0]) for match in matches if match
    ]
    return sorted(spans, key=lambda span: (span[1], -span[0]))


def _get_span_dir(root: Folder, first: int, last: int) -> Folder:
    """Return a span's directory. Spans from batch 0 contain no others, so a new table is flat."""
    spans, width = [(first, last)], FAN_IN
    while width <= last:
        start = last - last % width
        if not first or width > last - first + 1:
            spans.append((start, start + width - 1))
        width *= FAN_IN
    return root / "/".join(f"{start:010d}-{end:010d}" for start, end in reversed(spans))


def _find_completed_attempt(folder: Folder, child_names: Sequence[str]) -> str | None:
    for name in reversed(child_names):
        if name.isdecimal() and (folder / name / "_SUCCESS").exists():
            return (folder / name).path
    return None
