"""Jobs that incrementally update a keyed table from a stream of offset commits or files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logtally.operators.commits import get_latest_commits, merge_latest_commits
from logtally.operators.files import file_word_stats, merge_file_word_stats
from logtally.operators.spreading import Lookup
from logtally.session import cached
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.batch_table import unchanged
from logtally.streaming.job import StreamJob


class GroupOffsets(StreamJob):
    """Maintains `offsets`, the latest commit per consumer group and partition, from a stream."""

    def __init__(
        self, records: DataFrame, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(records.sparkSession, folder, interval)
        self._records = records
        self.offsets = self.table(
            "offsets",
            "group_name string, topic string, partition_no int, next_offset bigint, "
            "commit_id bigint, committed_at timestamp_ntz, highest_offset bigint",
            merge_latest_commits,
        )

    def source(self) -> DataFrame:
        return self._records

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.offsets.write(batch_id, get_latest_commits(batch_df))

    def result(self) -> DataFrame:
        return self.offsets.read()


class IncrementalFileCount(StreamJob):
    """Maintains word `counts` for a growing set of files, tracking processed paths in `counted`.

    `lines` must have the columns `line_text`, `file_path` and `modified_at`. The checkpoint
    prevents old input from being reread; the stored paths deduplicate redelivered files.
    """

    def __init__(
        self, lines: DataFrame, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(lines.sparkSession, folder, interval)
        self._lines = lines
        self.counted = self.state_table(
            "counted", "file_path string", unchanged, "file_path"
        )
        self.counts = self.table(
            "counts",
            "word string, n bigint, file_count bigint, first_day date, last_day date",
            merge_file_word_stats,
        )

    def source(self) -> DataFrame:
        return self._lines

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select("file_path").distinct()) as paths:
            processed_paths = Lookup(
                self.counted.read(before=batch_id, matching=paths), ["file_path"]
            )
            new_lines = processed_paths.join(batch_df, col("line_text"), "left_anti")
            self.counts.write(batch_id, file_word_stats(new_lines))
            self.counted.write(batch_id, processed_paths.join(paths, None, "left_anti"))

    def result(self) -> DataFrame:
        return self.counts.read()
