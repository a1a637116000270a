"""Streaming job that archives every log message to a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logtally.filesystem import Folder
from logtally.keys import MESSAGE_KEY
from logtally.settings import LOG_BATCH_SECONDS
from logtally.sinks.period_table import PeriodPartitionedTable
from logtally.sources.log import MessageLog
from logtally.streaming.job import LogJob


class MessageArchive(LogJob):
    """Appends each message exactly once to `messages`, a plain Parquet table any client can read.

    Appends cannot be rolled back, so a retried micro-batch first anti-joins against the table to
    skip the messages that an earlier attempt already wrote.
    """

    columns = ("msg_key", "msg_value")

    def __init__(
        self, log: MessageLog, folder: str, interval: int = LOG_BATCH_SECONDS
    ) -> None:
        super().__init__(log, folder, interval)
        self.messages = PeriodPartitionedTable(
            self.spark,
            self.path("messages"),
            "topic string, partition_no int, msg_offset bigint, msg_key string, msg_value string, "
            "appended_at timestamp_ntz, append_date date",
            period="append_date",
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        df = messages.withColumn("append_date", col("appended_at").cast("date"))
        attempt_marker = Folder(self.spark, self.path(f"begun/{batch_id}"))
        if attempt_marker.exists():
            df = df.join(self.messages.read_periods_of(df), MESSAGE_KEY, "left_anti")
        attempt_marker.create()
        self.messages.append(df, gather=False)

    def result(self) -> DataFrame:
        return self.messages.read()
