"""Streaming sources for partitioned message logs, all using the `log_messages` schema."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logtally.functions.clock import to_utc_ntz
from logtally.functions.text import decode_utf8
from logtally.keys import MESSAGE_KEY, PARTITION_KEY
from logtally.settings import MAX_RATE
from logtally.sources.tables import SCHEMAS, stream_parquet, table_path

# The Kafka connector's names for the offset reset policies, and its earliest-offset sentinel.
_KAFKA_STARTING_OFFSETS = {"smallest": "earliest", "largest": "latest"}
_KAFKA_EARLIEST_OFFSET = -2
_KAFKA_BYTES_DESERIALIZER = (
    "org.apache.kafka.common.serialization.ByteArrayDeserializer"
)


def parse_topics(topic_list: str) -> list[str]:
    """Parse a comma-separated list into distinct, non-empty topics. Whitespace is not trimmed."""
    topics = [topic for topic in dict.fromkeys(topic_list.split(",")) if topic]
    if not topics:
        raise ValueError(f"Expected at least one topic, got {topic_list!r}.")
    return topics


class MessageLog(ABC):
    """Base class for the message source of a streaming job."""

    spark: SparkSession
    topics: Sequence[str] | None
    # Whether messages can be redelivered, in which case jobs must keep deduplication state.
    repeats: ClassVar[bool]
    # Whether messages carry both a producer timestamp and a log append timestamp.
    has_two_clocks: ClassVar[bool]

    @abstractmethod
    def stream(
        self, interval: int, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Return the message stream, configured for a batch interval of `interval` seconds.

        `start_offsets` holds a `start_offset` per partition. It is only a hint: implementations
        may use it to seek forward, but may still deliver earlier messages.
        """

    @abstractmethod
    def first_offsets(self) -> DataFrame:
        """Return the currently known partitions, each with its earliest offset, if any."""

    def partitions(self) -> DataFrame:
        """Return the currently known partitions."""
        return self.first_offsets().select(*PARTITION_KEY)

    def subscribed(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the subscribed topics."""
        return (
            df
            if self.topics is None
            else df.filter(col("topic").isin(list(self.topics)))
        )


@dataclass(frozen=True)
class FileLog(MessageLog):
    """A message log backed by Parquet files. Messages may be out of order or duplicated.

    If `topics` is None, all topics are read. `max_files` limits the files per micro-batch; without
    it, a byte limit that scales with the cluster applies. `listing` adds empty partitions.
    """

    spark: SparkSession
    path: str
    topics: Sequence[str] | None = None
    max_files: int | None = None
    listing: DataFrame | None = None
    repeats: ClassVar[bool] = True
    has_two_clocks: ClassVar[bool] = True
    table: ClassVar[str] = "log_messages"

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a log that reads all topics from the log table in `data_dir`."""
        return cls(spark, table_path(data_dir, cls.table))

    def stream(
        self, interval: int, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        df = stream_parquet(self.spark, self.path, SCHEMAS[self.table], self.max_files)
        return self.subscribed(df)

    def first_offsets(self) -> DataFrame:
        df = (
            self.spark.read.schema(SCHEMAS[self.table])
            .parquet(self.path)
            .select(*MESSAGE_KEY)
        )
        if self.listing is not None:
            df = df.unionByName(self.listing, allowMissingColumns=True)
        first_offset = F.min("msg_offset").alias("first_offset")
        return self.subscribed(df).groupBy(*PARTITION_KEY).agg(first_offset)


class BinaryFileLog(FileLog):
    """A `FileLog` whose records have binary keys and values, which are decoded as UTF-8."""

    table = "wire_records"
    has_two_clocks = False

    def stream(
        self, interval: int, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        records = super().stream(interval, start_offsets)
        return records.select(
            *MESSAGE_KEY,
            decode_utf8(col("key_bytes")).alias("msg_key"),
            decode_utf8(col("value_bytes")).alias("msg_value"),
            lit(None).cast("timestamp_ntz").alias("created_at"),
            "appended_at",
        )


@dataclass(frozen=True)
class KafkaLog(MessageLog):
    """A message log backed by Kafka topics. Requires Spark's Kafka connector on the classpath.

    Partition metadata is fetched on every start, so startup fails if the brokers are unreachable.
    `max_rate` is in messages per partition per second; 0 disables the limit. `threads` is the
    minimum number of read tasks per topic. `client` holds additional Kafka client properties, such
    as security settings.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str]
    group: str | None = None
    reset_policy: str = "smallest"
    max_rate: int = MAX_RATE
    threads: int | None = None
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    repeats: ClassVar[bool] = False
    has_two_clocks: ClassVar[bool] = False

    def stream(
        self, interval: int, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        return decode_kafka_records(self.connect(self.options(interval, start_offsets)))

    def connect(self, options: dict[str, str]) -> DataFrame:
        """Open the raw Kafka stream with the given connector options."""
        return self.spark.readStream.format("kafka").options(**options).load()

    def describe(self) -> list[tuple[str, int, int]]:
        """Fetch (topic, partition, earliest offset) tuples using the connector's Kafka client."""
        kafka = self.spark._jvm.org.apache.kafka
        config = {
            "key.deserializer": _KAFKA_BYTES_DESERIALIZER,
            "value.deserializer": _KAFKA_BYTES_DESERIALIZER,
        }
        try:
            consumer = kafka.clients.consumer.KafkaConsumer(config | self._client())
        except TypeError:
            raise ValueError(
                "Spark's Kafka connector is not on the class path."
            ) from None
        with closing(consumer):
            partitions = [
                kafka.common.TopicPartition(topic, info.partition())
                for topic in self.topics
                for info in consumer.partitionsFor(topic)
            ]
            beginning_offsets = consumer.beginningOffsets(partitions)
            return [
                (tp.topic(), tp.partition(), beginning_offsets[tp]) for tp in partitions
            ]

    def first_offsets(self) -> DataFrame:
        schema = f"{SCHEMAS['topic_partitions']}, first_offset bigint"
        partition_offsets = self.describe()
        if missing_topics := set(self.topics) - {
            topic for topic, _, _ in partition_offsets
        }:
            raise ValueError(
                f"Kafka has no partitions of {', '.join(sorted(missing_topics))}."
            )
        return self.spark.createDataFrame(partition_offsets, schema)

    def options(
        self, interval: int, start_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Build the connector options. Precedence: checkpoint, `start_offsets`, reset policy."""
        partitions = self.partitions()
        options = {f"kafka.{name}": value for name, value in self._client().items()}
        options["subscribe"] = ",".join(self.topics)
        options["startingOffsets"] = (
            _KAFKA_STARTING_OFFSETS[self.reset_policy]
            if start_offsets is None
            else _format_starting_offsets(partitions, start_offsets)
        )
        if self.group:
            options["groupIdPrefix"] = self.group
        if self.threads:
            options["minPartitions"] = str(self.threads * len(self.topics))
        if self.max_rate:
            # The connector limits the whole micro-batch and splits that across partitions by lag.
            options["maxOffsetsPerTrigger"] = str(
                self.max_rate * interval * partitions.count()
            )
        return options

    def _client(self) -> dict[str, str]:
        return {"bootstrap.servers": self.servers, **self.client}


def _format_starting_offsets(partitions: DataFrame, start_offsets: DataFrame) -> str:
    """Build the connector's `startingOffsets` JSON. A missing or zero offset maps to earliest."""
    offsets: dict[str, dict[int, int]] = {}
    for row in partitions.join(start_offsets, PARTITION_KEY, "left").toLocalIterator():
        offsets.setdefault(row.topic, {})[row.partition_no] = (
            row.start_offset or _KAFKA_EARLIEST_OFFSET
        )
    return json.dumps(offsets, sort_keys=True)


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the `log_messages` schema.

    A Kafka record has a single timestamp, which is the producer's if its type is 0 (CreateTime).
    """
    timestamp = to_utc_ntz(col("timestamp"))
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("msg_value"),
        when(col("timestampType") == 0, timestamp).alias("created_at"),
        timestamp.alias("appended_at"),
    )
