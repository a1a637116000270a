"""Tests for source readers. No test opens a connection; hosts and corrupt bytes are synthetic."""

import gzip
import json

import pytest
from pyspark.sql.functions import lit, to_timestamp

from logtally.sources.lines import open_line_stream
from logtally.sources.log import KafkaLog, decode_kafka_records, parse_topics
from logtally.sources.text_files import read_lines
from tests.support import at, make_df, collect_sorted

START_OFFSETS_SCHEMA = "topic string, partition_no int, start_offset bigint"


def test_text_files_are_read_as_utf8_lines(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "mixed ends").write_bytes(b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"caf\xe9\n"))
    (tmp_path / "empty").touch()
    lines = [line for (line,) in collect_sorted(read_lines(spark, str(tmp_path)))]
    assert lines == ["", "a", "b", "c", "caf\N{REPLACEMENT CHARACTER}", "d"]


def test_socket_source_streams_timestamped_lines(spark):
    lines_df = open_line_stream(spark, "socket://lines.invalid:9999")
    assert lines_df.isStreaming
    assert lines_df.dtypes == [
        ("received_at", "timestamp_ntz"),
        ("line_text", "string"),
    ]
    with pytest.raises(ValueError, match="HOST:PORT"):
        open_line_stream(spark, "socket://lines.invalid")


def test_parse_topics_deduplicates_without_trimming():
    assert parse_topics("a,b,,a, a,") == ["a", "b", " a"]
    with pytest.raises(ValueError):
        parse_topics(",")


def make_stub_kafka_log(spark, partitions, topics=("a", "b"), **kwargs) -> KafkaLog:
    """Return a KafkaLog that reports the given partitions without contacting a broker."""

    class StubKafkaLog(KafkaLog):
        def describe(self):
            return [(*partition, 0) for partition in partitions]

    return StubKafkaLog(spark, "broker.invalid:9092", topics, **kwargs)


def test_kafka_options_set_starting_offsets_and_total_rate_limit(spark):
    start_offsets_df = make_df(
        spark, START_OFFSETS_SCHEMA, [("a", 0, 2**40), ("a", 1, 0), ("gone", 0, 5)]
    )
    log = make_stub_kafka_log(
        spark, [("a", 0), ("a", 1), ("b", 0)], client={"security.protocol": "SSL"}
    )
    options = log.options(5, start_offsets_df)
    offsets = json.loads(options.pop("startingOffsets"))
    assert offsets == {"a": {"0": 2**40, "1": -2}, "b": {"0": -2}}
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": str(3 * 15_000),
    }


def test_kafka_options_require_partition_metadata(spark):
    with pytest.raises(ValueError, match="no partitions of b"):
        make_stub_kafka_log(spark, [("a", 0)]).options(5)
    with pytest.raises(ValueError, match="connector"):
        KafkaLog(spark, "broker.invalid:9092", ["a"]).options(5)


@pytest.mark.parametrize(
    "policy, start", [("smallest", "earliest"), ("largest", "latest")]
)
def test_new_consumer_group_uses_offset_reset_policy(spark, policy, start):
    settings = {"group": "g", "reset_policy": policy, "max_rate": 0, "threads": 3}
    options = make_stub_kafka_log(spark, [("a", 0), ("b", 0)], **settings).options(60)
    assert (options["startingOffsets"], options["minPartitions"]) == (start, "6")
    assert options["groupIdPrefix"] == "g"
    assert "maxOffsetsPerTrigger" not in options


def test_kafka_records_are_decoded_to_messages(strained_spark):
    records_df = make_df(
        strained_spark,
        "topic string, partition int, offset bigint, key binary, value binary, timestampType int",
        [("t", 0, 1, b"k", b"a\xff", 0), ("t", 0, 2, None, None, 1)],
    ).withColumn("timestamp", to_timestamp(lit(f"{at(0).isoformat()}Z")))
    assert collect_sorted(decode_kafka_records(records_df)) == [
        ("t", 0, 1, "k", "a\N{REPLACEMENT CHARACTER}", at(0), at(0)),
        ("t", 0, 2, None, None, None, at(0)),
    ]
