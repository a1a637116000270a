"""Formatting and parsing of offset store paths, commit records and topic lists.

Parsing is strict: whitespace is not trimmed and only ASCII digits are accepted. Malformed values
are reported rather than coerced, because a wrong offset silently skips or reprocesses messages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    when,
)

ROOT_PATH = "/offsets"
# Data for a new node: the first offset for a partition node, and a placeholder for its ancestors.
INITIAL_DATA = "0"

_TOPIC_PATTERN = "[^,/]+"
_PARTITION_PATTERN = "[0-9]{1,9}"
_OFFSET_PATTERN = "[0-9]{1,18}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def topic_path(topic: Column) -> Column:
    """Return the path of the parent node of a topic's partitions."""
    return concat(lit(f"{ROOT_PATH}/"), topic)


def partition_path(topic: Column, partition_no: Column) -> Column:
    """Return the path of the node that stores a partition's next offset."""
    return concat(topic_path(topic), lit("/"), partition_no.cast("string"))


def parent_path(path: Column) -> Column:
    """Return the path up to its last slash, or null for a top-level node."""
    return nullif(regexp_extract(path, r"(?s)\A(.*)/", 1), lit(""))


def parse_offset(text: Column) -> Column:
    """Parse node data as an offset, returning null if it is invalid."""
    return when(_full_match(text, _OFFSET_PATTERN), text.try_cast("bigint"))


def parse_partition_name(name: Column) -> Column:
    """Parse a node name as a partition number, returning null for names such as `lock` or `00`."""
    return when(_full_match(name, "0|[1-9][0-9]{0,8}"), name.try_cast("int"))


def format_commit_record(
    topic: Column, partition_no: Column, next_offset: Column
) -> Column:
    """Format a consumer's offset commit as `topic,partition,offset`."""
    return concat_ws(
        ",", topic, partition_no.cast("string"), next_offset.cast("string")
    )


def is_commit_record(text: Column) -> Column:
    """Return whether `text` is exactly one record in the `format_commit_record` format."""
    return _full_match(text, f"{_TOPIC_PATTERN},{_PARTITION_PATTERN},{_OFFSET_PATTERN}")


def parse_commit_record(text: Column) -> dict[str, Column]:
    """Parse a record that passes `is_commit_record` into typed columns, keyed by column name."""
    fields = split(text, ",")
    return {
        "topic": get(fields, 0),
        "partition_no": get(fields, 1).try_cast("int"),
        "next_offset": get(fields, 2).try_cast("bigint"),
    }


def record_problem(text: Column) -> Column:
    """Return the first validation error (`fields`, `topic`, `partition` or `offset`), or null."""
    return (
        when(is_commit_record(text), lit(None))
        .when(
            _full_match(text, f"{_TOPIC_PATTERN},{_PARTITION_PATTERN},[^,]*"), "offset"
        )
        .when(_full_match(text, f"{_TOPIC_PATTERN},[^,]*,[^,]*"), "partition")
        .when(_full_match(text, "[^,]*,[^,]*,[^,]*"), "topic")
        .otherwise("fields")
    )


def split_topics(topic_list: Column) -> Column:
    """Split a comma-separated topic list, dropping empty names but keeping duplicates."""
    return array_remove(split(topic_list, ","), "")


def resets_to_earliest(reset_policy: Column) -> Column:
    """Return whether a consumer group with no valid offset starts from the earliest message."""
    return _full_match(reset_policy, "(?i)smallest")
