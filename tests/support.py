"""Helpers for building small test inputs and collecting results as plain Python values."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logtally.sources.log import FileLog
from logtally.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` seconds after `NOON`."""
    return NOON + timedelta(seconds=seconds)


class Message(NamedTuple):
    topic: str
    partition_no: int
    msg_offset: int
    msg_key: str | None
    msg_value: str | None
    created_at: datetime | None
    appended_at: datetime


def message(
    offset: int,
    value: str | None = "",
    second: float = 0,
    topic: str = "news",
    partition: int = 0,
    key: str | None = None,
    created: float | None = None,
) -> Message:
    created_at = None if created is None else at(created)
    return Message(topic, partition, offset, key, value, created_at, at(second))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_parquet_file(
    folder: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Add a Parquet file to a directory, setting its mtime so streams read files in write order."""
    os.makedirs(folder, exist_ok=True)
    file_index = len(os.listdir(folder))
    path = Path(folder, f"part-{file_index:03d}.parquet")
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    os.utime(path, (at(file_index).timestamp(),) * 2)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append rows to the named tables in a data directory and return its path."""
    for name, rows in tables.items():
        add_parquet_file(table_path(str(folder), name), name, rows)
    return str(folder)


class LogFixture:
    """A file-backed log in which each `deliver` call is read as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.log = FileLog(spark, str(folder), max_files=1)

    def deliver(self, *messages: Message) -> None:
        add_parquet_file(self.log.path, "log_messages", messages)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def collect_dict(df: DataFrame, key: str = "word", value: str = "n") -> dict:
    pairs = collect_sorted(df, key, value)
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def read_message_set(data_dir: str) -> set[Message]:
    return {Message(*row) for row in read_table_rows(data_dir, "log_messages")}


def reference_split_words(text: str | None) -> list[str]:
    """Pure-Python reference implementation of `split_words`."""
    if not text:
        return [] if text is None else [""]
    stripped = text.rstrip(" ")
    return stripped.split(" ") if stripped else []


def reference_word_count(texts: Iterable[str | None]) -> Counter:
    return Counter(word for text in texts for word in reference_split_words(text))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches a DuckDB query over `data_dir` and return its row count."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        expected = to_multiset(cursor.fetchall())
        actual = to_multiset(df.collect())
    assert actual - expected == expected - actual
    return actual.total()


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats."""
    return Counter(
        tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
        for row in rows
    )
