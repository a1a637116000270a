"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logtally.sources.tables import table_path
from tests.support import make_df

Row = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document version keep words position fingerprint spans score length count lines _salt a.b"
).split()

# Null and empty texts, null IDs, a duplicate row, and two different texts with the same ID.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one text under this id"),
    (9005, "and quite another 😀 here"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns operators must tolerate."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows in the order of `tests.support.rows_of`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
