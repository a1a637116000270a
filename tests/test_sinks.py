from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from logtally.filesystem import Folder
from logtally.sinks import batch_table
from logtally.sinks.batch_table import (
    BatchTable,
    UpsertTable,
    SnapshotTable,
    make_sum_merge,
)
from logtally.sinks.layouts import BucketedLayout
from logtally.sinks.word_totals import ShardedTotals, WordState
from tests.support import (
    make_df,
    collect_dict,
    overridden,
    get_query_plan,
    collect_sorted,
)

COUNTS_SCHEMA = "word string, n bigint"
OFFSETS_SCHEMA = "topic string, partition_no int, next_offset bigint"


def counts(spark, **words):
    return make_df(spark, COUNTS_SCHEMA, words.items())


def test_rewriting_batch_overwrites_previous_write(spark, folder):
    table = BatchTable(spark, folder, COUNTS_SCHEMA, make_sum_merge("word"))
    assert collect_dict(table.read()) == {}
    table.write(0, counts(spark, a=1))
    table.write(1, counts(spark, a=5, b=5))
    table.write(1, counts(spark, a=2))
    assert collect_dict(table.read()) == {"a": 3}
    assert collect_dict(table.read(before=1)) == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = BatchTable(spark, folder, COUNTS_SCHEMA)
    table.write(0, counts(spark, a=1))
    failing_col = when(col("id") < 99, 1).otherwise(raise_error("lost"))
    for batch_id in (0, 1):
        with pytest.raises(SparkRuntimeException):
            table.write(
                batch_id,
                spark.range(100).select(lit("b").alias("word"), failing_col.alias("n")),
            )
    assert collect_dict(table.read()) == {"a": 1}
    assert (table.has(0), table.has(1), table.next_batch_id()) == (True, False, 1)


def test_compacted_batches_supersede_source_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    table = BatchTable(spark, folder, COUNTS_SCHEMA, make_sum_merge("word"))
    for batch_id in [0, 1, 2, 3, 4, 4, 5, 6]:
        table.write(batch_id, counts(spark, a=10**batch_id))
    current_df = table.read()
    previous_df = table.read(before=6)
    assert (collect_dict(current_df), collect_dict(previous_df)) == (
        {"a": 1111111},
        {"a": 111111},
    )
    active_dirs = {
        Path(file).parts[-3]
        for file in current_df.inputFiles() + previous_df.inputFiles()
    }

    def find_committed_dirs(*paths):
        return {
            marker.parts[-3]
            for path in paths
            for marker in Path(path).rglob("_SUCCESS")
        }

    assert len(active_dirs) == 3
    assert (
        find_committed_dirs(*batch_table.list_superseded_dirs(spark, folder))
        == find_committed_dirs(folder) - active_dirs
    )


def test_small_table_is_fully_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    table = BatchTable(
        spark, folder, COUNTS_SCHEMA, make_sum_merge("word"), rewrite_every=2
    )
    for batch_id in [0, 1, 2, 3, 4, 5, 6, 6]:
        table.write(batch_id, counts(spark, a=10**batch_id))
    assert collect_dict(table.read()) == {"a": 1111111}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_key_lookup_scans_fraction_of_large_state(spark, folder):
    table = BatchTable(spark, folder, COUNTS_SCHEMA, layout=BucketedLayout("word"))
    word = sha2(col("id").cast("string"), 512).alias("word")
    table.write(
        0, spark.range(500_000, numPartitions=1).select(word, col("id").alias("n"))
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=spark.range(12).select(word))
        assert sorted(row.n for row in matched_df.collect()) == list(range(12))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 12 <= scan.metrics().apply("numOutputRows").value() < 125_000


def test_snapshot_table_reads_latest_version(spark, folder):
    table = SnapshotTable(spark, folder, COUNTS_SCHEMA)
    table.write(0, counts(spark, a=1))
    table.write(1, counts(spark))
    assert (collect_dict(table.read()), collect_dict(table.read(before=1))) == (
        {},
        {"a": 1},
    )


def test_upsert_keeps_latest_value_even_if_null(spark, folder):
    table = UpsertTable(spark, folder, COUNTS_SCHEMA, ["word"])
    table.upsert(counts(spark, a=9, b=9, c=9))
    Path(folder, "notes.txt").touch()
    table.upsert(counts(spark, a=1, b=None))
    assert collect_dict(table.read()) == {"a": 1, "b": None, "c": 9}


def test_concurrent_upserts_and_compaction_lose_no_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_table, "FAN_IN", 4)

    def open_table():
        return UpsertTable(spark, folder, COUNTS_SCHEMA, ["word"], rewrite_every=4)

    with ThreadPoolExecutor(max_workers=3) as pool:
        list(
            pool.map(
                lambda n: open_table().upsert(counts(spark, **{str(n): n})), range(18)
            )
        )
    assert collect_dict(open_table().read()) == {str(n): n for n in range(18)}


def test_word_state_handles_int32_overflow_and_is_idempotent(spark, folder):
    state = WordState(spark, folder)
    state.load(make_df(spark, "word_state", [("full", 2**31 - 1), ("wrapped", -1)]))
    for batch_no in (1, 2, 2):
        state.add(batch_no, counts(spark, full=1, new=3))
    assert collect_sorted(state.read()) == [
        ("full", 2**31 - 1, 2, 2**31 + 1),
        ("new", None, 6, 6),
        ("wrapped", 2**32 - 1, 0, 2**32 - 1),
    ]


def test_sharding_is_deterministic_and_lookup_prunes_partitions(spark, folder, capsys):
    totals_df = make_df(
        spark, "word string, total bigint", [(str(n or ""), n) for n in range(1600)]
    )
    sharded = ShardedTotals(spark, f"{folder}/all")
    shard_by_word = collect_dict(sharded.write(totals_df), value="shard")
    subset_df = ShardedTotals(spark, f"{folder}/few").write(
        totals_df.filter("total < 5")
    )
    assert collect_dict(subset_df, value="shard").items() <= shard_by_word.items()
    assert collect_sorted(sharded.lookup("")) == [("", 0, shard_by_word[""])]
    partition_filters = get_query_plan(sharded.lookup("77"), capsys).partition(
        "PartitionFilters:"
    )[2]
    assert f" = {shard_by_word['77']})]" in partition_filters.splitlines()[0]


def test_directory_listing_handles_special_characters(spark, tmp_path):
    root = tmp_path / "a, {b} %20"
    for name in ["x,y", "z}", " ", "_hidden", ".hidden"]:
        (root / name).mkdir(parents=True)
    directory = Folder(spark, str(root))
    assert directory.names() == [" ", "x,y", "z}"]
    assert (directory / "x,y").names() == (directory / "missing").names() == []
