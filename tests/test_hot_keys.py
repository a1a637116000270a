"""Tests for the skew-handling operators: brute-force comparisons and query plan checks."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    spark_partition_id,
)

from logtally.operators import groups, ordered
from logtally.operators.counting import count_words, top_words_per_group
from logtally.operators.offset_ranges import (
    count_in_ranges,
    join_ranges,
    messages_in_ranges,
)
from logtally.operators.repeats import deduplicate_messages
from logtally.operators.spreading import BROADCAST_LIMIT_SETTING, Lookup, repeat_rows
from logtally.plans import log as log_plans
from logtally.sources.tables import read_table
from tests.support import (
    write_data_dir,
    make_df,
    message,
    overridden,
    reference_word_count,
    get_query_plan,
    collect_sorted,
)

RANGES_SCHEMA = (
    "id int, topic string, partition_no int, from_offset bigint, until_offset bigint"
)


def largest_task_share(df) -> float:
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(df.select(spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "limit, strategy", [("1000", "BroadcastHashJoin"), ("9", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_limit(spark, capsys, limit, strategy):
    lookup_df = make_df(
        spark, "key int, label string", [(0, "a"), (0, "b"), (1, None), (9, "c")]
    )
    df = make_df(spark, "key int, id int", [(0, 1), (0, 2), (1, 3), (2, 4), (None, 5)])
    with overridden(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = Lookup(lookup_df, ["key"]).join(df, col("id"), "left")
    plan = get_query_plan(joined_df, capsys)
    assert re.search(r"\w+Join", plan)[0] == strategy
    assert bool(re.search(r"BroadcastExchange\nInput.*label", plan)) == (
        "Broadcast" in strategy
    )
    matched = [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert collect_sorted(joined_df, "id", "label") == [
        *matched,
        (3, None),
        (4, None),
        (5, None),
    ]


def test_salted_lookup_distributes_single_key_across_partitions(strained_spark):
    lookup_df = make_df(strained_spark, "key bigint, label string", [(0, "hot")])
    df = strained_spark.range(5000).withColumn("key", floor(col("id") / 5000))
    assert largest_task_share(Lookup(lookup_df, ["key"]).join(df, col("id"))) < 0.5


def test_only_hot_keys_are_salted(strained_spark):
    lookup_df = strained_spark.range(500).toDF("key")
    df = strained_spark.range(3000).withColumn(
        "key", expr("greatest(id % 750 - 250, 0)")
    )
    joined_df = Lookup(lookup_df, ["key"]).join(df, col("id"))
    with overridden(strained_spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    task_counts = Counter(key for key, _ in set(key_partitions))
    assert (
        len(key_partitions),
        [key for key in task_counts if task_counts[key] > 1],
    ) == (3000, [0])
    assert max(Counter(key_partitions).values()) < 500


def test_repeat_rows_fully_expands_large_count(spark):
    lengths_df = make_df(spark, "length bigint", [(0,), (1,), (300_000,)])
    grouped = repeat_rows(lengths_df, "number", col("length")).groupBy("length")
    summary_df = grouped.agg(count("*"), count_distinct("number"), F.max("number"))
    assert collect_sorted(summary_df) == [
        (1, 1, 1, 0),
        (300_000, 300_000, 300_000, 299_999),
    ]


@pytest.mark.parametrize("slices", [(), (3,), (1, 2), ["slice"]])
def test_sliced_window_aggregates_match_brute_force(spark, slices):
    rng = Random(1)
    rows = [
        (rng.choice("aab"), rng.randint(-60, 60), rng.choice([None, *range(-5, 9)]))
        for _ in range(150)
    ]
    df = make_df(spark, "key string, at bigint, value bigint", rows)
    aggregates = {
        "sum": ordered.total(col("value")),
        "max": ordered.max_aggregate(col("value")),
    }
    sliced_df = ordered.with_even_slices(df, "at", "slice")
    result = ordered.with_preceding_aggregates(
        sliced_df, ["key"], col("at"), slices, **aggregates
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        preceding = [
            v for key, at, v in rows if key == row.key and at < row.at and v is not None
        ]
        assert (row.sum, row.max) == (sum(preceding), max(preceding, default=None))


def test_even_slices_split_widely_separated_clusters(spark):
    df = spark.range(9000).select((col("id") + col("id") % 2 * 2**50).alias("at"))
    slice_sizes_df = (
        ordered.with_even_slices(df, "at", "slice").groupBy("slice").count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 4000


def test_percentiles_are_exact(spark):
    rng = Random(2)
    samples = {
        "one": [7],
        "equal": [3] * 50,
        "wide": [int(rng.gauss(0, 10) ** 5) for _ in range(1001)],
    }
    df = make_df(
        spark, "key string, v bigint", [(k, v) for k in samples for v in samples[k]]
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (1, 50, 100)
            ),
        )
        for key, values in sorted(samples.items())
    ]
    result_df = ordered.exact_percentiles(
        df, ["key"], "v", 6, low=1, middle=50, high=100
    )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("typical_width", [5, 5000])
def test_range_join_matches_brute_force_for_any_width(spark, typical_width):
    rng = Random(3)
    offsets = [
        base + rng.randrange(300) for base in (-150, 2**32, 2**61) for _ in range(100)
    ]
    spans = [(start, start + rng.randint(-2, typical_width)) for start in offsets]
    spans += [(-(2**62), 2**62), (2**32 + 64, 2**61 + 1), (400, 2**32)]
    log_df = make_df(
        spark, "log_messages", [*map(message, offsets), message(0, partition=1)]
    )
    ranges_df = make_df(
        spark,
        RANGES_SCHEMA,
        [(id_, "news", 0, *span) for id_, span in enumerate(spans)],
    )
    expected = {
        (id_, o)
        for id_, span in enumerate(spans)
        for o in offsets
        if span[0] <= o < span[1]
    }
    expected_counts = Counter(id_ for id_, _ in expected)
    assert collect_sorted(
        messages_in_ranges(ranges_df, log_df, "id"), "id", "msg_offset"
    ) == sorted(expected)
    actual_counts = collect_sorted(count_in_ranges(ranges_df, log_df), "id", "messages")
    assert actual_counts == [(id_, expected_counts[id_]) for id_ in range(len(spans))]


def test_join_ranges_keeps_min_id_of_duplicate_ranges(spark):
    ranges_df = make_df(
        spark, RANGES_SCHEMA, [(id_, "news", 0, 0, 200) for id_ in range(5, 500)]
    )
    log_df = make_df(spark, "log_messages", [message(1), message(199), message(200)])
    assert collect_sorted(
        join_ranges(ranges_df, log_df, least="id"), "msg_offset", "id"
    ) == [(1, 5), (199, 5)]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplicate_messages_removes_any_number_of_duplicates(request, session):
    copy_counts = dict.fromkeys(range(-64, 320), 1) | {
        -1: 2,
        0: 2,
        63: 2,
        70: 3,
        130: 4,
        200: 999,
    }
    rows = [message(offset, str(offset)) for offset in Counter(copy_counts).elements()]
    log_df = make_df(request.getfixturevalue(session), "log_messages", rows)
    assert collect_sorted(deduplicate_messages(log_df, *log_df.columns[3:])) == sorted(
        set(rows)
    )


def test_resume_messages_pushes_down_filters_and_shuffles_once(spark, tmp_path, capsys):
    messages = [message(offset, "text", second=offset) for offset in range(60)]
    data_dir = write_data_dir(
        tmp_path, log_messages=messages, offset_nodes=[("/offsets/news/0", "58")]
    )
    unread_df = log_plans.resume_messages(spark, data_dir)
    plan = get_query_plan(unread_df, capsys)
    assert "GreaterThanOrEqual(msg_offset,58)" in plan
    assert "GreaterThanOrEqual(appended_at,2025-03-01T12:00:58)" in plan
    assert plan.count("log_messages.parquet") == plan.count("hashpartitioning") == 1
    assert collect_sorted(unread_df, "msg_offset") == [(58,), (59,)]


def test_giant_group_component_is_distributed_across_partitions(strained_spark):
    group_rows = [
        (f"g{n:04d}", f"popular,own{n}", None, None, None) for n in range(2000)
    ]
    components_df = groups.find_group_components(
        make_df(strained_spark, "consumer_groups", group_rows)
    )
    assert collect_sorted(components_df.drop("group_name").distinct()) == [
        ("g0000", 2000, 2001)
    ]
    assert largest_task_share(components_df) < 0.4


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_many_groups_at_different_offsets_of_one_partition(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(4)
    words = rng.choices("abcdefgh", k=300)
    spans = {f"g{n}": (rng.randrange(-9, 310), rng.randrange(310)) for n in range(200)}
    log_df = make_df(
        spark, "log_messages", [message(*entry) for entry in enumerate(words)] * 2
    )
    ranges = [(name, 0, None, "news", 0, *span, None) for name, span in spans.items()]
    counts_df = groups.count_words_in_ranges(
        make_df(spark, "batch_ranges", ranges), log_df
    )
    expected = Counter(
        (name, word)
        for name, (low, high) in spans.items()
        for word in words[max(low, 0) : high]
    )
    assert collect_sorted(counts_df) == sorted((*key, n) for key, n in expected.items())
    assert largest_task_share(counts_df) < 0.4


def test_count_words_in_ranges_does_not_shuffle_by_word(spark, capsys):
    texts = ["a b", "", " a  a ", None, "   ", "b\tc,1 é", "a"]
    messages = [message(10_000 * n, text) for n, text in enumerate(texts)]
    log_df = make_df(
        spark, "log_messages", [*messages, *messages, message(0, "a z", partition=1)]
    )
    spans = {"all": (0, 7), "middle": (2, 6), "empty word": (1, 2), "no word": (3, 5)}
    ranges = [
        (name, 0, None, "news", partition, 10_000 * low, 10_000 * high, None)
        for name, (low, high) in spans.items()
        for partition in (0, 1)
    ]
    counts_df = groups.count_words_in_ranges(
        make_df(spark, "batch_ranges", ranges), log_df
    )
    assert not re.search(r"hashpartitioning\(.*word", get_query_plan(counts_df, capsys))
    expected = {
        name: reference_word_count(texts[low:high])
        for name, (low, high) in spans.items()
    }
    expected["all"].update("az")
    assert collect_sorted(counts_df) == sorted(
        (g, *pair) for g in spans for pair in expected[g].items()
    )


def test_count_words_prunes_columns_and_uses_partial_aggregation(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        count_words(read_table(spark, small_dir, "socket_lines"), "line_text"), capsys
    )
    assert "ReadSchema: struct<line_text:string>" in plan
    assert "partial_count" in plan
    assert plan.count("hashpartitioning") == 1
    assert "Python" not in plan


def test_top_words_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    counts_df = count_words(
        read_table(spark, small_dir, "log_messages"), "msg_value", by=["topic"]
    )
    assert "row_number(), 3, Partial" in get_query_plan(
        top_words_per_group(counts_df, ["topic"], "n", 3), capsys
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        top_words_per_group(counts_df, (), "n", 3), capsys
    )


def test_log_offset_gaps_does_not_read_message_values(spark, small_dir, capsys):
    assert "msg_value" not in get_query_plan(
        log_plans.log_offset_gaps(spark, small_dir), capsys
    )
