"""Tests for streaming jobs without an offset store: late and duplicate data, side tables, restarts."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtally.operators.files import explode_file_lines
from logtally.plans import streams
from logtally.sources.log import FileLog
from logtally.sources.tables import stream_table
from logtally.streaming.archive import MessageArchive
from logtally.streaming.lines import LineWordCount
from logtally.streaming.per_batch import (
    BatchLedger,
    BatchWordCount,
    EventTimeWordCount,
    SubscribedWordCount,
)
from logtally.streaming.revisions import (
    ExpiringWordCount,
    LatestValueWordCount,
    DeduplicatedWordCount,
)
from logtally.streaming.running import HeavyHittersWordCount, RunningTotals
from logtally.streaming.tables import IncrementalFileCount
from tests.support import (
    at,
    write_data_dir,
    make_df,
    collect_dict,
    message,
    read_message_set,
    overridden,
    reference_word_count,
    get_query_plan,
    collect_sorted,
    read_table_rows,
)


def crash_after_batch(job, crash_batch_id: int) -> None:
    """Run the job and fail it after the given batch is processed but before Spark commits it."""
    original_on_batch = job.on_batch

    def process_then_crash(batch_df, batch_id):
        original_on_batch(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise OSError("crashed")

    job.on_batch = process_then_crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.run()


@pytest.mark.parametrize(
    "job_type, columns, expected",
    [
        (BatchWordCount, ["word", "n"], [("a", 2), ("b", 1)]),
        (BatchLedger, ["from_offset", "until_offset", "messages"], [(0, 3, 3)]),
        (EventTimeWordCount, ["word", "n"], [("a", 2), ("b", 1)]),
        (ExpiringWordCount, ["word", "total"], [("a", 2), ("b", 1)]),
        (
            HeavyHittersWordCount,
            ["word", "estimate", "occurrences"],
            [("a", 2, 3), ("b", 1, 3)],
        ),
        (LatestValueWordCount, ["word", "n"], [("b", 1)]),
        (MessageArchive, ["msg_offset", "msg_value"], [(0, "a"), (1, "a"), (2, "b")]),
        (
            DeduplicatedWordCount,
            ["word", "total", "resent"],
            [("a", 1, 1), ("b", 1, 0)],
        ),
    ],
)
def test_batch_replay_is_idempotent(inbox, folder, job_type, columns, expected):
    first, resend, last = (
        message(n, value, key="k", created=0) for n, value in enumerate("aab")
    )
    inbox.deliver(first)
    inbox.deliver(first, resend, last)
    crash_after_batch(job_type(inbox.log, folder), 1)
    assert (
        collect_sorted(job_type(inbox.log, folder).run().result(), *columns) == expected
    )


def test_deduplicates_within_and_across_large_batches(spark, inbox, folder):
    files_per_batch = spark.sparkContext.defaultParallelism + 1
    for start_offset in range(2 * files_per_batch):
        inbox.deliver(
            *(message(n, "a", second=400 * n) for n in (start_offset, start_offset + 1))
        )
    job = BatchWordCount(
        FileLog(spark, inbox.log.path, max_files=files_per_batch), folder
    )
    with overridden(
        spark, {"spark.sql.files.minPartitionNum": str(2 * files_per_batch)}
    ):
        counts_df = job.run().result()
    assert collect_sorted(counts_df) == [
        (at(400 * n), "a", 1) for n in range(2 * files_per_batch + 1)
    ]


def test_deduplicates_backfill_spanning_many_periods(inbox, folder):
    backfill = [message(n, "a", second=600 * n) for n in range(300)]
    inbox.deliver(*backfill[:3])
    inbox.deliver(*backfill)
    assert set(
        collect_sorted(BatchWordCount(inbox.log, folder).run().result(), "n")
    ) == {(1,)}


def test_archive_is_plain_parquet_partitioned_by_date(spark, inbox, folder):
    inbox.deliver(message(0, "a\nb"), message(1, None, second=12 * 3600, key=""))
    path = MessageArchive(inbox.log, folder).run().path("messages")
    partitions = sorted(
        directory.name for directory in Path(path).glob("append_date=*")
    )
    assert partitions == ["append_date=2025-03-01", "append_date=2025-03-02"]
    assert collect_sorted(spark.read.parquet(path), "msg_key", "msg_value") == [
        (None, "a\nb"),
        ("", None),
    ]


def test_clock_skew_does_not_mark_other_messages_late(inbox, folder):
    inbox.deliver(
        message(0, "x", created=10**6), message(1, "x", created=-121), message(2, "x")
    )
    inbox.deliver(message(3, "a", created=-120), message(4, "b", created=120))
    job = EventTimeWordCount(inbox.log, folder).run()
    assert collect_sorted(job.result()) == [(at(-120), "a", 1), (at(120), "b", 1)]
    reasons = collect_dict(job.set_aside.read(), "msg_offset", "reason")
    assert reasons == {0: "ahead", 1: "late", 2: "without time"}


def test_idle_words_expire_and_late_message_merges_sessions(inbox, folder):
    inbox.deliver(
        message(0, "gone back"), message(1, "kept", 200), message(3, "back", 500)
    )
    job = ExpiringWordCount(inbox.log, folder).run()
    assert collect_sorted(job.state.read(), "word", "first_seen") == [
        ("back", at(500)),
        ("kept", at(200)),
    ]
    assert collect_dict(job.expired.read(), value="total") == {"back": 1, "gone": 1}
    inbox.deliver(message(2, "back", 300))
    assert collect_sorted(job.run().result().filter("word = 'back'")) == [
        ("back", at(0), at(500), 3)
    ]


def test_older_message_does_not_override_tombstone(inbox, folder):
    inbox.deliver(
        message(1, "a b", key="k"), message(2, "a", key=""), message(3, "no key")
    )
    inbox.deliver(message(9, None, key="k"))
    inbox.deliver(message(5, "c", key="k"))
    assert collect_dict(LatestValueWordCount(inbox.log, folder).run().result()) == {
        "a": 1
    }


def test_line_word_count_prints_top_ten_words_per_batch(
    spark, tmp_path, folder, capsys
):
    line = " ".join(f"word{n:02d}" for n in [*range(15), 14])
    data_dir = write_data_dir(
        tmp_path, socket_lines=[(0, at(0), line), (1, at(1), "next")]
    )
    LineWordCount(stream_table(spark, data_dir, "socket_lines"), folder).run()
    _, first, second = capsys.readouterr().out.splitlines()
    assert [n for n in range(15) if f"word{n:02d}" in first] == [*range(9), 14]
    assert second == f"{at(1)} (next,1)"
    assert not spark.streams.active


def test_many_groups_on_one_topic_do_not_increase_shuffle(spark, inbox, folder, capsys):
    subscriptions = [(f"g{n:03d}", "news") for n in range(200)] + [("g000", "sport")]
    inbox.deliver(
        message(0, "a b"),
        message(0, "a", topic="sport"),
        message(0, "x", topic="other"),
    )
    subscriptions_df = make_df(spark, "group_name string, topic string", subscriptions)
    job = SubscribedWordCount(inbox.log, subscriptions_df, folder)
    original_write, plans = job.counts.write, []

    def explain_and_write(batch_id, df):
        plans.append(get_query_plan(df, capsys))
        return original_write(batch_id, df)

    job.counts.write = explain_and_write
    counts = collect_sorted(job.run().result(), "group_name", "word", "n")
    assert counts[:3] == [("g000", "a", 2), ("g000", "b", 1), ("g001", "a", 1)]
    assert len(counts) == 400
    assert not re.search(r"hashpartitioning\(.*(group_name|topic_set)", plans[0])
    _, *output_lines = capsys.readouterr().out.splitlines()
    assert (len(output_lines), output_lines[-1]) == (200, f"{at(0)} g199 (a,1) (b,1)")


def test_subscribed_word_count_does_not_shuffle_by_word_or_value(
    spark, inbox, folder, capsys
):
    news_messages = [message(10_000 * n, "a  b", partition=n % 2) for n in range(6)]
    other_messages = (
        message(0, "a", topic="sport"),
        message(1, "", 60),
        message(2, None, 120),
    )
    inbox.deliver(*news_messages, *news_messages, *other_messages)
    inbox.deliver(news_messages[0], message(3, "b"), message(3, "b"))
    subscriptions_df = make_df(
        spark, "group_name string, topic string", [("g", "news"), ("g", "sport")]
    )
    job = SubscribedWordCount(inbox.log, subscriptions_df, folder)
    original_write, plans = job.counts.write, []

    def explain_and_write(batch_id, df):
        plans.append(get_query_plan(df, capsys))
        return original_write(batch_id, df)

    job.counts.write = explain_and_write
    counts = collect_sorted(job.run().result(), "batch_start", "word", "n")
    assert counts == [(at(0), "", 6), (at(0), "a", 7), (at(0), "b", 7), (at(60), "", 1)]
    assert not re.search(r"hashpartitioning\(.*(word|msg_value)", "".join(plans))
    assert capsys.readouterr().out.splitlines() == ["Delivery 1", f"{at(0)} g (b,1)"]


@pytest.mark.parametrize("complete, emitted", [(False, False), (True, True)])
def test_unchanged_totals_are_emitted_only_in_complete_mode(
    spark, tmp_path, folder, capsys, complete, emitted
):
    for state_rows in ([("moving", 7), ("resting", 1)], [("moving", 3)]):
        counts_df = stream_table(
            spark, write_data_dir(tmp_path, word_state=state_rows), "word_state"
        )
        settings = {"complete": complete, "partitions": 2, "keep": F.max}
        job = RunningTotals(counts_df.toDF("word", "n"), folder, **settings).run()
        output = capsys.readouterr().out
    assert ("resting" in output) == emitted
    assert collect_dict(job.result(), value="total") == {"moving": 7, "resting": 1}


def test_redelivered_file_is_counted_once(spark, tmp_path, folder):
    original = ("one", at(0), "a a\nb")
    copy = ("two", at(86_400), "a a\nb")
    for files in ([original], [original, copy], []):
        files_df = stream_table(
            spark, write_data_dir(tmp_path, text_files=files), "text_files"
        )
        job = IncrementalFileCount(
            explode_file_lines(files_df, "modified_at"), folder
        ).run()
    dates = (at(0).date(), at(86_400).date())
    assert collect_sorted(job.result()) == [("a", 4, 2, *dates), ("b", 2, 2, *dates)]


def test_restart_does_not_double_count_backfill(spark, tmp_path, folder):
    write_data_dir(tmp_path, text_files=[("file", at(0), "a")])
    for n in range(2):
        messages = [message(offset, "a") for offset in range(n + 2)]
        data_dir = write_data_dir(
            tmp_path, socket_lines=[(n, at(0), "a")], log_messages=messages
        )
        totals_df = streams.backfill_then_stream_word_count(spark, data_dir, folder)
    assert collect_sorted(totals_df) == [("a", 1, 2, 3, 6)]


def test_late_commit_does_not_overwrite_newer_commit_after_restart(
    spark, tmp_path, folder
):
    for commit in [(2, "g", at(0), "t,0,5"), (1, "g", at(9), "t,0,8")]:
        data_dir = write_data_dir(tmp_path, offset_commits=[commit])
        offsets_df = streams.latest_group_offsets(spark, data_dir, folder)
    assert collect_sorted(offsets_df) == [("g", "t", 0, 5, 2, at(0), 8)]


def test_wall_clock_word_count_covers_all_input_and_reports_empty_batches(
    strained_spark, awkward_dir
):
    report_df = streams.wall_clock_word_count(strained_spark, awkward_dir)
    texts = [row[-1] for row in read_table_rows(awkward_dir, "socket_lines")]
    texts += [msg.msg_value for msg in read_message_set(awkward_dir)]
    totals_df = report_df.dropna().groupBy("word").agg(F.sum("n").alias("n"))
    assert collect_dict(totals_df) == reference_word_count(texts)
    batch_ids, batch_times, batch_sizes = zip(
        *collect_sorted(report_df.drop("word", "n").distinct()), strict=True
    )
    assert batch_ids == tuple(range(len(batch_ids)))
    assert list(batch_times) == sorted(set(batch_times))
    assert [size > 0 for size in batch_sizes[:4]] == [True, True, False, False]
