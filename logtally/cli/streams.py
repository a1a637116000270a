"""Subcommands that run streaming jobs. Each job resumes from its checkpoint on restart."""

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

from logtally import settings
from logtally.cli.arguments import (
    add_choice_argument,
    add_command,
    not_negative,
    positive,
)
from logtally.operators.counting import explode_unit_counts
from logtally.session import CHECKPOINT_DIR_KEY, get_shared_dir
from logtally.sinks.folders import require_path_absent, write_table
from logtally.sinks.offset_store import open_store
from logtally.sources.lines import open_line_stream
from logtally.sources.log import (
    FileLog,
    KafkaLog,
    MessageLog,
    BinaryFileLog,
    parse_topics,
)
from logtally.sources.tables import SCHEMAS, stream_parquet
from logtally.sources.text_files import stream_file_lines
from logtally.streaming.archive import MessageArchive
from logtally.streaming.consumer import Commit, DirectWordCount
from logtally.streaming.groups import RateLimitedWordCount
from logtally.streaming.history import RunningChanges, RunningSnapshots
from logtally.streaming.job import StopCondition, StreamJob, after
from logtally.streaming.lines import LineWordCount, WallClockWordCount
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
from logtally.streaming.running import (
    HeavyHittersWordCount,
    RunningTotals,
    RunningWordCount,
)
from logtally.streaming.tables import GroupOffsets, IncrementalFileCount

_LOG_JOBS = {
    "archive": MessageArchive,
    "batch-counts": BatchWordCount,
    "batch-ranges": BatchLedger,
    "changes": RunningChanges,
    "event-time": EventTimeWordCount,
    "expiring": ExpiringWordCount,
    "heavy-words": HeavyHittersWordCount,
    "latest-value": LatestValueWordCount,
    "resend-free": DeduplicatedWordCount,
    "snapshots": RunningSnapshots,
}

_KAFKA_SCHEME = "kafka://"
_ALL_TOPICS = "*"
_LINES_HELP = (
    "socket://HOST:PORT, a folder of text files, or recorded lines in PATH.parquet"
)
_LOG_HELP = (
    f"{_KAFKA_SCHEME}HOST:PORT[,HOST:PORT...] or a Parquet file or folder of messages"
)
_TOPICS_HELP = f"topics between commas, or '{_ALL_TOPICS}' for all that the files hold"
_FOLDER_HELP = "where the job keeps its checkpoint and its tables"


def count_lines(spark: SparkSession, args: Namespace) -> None:
    """Count words in each micro-batch of incoming lines, keeping no state between batches."""
    lines_df = open_line_stream(spark, args.source, args.max_files)
    job = LineWordCount(lines_df, args.folder, args.interval, args.preview)
    _run_job(spark, job, args)


def watch_lines(spark: SparkSession, args: Namespace) -> None:
    """Count words in incoming lines by processing time, also reporting empty batches."""
    lines_df = open_line_stream(spark, args.source, args.max_files).select("line_text")
    job = WallClockWordCount(lines_df, args.folder, args.interval, args.preview)
    _run_job(spark, job, args)


def total_lines(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running total per word over all incoming lines."""
    words_df = explode_unit_counts(
        open_line_stream(spark, args.source, args.max_files), "line_text"
    )
    job = RunningTotals(
        words_df, args.folder, args.interval, **_get_state_options(args)
    )
    _run_job(spark, job, args)


def count_topics(spark: SparkSession, args: Namespace) -> None:
    """Count words per micro-batch in a consumer group's topics.

    Progress is checkpointed under the group name, so a restarted group resumes where it stopped.
    """
    if args.reset == "largest" and not args.source.startswith(_KAFKA_SCHEME):
        raise ValueError(
            "Files are always read from the oldest; --reset largest needs Kafka."
        )
    if not args.folder and not spark.conf.get(CHECKPOINT_DIR_KEY, None):
        raise ValueError(
            f"Name a place for the progress: --folder or {CHECKPOINT_DIR_KEY}."
        )
    topics = parse_topics(args.topics)
    spark.conf.set("spark.sql.files.minPartitionNum", args.threads * len(topics))
    subscriptions_df = spark.createDataFrame(
        [(args.group, topic) for topic in topics], "group_name string, topic string"
    )
    log = _open_log(
        spark,
        args,
        topics,
        group=args.group,
        threads=args.threads,
        reset_policy=args.reset,
    )
    job_dir = (
        args.folder or f"{get_shared_dir(spark)}/group-{quote(args.group, safe='')}"
    )
    _run_job(
        spark,
        SubscribedWordCount(
            log, subscriptions_df, job_dir, args.interval, args.preview
        ),
        args,
    )


def count_log(spark: SparkSession, args: Namespace) -> None:
    """Resume a log from stored offsets, count words per micro-batch and commit the new offsets."""
    log = _open_log(spark, args, _get_topics(args))
    store = open_store(spark, args.store, args.group)
    job = DirectWordCount(
        log, store, args.folder, args.interval, args.commit, args.preview
    )
    _run_job(spark, job, args)


def total_log(spark: SparkSession, args: Namespace) -> None:
    """Resume a log from stored offsets and maintain an all-time running total per word."""
    log = _open_log(spark, args, _get_topics(args))
    store = open_store(spark, args.store, args.group)
    job = RunningWordCount(
        log, store, args.folder, args.interval, args.commit, **_get_state_options(args)
    )
    _run_job(spark, job, args)


def count_group(spark: SparkSession, args: Namespace) -> None:
    """Resume a consumer group from its offsets and count words with a per-partition rate limit."""
    log = _open_log(spark, args, _get_topics(args))
    store = open_store(spark, args.store, args.group)
    job = RateLimitedWordCount(
        log, store, args.folder, args.interval, args.commit, args.max_rate, args.preview
    )
    _run_job(spark, job, args)


def follow_log(spark: SparkSession, args: Namespace) -> None:
    """Run one of the log streaming jobs that don't require an offset store."""
    interval_kwargs = {"interval": args.interval} if args.interval else {}
    job = _LOG_JOBS[args.job](
        _open_log(spark, args, _get_topics(args)), args.folder, **interval_kwargs
    )
    _run_job(spark, job, args)


def follow_commits(spark: SparkSession, args: Namespace) -> None:
    """Maintain each consumer group's current offsets from a stream of commit records."""
    commits_df = stream_parquet(
        spark, args.source, SCHEMAS["offset_commits"], args.max_files
    )
    _run_job(spark, GroupOffsets(commits_df, args.folder, args.interval), args)


def count_new_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a word count table as text files arrive, reading each file once."""
    lines_df = stream_file_lines(spark, args.input, args.max_files)
    job = IncrementalFileCount(lines_df, args.folder, args.interval)
    _run_job(spark, job, args)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "count-new-files", count_new_files)
    parser.add_argument("input", help="the folder in which text files arrive")
    parser.add_argument("folder", help=_FOLDER_HELP)
    _add_stream_options(parser, settings.LOG_BATCH_SECONDS)

    _add_line_arguments(add_command(subparsers, "count-lines", count_lines))
    _add_line_arguments(add_command(subparsers, "watch-lines", watch_lines))
    parser = add_command(subparsers, "total-lines", total_lines)
    _add_line_arguments(parser)
    _add_state_options(parser)

    parser = add_command(subparsers, "count-topics", count_topics)
    parser.add_argument("source", help=_LOG_HELP)
    parser.add_argument("group", help="the name of the consumer group")
    parser.add_argument("topics", help="topics between commas")
    parser.add_argument(
        "threads", type=positive, help="the least number of readers per topic"
    )
    parser.add_argument(
        "--folder", help=f"{_FOLDER_HELP} (default: in spark.checkpoint.dir)"
    )
    parser.add_argument(
        "--reset",
        choices=("smallest", "largest"),
        default="smallest",
        help="where a new group on Kafka starts: at the oldest message (the default) or the newest",
    )
    _add_stream_options(
        parser, settings.SUBSCRIPTION_BATCH_SECONDS, settings.SHORT_PREVIEW_ROWS
    )
    _add_log_options(parser)

    _add_consumer_arguments(
        add_command(subparsers, "count-log", count_log), settings.LONG_PREVIEW_ROWS
    )
    parser = add_command(subparsers, "total-log", total_log)
    _add_consumer_arguments(parser, settings.SHORT_PREVIEW_ROWS)
    _add_state_options(parser)

    parser = add_command(subparsers, "count-group", count_group)
    _add_consumer_arguments(parser, settings.LONG_PREVIEW_ROWS, group="group")

    parser = add_command(subparsers, "follow-log", follow_log)
    add_choice_argument(parser, "job", _LOG_JOBS)
    parser.add_argument("source", help=_LOG_HELP)
    parser.add_argument("topics", help=_TOPICS_HELP)
    parser.add_argument("folder", help=_FOLDER_HELP)
    _add_stream_options(parser, interval=None)
    _add_log_options(parser)

    parser = add_command(subparsers, "follow-commits", follow_commits)
    parser.add_argument("source", help="a Parquet file or folder of commit records")
    parser.add_argument("folder", help=_FOLDER_HELP)
    _add_stream_options(parser, settings.LOG_BATCH_SECONDS)


def _add_line_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("source", help=_LINES_HELP)
    parser.add_argument("folder", help=_FOLDER_HELP)
    _add_stream_options(
        parser, settings.LINE_BATCH_SECONDS, settings.SHORT_PREVIEW_ROWS
    )


def _add_consumer_arguments(
    parser: ArgumentParser, preview_rows: int, group: str = "--group"
) -> None:
    parser.add_argument("source", help=_LOG_HELP)
    parser.add_argument(
        group, help="the consumer group, in a store that is keyed by group"
    )
    parser.add_argument("topics", help=_TOPICS_HELP)
    parser.add_argument(
        "store", help="the folder of the offset store; it is created if missing"
    )
    parser.add_argument("folder", help=_FOLDER_HELP)
    parser.add_argument(
        "--commit",
        type=Commit,
        choices=list(Commit),
        default=Commit.AFTER_WORK,
        help="store offsets after the work (the default; nothing is lost) or before it",
    )
    _add_stream_options(parser, settings.LOG_BATCH_SECONDS, preview_rows)
    _add_log_options(parser)


def _add_stream_options(
    parser: ArgumentParser, interval: int | None, preview_rows: int = 0
) -> None:
    add = parser.add_argument_group("running").add_argument
    default_label = interval or "the job's own"
    add(
        "--interval",
        type=positive,
        default=interval,
        help=f"seconds per batch ({default_label})",
    )
    add(
        "--once",
        action="store_true",
        help="read what is there and end, instead of following",
    )
    add(
        "--stop-after",
        type=positive,
        metavar="SECONDS",
        help="stop cleanly after this long",
    )
    add("--max-files", type=positive, help="the most files in one batch")
    add(
        "--save",
        metavar="PATH",
        help="at the end, write the result as a new Parquet table",
    )
    if preview_rows:
        add(
            "--preview",
            type=not_negative,
            default=preview_rows,
            help="rows shown (%(default)s)",
        )


def _add_log_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("the log").add_argument
    add(
        "--raw",
        action="store_true",
        help="the files hold keys and values as undecoded bytes",
    )
    add(
        "--listing",
        metavar="PATH",
        help="Parquet table of the files' partitions, idle ones too",
    )
    add(
        "--client",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a setting of Kafka's client, such as security.protocol SSL; may be repeated",
    )
    add(
        "--max-rate",
        type=not_negative,
        default=settings.MAX_RATE,
        help="the most messages per partition and second, 0 for any (%(default)s)",
    )


def _add_state_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("the totals").add_argument
    add(
        "--complete",
        action="store_true",
        help="emit all words each batch, not just changed ones",
    )
    add(
        "--partitions",
        type=positive,
        help="partitions of the state, fixed at the first start",
    )


def _get_state_options(args: Namespace) -> dict:
    return {
        "complete": args.complete,
        "partitions": args.partitions,
        "preview": args.preview,
    }


def _get_topics(args: Namespace) -> list[str] | None:
    return None if args.topics == _ALL_TOPICS else parse_topics(args.topics)


def _open_log(
    spark: SparkSession, args: Namespace, topics: list[str] | None, **kafka_options
) -> MessageLog:
    if not args.source.startswith(_KAFKA_SCHEME):
        reader = spark.read.schema(SCHEMAS["topic_partitions"])
        partitions_df = reader.parquet(args.listing) if args.listing else None
        log_cls = BinaryFileLog if args.raw else FileLog
        return log_cls(spark, args.source, topics, args.max_files, partitions_df)
    if topics is None or args.listing:
        raise ValueError(
            "Name the topics to read from Kafka; it lists their partitions itself."
        )
    kafka_options |= {"max_rate": args.max_rate, "client": dict(args.client)}
    return KafkaLog(
        spark, args.source.removeprefix(_KAFKA_SCHEME), topics, **kafka_options
    )


def _run_job(spark: SparkSession, job: StreamJob, args: Namespace) -> None:
    if args.save:
        require_path_absent(spark, args.save)
    with _graceful_shutdown(args.stop_after) as should_stop:
        job.run(follow=not args.once, until=should_stop)
    if args.save:
        write_table(job.result(), args.save)


@contextmanager
def _graceful_shutdown(seconds: int | None) -> Iterator[StopCondition]:
    """Yield a stop condition set by SIGINT, SIGTERM or a timeout, so a job can finish its batch."""
    signal_received = threading.Event()
    timed_out = after(seconds or float("inf"))
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: signal_received.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield lambda: signal_received.is_set() or timed_out()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
