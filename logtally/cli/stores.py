"""Subcommands for maintaining offset stores and streaming job tables."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from logtally.cli.arguments import add_command, positive
from logtally.operators.commits import get_latest_writes, find_malformed_commits
from logtally.operators.offset_tree import list_offsets
from logtally.settings import LONG_PREVIEW_ROWS
from logtally.sinks.batch_table import list_superseded_dirs
from logtally.sinks.offset_store import open_store
from logtally.sources.tables import SCHEMAS

_STORE_HELP = "the folder of the offset store"
_GROUP_HELP = "the consumer group, in a store that is keyed by group"


def show_offsets(spark: SparkSession, args: Namespace) -> None:
    """Show the next offset of each partition in an offset store."""
    store = open_store(spark, args.store, args.group)
    if args.group is None:
        offsets_df = list_offsets(store.nodes())
    else:
        offsets_df = store.table.read().filter(col("group_name") == args.group)
    if args.topic is not None:
        offsets_df = offsets_df.filter(offsets_df.topic == args.topic)
    offsets_df.orderBy("topic", "partition_no").show(args.rows, truncate=False)


def load_offsets(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet dump of an offset tree (node_path, node_data) into an offset store."""
    dump_df = spark.read.schema(SCHEMAS["offset_nodes"]).parquet(args.dump)
    open_store(spark, args.store).load(dump_df)


def set_offsets(spark: SparkSession, args: Namespace) -> None:
    """Set stored offsets, allowing rewinds. Nothing is applied if any record is malformed."""
    records_df = spark.createDataFrame(
        enumerate(args.records), "commit_id bigint, record_text string"
    )
    if malformed_row := find_malformed_commits(records_df).first():
        raise ValueError(
            f"Bad {malformed_row.problem} in the record {malformed_row.record_text!r}."
        )
    store = open_store(spark, args.store, args.group)
    store.set_offsets(store.readers(get_latest_writes(records_df)))


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded directories of a job's table or an offset store.

    Jobs never delete data. The listed directories are safe to remove, even while the job runs.
    """
    for path in list_superseded_dirs(spark, args.table):
        print(path)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "show-offsets", show_offsets)
    parser.add_argument("store", help=_STORE_HELP)
    parser.add_argument("--group", help=_GROUP_HELP)
    parser.add_argument("--topic", help="show only this topic")
    parser.add_argument(
        "--rows", type=positive, default=LONG_PREVIEW_ROWS, help="the most rows shown"
    )

    parser = add_command(subparsers, "load-offsets", load_offsets)
    parser.add_argument("store", help=_STORE_HELP)
    parser.add_argument("dump", help="the Parquet file or folder of nodes")

    parser = add_command(subparsers, "set-offsets", set_offsets)
    parser.add_argument("store", help=_STORE_HELP)
    parser.add_argument("records", nargs="+", metavar="TOPIC,PARTITION,OFFSET")
    parser.add_argument("--group", help=_GROUP_HELP)

    parser = add_command(subparsers, "list-superseded", list_superseded)
    parser.add_argument(
        "table", help="such as FOLDER/counts, or the folder of an offset store"
    )
