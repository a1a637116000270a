"""Subcommands that serve results from saved query output without rescanning the log."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from logtally.cli.arguments import add_command
from logtally.keys import MESSAGE_KEY
from logtally.operators.classifier import NaiveBayes
from logtally.operators.repeats import deduplicate_messages
from logtally.operators.sketches import CountMinSketch
from logtally.sinks.folders import require_path_absent, write_table
from logtally.sinks.word_totals import ShardedTotals
from logtally.sources.tables import SCHEMAS


def look_up(spark: SparkSession, args: Namespace) -> None:
    """Print a word's total count, reading only the shard it maps to."""
    row = ShardedTotals(spark, args.shards).lookup(args.word).first()
    print(row.total if row else 0)


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Print an upper-bound estimate of a word's total count from a count-min sketch."""
    word_df = spark.range(1).select(lit(args.word).alias("word"))
    print(
        CountMinSketch()
        .estimate(spark.read.parquet(args.summary), word_df)
        .first()
        .estimate
    )


def classify(spark: SparkSession, args: Namespace) -> None:
    """Predict each message's topic family from its text and write the predictions."""
    require_path_absent(spark, args.output)
    log_df = spark.read.schema(SCHEMAS["log_messages"]).parquet(args.messages)
    model = NaiveBayes.load(spark, args.model)
    messages_df = deduplicate_messages(log_df, "msg_value")
    write_table(model.predict(messages_df, "msg_value", MESSAGE_KEY), args.output)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "look-up", look_up)
    parser.add_argument("shards", help="the --output of the query sharded_word_totals")
    parser.add_argument("word")

    parser = add_command(subparsers, "estimate", estimate)
    parser.add_argument(
        "summary", help="the --output of the query approx_word_frequencies"
    )
    parser.add_argument("word")

    parser = add_command(subparsers, "classify", classify)
    parser.add_argument(
        "model", help="the --output of the query topic_family_classifier"
    )
    parser.add_argument("messages", help="a Parquet file or folder of messages")
    parser.add_argument("output", help="a folder that doesn't exist yet")
