"""Subcommands for batch word counts over text files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from logtally.batch import count_text_files, merge_count_folders
from logtally.cli.arguments import add_command
from logtally.functions.text import letter_runs, non_empty_words, split_words

_SPLITTERS = {
    "spaces": split_words,
    "non-empty": non_empty_words,
    "letters": letter_runs,
}


def count_files(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write (word,count) lines to a new directory."""
    count_text_files(spark, args.input, args.output, _SPLITTERS[args.split])


def merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge directories of (word,count) lines into a new one, correcting overflowed counts."""
    merge_count_folders(spark, args.inputs, args.output)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "count-files", count_files)
    parser.add_argument("input", help="a file, folder or pattern of UTF-8 text files")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    parser.add_argument(
        "--split",
        choices=_SPLITTERS,
        default="spaces",
        help="cut at every space (the default), also drop empty words, or take runs of letters",
    )

    parser = add_command(subparsers, "merge-counts", merge_counts)
    parser.add_argument(
        "inputs", nargs="+", help="the output folders of earlier counts"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
