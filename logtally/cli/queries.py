"""Subcommand that runs a built-in query against a directory of tables."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from logtally.cli.arguments import add_choice_argument, add_command, positive
from logtally.plans.catalog import all_queries
from logtally.settings import SHORT_PREVIEW_ROWS
from logtally.sinks.folders import require_path_absent, write_table


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or repair query on a directory of tables and show or save the result."""
    query = all_queries()[args.name]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} writes nothing of its own; use --save for its result."
        )
    if args.save:
        require_path_absent(spark, args.save)
    result_df = query(spark, args.data_dir, **options)
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show(args.rows)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "query", run_query)
    add_choice_argument(parser, "name", all_queries())
    parser.add_argument(
        "data_dir", help="the folder that holds the tables, each as NAME.parquet"
    )
    parser.add_argument("--output", help="where a query that writes keeps its tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--rows", type=positive, default=SHORT_PREVIEW_ROWS, help="the most rows shown"
    )
