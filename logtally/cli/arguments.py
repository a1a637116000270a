"""Shared argparse helpers for CLI subcommands."""

import argparse
import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

Command = Callable[[SparkSession, argparse.Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> argparse.ArgumentParser:
    """Register the subcommand `name`, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name,
        help=_get_doc_summary(handler),
        description=inspect.getdoc(handler),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=handler)
    return parser


def add_choice_argument(
    parser: argparse.ArgumentParser, name: str, choices: Mapping[str, Callable]
) -> None:
    """Add an argument restricted to `choices` and list their docstring summaries in the help."""
    parser.add_argument(
        name, choices=choices, metavar=name, help="one of those listed below"
    )
    entries = [
        f"  {choice}\n      {_get_doc_summary(obj)}" for choice, obj in choices.items()
    ]
    parser.epilog = "\n".join([f"choices of {name}:", *entries])


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    return _parse_int_at_least(1, text)


def not_negative(text: str) -> int:
    """Parse a non-negative integer argument."""
    return _parse_int_at_least(0, text)


def _parse_int_at_least(minimum: int, text: str) -> int:
    if not text.isdecimal() or int(text) < minimum:
        raise argparse.ArgumentTypeError(
            f"expected a whole number from {minimum} up, got {text!r}"
        )
    return int(text)
