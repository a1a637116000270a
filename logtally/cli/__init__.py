"""Command-line interface with one subcommand per job. See `logtally COMMAND --help` for usage."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from logtally.cli import batch, lookups, queries, stores, streams
from logtally.session import build_session
