"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logtally.plans import (
    batches,
    groups,
    ledger,
    log,
    models,
    offsets,
    streams,
    texts,
    words,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (texts, words, streams, batches, log, offsets, groups, ledger, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
