"""Registry of named queries, for lookup by the CLI and other callers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    downloads,
    extracts,
    feed,
    fleet,
    history,
    loads,
    models,
    streams,
)

_QUERY_MODULES = (fleet, downloads, extracts, loads, feed, history, models, streams)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
