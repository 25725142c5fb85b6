"""Shared helpers for column-or-name arguments and for caching column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def built_once[Result](build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize, per ``SparkContext``, a function that builds columns from plain Python values.

    Every node of an expression costs a JVM call. Without caching large expressions, a stream or
    repeated runs would spend longer building a small batch's plan than processing its data.
    """

    @cache
    def build_cached(_: SparkContext, *args) -> Result:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))
