"""A write log that stores each write in a new, sequentially numbered subfolder.

A write is committed once Spark creates its ``_SUCCESS`` marker. The folder name also encodes the
write's kind, tag and, if known to the writer, date range. A job that needs only a few dates can
therefore prune writes by name without listing their contents.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from threading import RLock
from typing import NamedTuple

from pyspark.sql import SparkSession

from wattledger.sources.paths import exists, paths_in, qualify_path

APPEND = "append"
REPLACE = "replace"
COMPACT = "compact"
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

DateRange = Sequence[date] | None

_TAG_PATTERN = r"[\w.-]*"
_WRITE_FOLDER_PATTERN = re.compile(
    rf".*/write=(\d+)-({APPEND}|{REPLACE}|{COMPACT})(?:\.([\d-]{{10}})\.([\d-]{{10}}))?-?({_TAG_PATTERN})"
)


class TableWrite(NamedTuple):
    """Metadata for one write. A non-empty ``tag`` identifies the run or batch that produced it."""

    number: int
    kind: str
    first_date: str | None
    last_date: str | None
    tag: str
    path: str

    def may_hold(self, dates: DateRange) -> bool:
        if dates is None or self.first_date is None:
            return True
        return any(self.first_date <= str(day) <= self.last_date for day in dates)


def _parse_write_path(path: str) -> TableWrite | None:
    match = _WRITE_FOLDER_PATTERN.fullmatch(path)
    return match and TableWrite(int(match[1]), *match.groups()[1:], path)


class WriteLog:
    """The log of writes under a path. Supports one writer at a time.

    Attributes:
        own: The writes started by this instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._lock, self._answers = RLock(), None
        self.own: list[TableWrite] = []

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache file system lookups within the block. No other writer may be active during it."""
        is_outermost = self._answers is None
        if is_outermost:
            self._answers = {}
        try:
            yield
        finally:
            if is_outermost:
                self._answers = None

    def started(self) -> list[TableWrite]:
        """Return all writes, committed or not, newest first."""

        def list_writes() -> list[TableWrite]:
            return sorted(
                filter(None, map(_parse_write_path, paths_in(self._spark, self.path)))
            )[::-1]

        return self._remembered(self.path, list_writes)

    def is_finished(self, write: TableWrite) -> bool:
        marker = f"{write.path}/{SUCCESS_MARKER}"
        return bool(
            self._remembered(marker, lambda: exists(self._spark, marker) or None)
        )

    def finished(
        self, predicate: Callable[[TableWrite], bool] | None = None
    ) -> Iterator[TableWrite]:
        """Iterate over the committed writes, newest first.

        Success markers are checked lazily, and only for writes that match ``predicate``.
        """
        return filter(self.is_finished, filter(predicate, self.started()))

    def abandoned(self) -> list[str]:
        """Return uncommitted write folders, skipping the latest write as it may be in progress."""
        return [
            write.path for write in self.started()[1:] if not self.is_finished(write)
        ]

    def contents(self, write: TableWrite) -> list[str]:
        """List the direct children of a committed write's folder."""
        return self._remembered(write.path, lambda: paths_in(self._spark, write.path))

    def begin(
        self, kind: str, tag: str | None = None, dates: DateRange = None
    ) -> TableWrite:
        """Allocate a path for a new write, numbered after all earlier writes, committed or not."""
        if not re.fullmatch(_TAG_PATTERN, tag or ""):
            raise ValueError(
                f"A tag holds only letters, digits, '_', '.' and '-', not {tag!r}"
            )
        date_suffix = f".{min(dates)}.{max(dates)}" if dates else ""
        with self._lock:
            previous_writes = self.started()
            number = previous_writes[0].number + 1 if previous_writes else 1
            name = f"write={number:08d}-{kind}{date_suffix}" + (
                f"-{tag}" if tag else ""
            )
            write = _parse_write_path(qualify_path(self._spark, f"{self.path}/{name}"))
            if self._answers is not None:
                self._answers[self.path] = [write, *previous_writes]
        self.own.append(write)
        return write

    def _remembered(self, path: str, lookup: Callable):
        """Return ``lookup()``, caching non-None results by path while in :meth:`listed_once`."""
        with self._lock:
            cache = {} if self._answers is None else self._answers
            if cache.get(path) is None:
                cache[path] = lookup()
            return cache[path]
