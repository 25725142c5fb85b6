"""A streaming data source for files arriving in a landing folder and its dated subfolders.

Spark's built-in file source skips empty files, names that start with ``_`` and files with an old
modification time (mtime), and lists every file on the driver at every trigger. Here an offset holds
the mtime of each *folder*, which changes whenever a file of any name, size or age is added to it.
Each micro-batch has one task per changed folder, and unchanged folders are not listed.

This module is pickled by value for the executors, as is any package module it imports.
"""

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from wattledger.sources.file_tasks import list_subfolder, resolve_filesystem

# Timestamp resolution can be this coarse, so a folder may change again and keep the same mtime.
_SETTLING_SECONDS = 2


def register_subfolders(markers_uri: str, subfolders: Iterable[str]) -> None:
    """Register subfolders with the source by writing an empty marker file named after each."""
    file_system, markers_dir = resolve_filesystem(markers_uri)
    for subfolder in subfolders:
        file_system.open_output_stream(
            f"{markers_dir}/{quote(subfolder, safe='')}"
        ).close()


@dataclass
class _ChangedFolderPartition(InputPartition):
    """A folder to list, with the direct subfolders that the offset already tracks separately."""

    subfolder: str
    watched: set[str]


class _LandingReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self._uri = options["folder"]
        self._notes_uri = options["notes"]
        self._suffix = options["suffix"]
        self._sweep_seconds = float(options["sweep_seconds"])

    def initialOffset(self) -> dict:
        return {"sweep": 0, "folders": {}}

    def latestOffset(self) -> dict:
        """Record each known folder's mtime, using the current time if it is missing or too recent."""
        markers_fs, markers_dir = resolve_filesystem(self._notes_uri)
        markers = markers_fs.get_file_info(fs.FileSelector(markers_dir))
        subfolders = ["", *sorted(unquote(marker.base_name) for marker in markers)]
        file_system, folder = resolve_filesystem(self._uri)
        entries = file_system.get_file_info(
            [f"{folder}/{name}".rstrip("/") for name in subfolders]
        )
        now, mtimes = time.time(), {}
        for subfolder, entry in zip(subfolders, entries):
            if entry.type == fs.FileType.Directory:
                is_stable = (
                    entry.mtime_ns
                    and abs(now - entry.mtime_ns / 1e9) > _SETTLING_SECONDS
                )
                mtimes[subfolder] = (
                    str(entry.mtime_ns) if is_stable else f"unsettled at {now}"
                )
        return {"sweep": int(now / self._sweep_seconds), "folders": mtimes}

    def partitions(self, start: dict, end: dict) -> list[_ChangedFolderPartition]:
        previous = start["folders"] if start["sweep"] == end["sweep"] else {}
        changed = {
            name: set()
            for name, mtime in end["folders"].items()
            if previous.get(name) != mtime
        }
        for name in end["folders"]:
            changed.get(name[: name.rfind("/", 0, -1) + 1], set()).add(name)
        return [_ChangedFolderPartition(*folder) for folder in changed.items()]

    def read(self, partition: _ChangedFolderPartition) -> Iterator[pa.RecordBatch]:
        """List a folder and any new subfolders, registering them so later offsets track them."""
        pending = [partition.subfolder]
        while pending:
            for entries in list_subfolder(self._uri, pending.pop(), self._suffix):
                is_folder = pc.ends_with(entries["file_name"], "/")
                new_subfolders = (
                    set(entries["file_name"].filter(is_folder).to_pylist())
                    - partition.watched
                )
                register_subfolders(self._notes_uri, new_subfolders)
                pending += new_subfolders
                yield entries.filter(pc.invert(is_folder))


class LandingSource(DataSource):
    """See :func:`wattledger.streaming.batches.read_listing_stream` for options and output rows."""

    @classmethod
    def name(cls) -> str:
        return "wattledger_landing"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LandingReader(self.options)
