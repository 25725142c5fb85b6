"""Parquet tables with atomic writes.

Spark's built-in append can fail mid-commit, and its overwrite deletes the old rows before the new
ones exist. Every write therefore goes to a new subfolder, following the layout in
:mod:`wattledger.sources.writes`. Writes never delete data, so a DataFrame that has been read is
unaffected by later writes. A table supports one writer at a time.
"""

import logging
import posixpath
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import chain, takewhile
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.sources.paths import make_folder, remove_folder
from wattledger.sources.writes import (
    APPEND,
    COMPACT,
    MARK_SUCCESS,
    REPLACE,
    DateRange,
    TableWrite,
    WriteLog,
)

_LOG = logging.getLogger(__name__)


class Table:
    """A Parquet table with an explicit schema.

    Each write returns its rows read back from storage, which also truncates their lineage. Columns
    outside the schema, such as the action applied to a row, are stored in the files and appear only
    in that result. A write with a ``tag`` is idempotent: a retry returns the original rows.

    For a date-partitioned table, ``dates`` prunes a read to those partitions. On a write, the
    caller guarantees that the data contains no other dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.folder = WriteLog(spark, path)
        self._retired: set[str] = set()

    @property
    def is_dated(self) -> bool:
        """Whether the table is partitioned by date."""
        return self.partition_by == ("ts_date",)

    def writes(self, after: int = 0) -> list[TableWrite]:
        """Return the committed writes numbered higher than ``after``, oldest first."""
        return sorted(self.folder.finished(lambda write: write.number > after))

    def last_write(self, kind: str | None = None) -> TableWrite | None:
        """Return the latest committed write, optionally of a given kind."""
        return next(
            self.folder.finished(lambda write: kind in (None, write.kind)), None
        )

    def dates(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the partition dates in an inclusive range, without listing writes outside it."""

        def overlaps(write: TableWrite) -> bool:
            is_undated = write.first_date is None
            return is_undated or (
                write.first_date <= str(last) and str(first) <= write.last_date
            )

        partition_values = set(
            chain(*map(self._partitions_of, self.folder.finished(overlaps)))
        )
        return sorted(
            day
            for day in map(date.fromisoformat, partition_values)
            if first <= day <= last
        )

    def own_dates(self) -> list[date]:
        """Return the partition dates written by this instance since its last compaction."""
        recent_writes = takewhile(
            lambda write: write.kind != COMPACT, reversed(self.folder.own)
        )
        partition_values = set(
            chain(
                *map(
                    self._partitions_of, filter(self.folder.is_finished, recent_writes)
                )
            )
        )
        return sorted(map(date.fromisoformat, partition_values))

    def read(self, dates: DateRange = None) -> DataFrame:
        """Read the current rows. The result is empty if the table does not exist."""
        return self._scan(list(chain(*self._live_partitions(dates).values())))

    def read_writes(
        self, writes: list[TableWrite], schema: str | None = None
    ) -> DataFrame:
        """Read the given writes, even if superseded, optionally with a different schema."""
        return self._scan(
            [write.path for write in writes], schema and StructType.fromDDL(schema)
        )

    def has_tagged(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._tagged_folders(tag))

    def read_tagged(self, tag: str | None) -> DataFrame:
        """Read the write with this tag, even if superseded. The result is empty if there is none."""
        return self._scan(self._tagged_folders(tag))

    def read_run(self, tag: str) -> DataFrame:
        """Read all writes tagged ``<tag>.<batch>``, even if superseded."""
        batch_writes = self.folder.finished(
            lambda write: write.tag.rpartition(".")[0] == tag
        )
        return self.read_writes(list(batch_writes))

    def append(
        self, df: DataFrame, tag: str | None = None, dates: DateRange = None
    ) -> DataFrame:
        """Append rows. An empty ``dates`` list means there are no rows, so the write is skipped."""
        return self._write(df, APPEND, tag, dates)

    def append_missing(
        self, df: DataFrame, keys: list[str] | None = None, dates: DateRange = None
    ) -> DataFrame:
        """Append rows whose keys are not yet in the table. ``keys`` defaults to all its columns."""
        existing_df = self.read(dates)
        keys = keys or existing_df.columns
        existing_keys_df = existing_df.select(
            *(F.col(key).alias(f"_taken_{key}") for key in keys)
        )
        join_condition = reduce(
            and_, (F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys)
        )
        missing_df = df.join(existing_keys_df, join_condition, "left_anti")
        skip_write = existing_df.inputFiles() and missing_df.isEmpty()
        if self.partition_by:
            missing_df = missing_df.hint("rebalance", *self.partition_by)
        return self.append(missing_df, dates=[] if skip_write else dates)

    def replace(
        self, df: DataFrame, tag: str | None = None, dates: DateRange = None
    ) -> DataFrame:
        """Overwrite the table or, if it is partitioned, the top-level partitions in ``df``."""
        return self._write(df, REPLACE, tag, dates)

    def replace_dates(
        self, df: DataFrame, dates: Sequence[date], tag: str | None = None
    ) -> None:
        """Overwrite the given date partitions, including those with no rows in ``df``."""
        self._write(df, REPLACE, tag, dates, dates)

    def upsert(
        self, df: DataFrame, keys: list[str], tag: str | None = None
    ) -> DataFrame:
        """Upsert ``df`` on ``keys`` by rewriting the whole table. Intended for summary tables."""
        versions_df = df.withColumn("_new", F.lit(True)).unionByName(self.read(), True)
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc_nulls_last("_new"))
        )
        latest_df = (
            versions_df.withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_new", "_rank")
        )
        return self.replace(latest_df, tag)

    def compact(self, dates: DateRange = None, max_folders: int = 1) -> bool:
        """Compact partitions spread over more than ``max_folders``; return whether there were any."""
        partitions = self._live_partitions(dates).values()
        fragmented_partitions = [
            folders for folders in partitions if len(folders) > max_folders
        ]
        if fragmented_partitions:
            self._merge(list(chain(*fragmented_partitions)), dates)
        return bool(fragmented_partitions)

    def gather_recent(self) -> None:
        """Consolidate the partitions written since the last compaction into one write.

        This keeps the listing short when each run writes its own partition.
        """
        last_compaction = self.last_write(COMPACT)
        recent_writes = self.writes(
            after=last_compaction.number if last_compaction else 0
        )
        if len(recent_writes) > 1 and (
            values := set(chain(*map(self._partitions_of, recent_writes)))
        ):
            live_partitions = self._live_partitions()
            self._merge(
                [folder for value in values for folder in live_partitions[value]]
            )

    def rearrange(self, df: DataFrame, dates: DateRange = None) -> None:
        """Rewrite partitions with the same rows in a new file layout.

        The write is tagged with the number of the previous write, whose data it leaves unchanged.
        """
        self._write(df, COMPACT, str(self.last_write().number), dates)

    def remove_own_superseded(self) -> None:
        """Delete the superseded partitions and abandoned writes created by this instance."""
        live_folders = set(chain(*self._live_partitions().values()))
        for write in filter(self.folder.is_finished, self.folder.own):
            for folder in set(self._partitions_of(write).values()) - live_folders:
                remove_folder(self.spark, folder)
        for folder in {write.path for write in self.folder.own} & set(
            self.folder.abandoned()
        ):
            remove_folder(self.spark, folder)

    def retire_own_superseded(self) -> None:
        """Delete this instance's folders that were already superseded at the previous call.

        Deferring deletion by one call gives in-flight readers a grace period to finish.
        """
        own_paths = {write.path for write in self.folder.own}
        superseded_paths = {
            path
            for path in self.superseded()
            if {path, posixpath.dirname(path)} & own_paths
        }
        for folder in self._retired:
            remove_folder(self.spark, folder)
        self.folder.own = [
            write for write in self.folder.own if write.path not in self._retired
        ]
        self._retired = superseded_paths - self._retired

    def superseded(self) -> list[str]:
        """Return the folders of committed writes, from any run, that hold no current rows.

        A fully superseded write is returned as one folder, and a partly superseded one by partition.
        The latest write is always excluded, since later writes are numbered from it.
        """
        live_folders = set(chain(*self._live_partitions().values()))
        folders = []
        for write in self.writes()[:-1]:
            partitions = set(self._partitions_of(write).values())
            folders += (
                sorted(partitions - live_folders)
                if partitions & live_folders
                else [write.path]
            )
        return folders

    def _merge(self, folders: list[str], dates: DateRange = None) -> None:
        df = (
            self._reader(StructType.fromDDL(self.schema))
            .parquet(*folders)
            .drop("write")
        )
        self.rearrange(df.hint("rebalance", *self.partition_by), dates)

    def _live_partitions(self, dates: DateRange = None) -> dict[str, list[str]]:
        """Map each partition to its folders since it was last overwritten.

        An unpartitioned table is treated as a single partition.
        """
        date_filter = None if dates is None else set(map(str, dates))
        partitions, overwritten = {}, set()
        for write in self.folder.finished(lambda write: write.may_hold(dates)):
            for value, folder in self._partitions_of(write).items():
                if value not in overwritten and (
                    date_filter is None or value in date_filter
                ):
                    partitions.setdefault(value, []).append(folder)
                if write.kind != APPEND:
                    overwritten.add(value)
            if overwritten and not self.partition_by:
                break
        return partitions

    def _partitions_of(self, write: TableWrite) -> dict[str, str]:
        if not self.partition_by:
            return {"": write.path}
        prefix = f"{write.path}/{self.partition_by[0]}="
        folders = self.folder.contents(write)
        return {
            path.removeprefix(prefix): path
            for path in folders
            if path.startswith(prefix)
        }

    def _tagged_folders(self, tag: str | None) -> list[str]:
        tagged_writes = (
            self.folder.finished(lambda write: write.tag == tag) if tag else ()
        )
        return [write.path for write in tagged_writes]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        dates: DateRange,
        required_partitions: Sequence = (),
    ) -> DataFrame:
        """Write at most once per tag, creating folders for ``required_partitions`` even if empty."""
        folders = self._tagged_folders(tag)
        if folders:
            _LOG.info("%s already has the write %s", self.path, tag)
        elif dates is None or dates:
            folders = [self.folder.begin(kind, tag, dates).path]
            for value in required_partitions:
                make_folder(self.spark, f"{folders[0]}/{self.partition_by[0]}={value}")
            writer = df.write.mode(
                "append" if required_partitions else "error"
            ).options(**MARK_SUCCESS)
            writer.partitionBy(*self.partition_by).parquet(*folders)
            _LOG.info("Wrote %s", *folders)
        return self._scan(folders, df.schema)

    def _reader(self, schema: StructType):
        return self.spark.read.schema(schema).option("basePath", self.path)

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or StructType.fromDDL(self.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self._reader(schema).parquet(*folders).select(*schema.names)
