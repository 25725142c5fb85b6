"""Store maintenance: reconciliation statistics and small-file compaction."""

import math
from datetime import UTC, datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.retention import list_deletable_folders
from wattledger.jobs.status import current_status
from wattledger.sources.scratch import materialize
from wattledger.sources.store import Store

UPKEEP_EVERY = timedelta(days=1)

_READINGS_PER_FILE = 4_000_000
# Compact an older partition only above this many folders, to avoid a rewrite for every late reading.
_MAX_FOLDERS_PER_OLD_DATE = 4


def describe_store(store: Store) -> DataFrame:
    """Return counts and totals per stored date, for reconciling an import against its source."""
    per_unit = (
        store.production.read()
        .groupBy("ts_date", "unit_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("value").alias("value_sum"),
        )
    )
    unregistered_count = F.when(F.col("name").isNull(), F.col("readings")).otherwise(0)
    return (
        per_unit.join(store.units.read(), "unit_id", "left")
        .groupBy("ts_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("null_values").alias("null_values"),
            F.sum(unregistered_count).alias("unregistered"),
            F.count("*").alias("unit_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("value_sum").alias("value_sum"),
        )
    )


def _count_files_per_date(store: Store) -> DataFrame:
    readings = store.production.read().withColumn("file", F.input_file_name())
    by_date = readings.groupBy("ts_date", "file").count().groupBy("ts_date")
    return by_date.agg(F.sum("count").alias("rows"), F.count("*").alias("files"))


def compact_closed_dates(store: Store) -> DataFrame:
    """Compact each date partition, except the latest, that has more files than its row count needs.

    Superseded files written by this run are deleted once the new ones are committed; date folders
    from earlier runs are reported by :func:`list_deletable_folders`. Returns the output of
    :func:`describe_store` plus each date's ``closed`` flag, ``files_before`` and ``files_after``.
    """
    before = materialize(_count_files_per_date(store))
    date_stats = sorted(before.collect())
    target_files = {
        row.ts_date: math.ceil(row.rows / _READINGS_PER_FILE) for row in date_stats[:-1]
    }
    if dates := [
        row.ts_date for row in date_stats[:-1] if row.files > target_files[row.ts_date]
    ]:
        current_status(store)
        files_per_date = F.create_map(
            *(F.lit(item) for day in dates for item in (day, target_files[day]))
        )
        bucket = F.pmod(F.xxhash64("reading_id"), files_per_date[F.col("ts_date")])
        repartitioned = store.production.read(dates).repartition("ts_date", bucket)
        store.production.rearrange(
            repartitioned.sortWithinPartitions("ts_date", "unit_id", "ts"), dates
        )
        store.production.remove_own_superseded()

    is_closed = F.col("ts_date").isin(list(target_files)).alias("closed")
    before = before.select("ts_date", is_closed, F.col("files").alias("files_before"))
    after = _count_files_per_date(store).select(
        "ts_date", F.col("files").alias("files_after")
    )
    return describe_store(store).join(before, "ts_date").join(after, "ts_date")


def compact_closed_day(store: Store, as_of: datetime) -> None:
    """Compact the hourly writes of the UTC day before ``as_of``. A rerun writes nothing.

    The undated tables that every run appends to are compacted at the same time. After retention, a
    table's folder therefore grows by about one write a day, however often the job runs.

    Older dates are checked only if this run added readings to them or to the following day. This
    covers the day on which an outage began, and partitions fragmented by late-arriving readings.
    """
    closed_date = as_of.astimezone(UTC).date() - timedelta(days=1)
    dated_tables = [table for table in store.tables() if table.is_dated]
    with store.listed_once():
        current_status(store)
        candidate_dates = {
            day - timedelta(days=n)
            for day in store.production.own_dates()
            for n in (0, 1)
        }
        compacted = [table.compact([closed_date]) for table in dated_tables]
        if older_dates := sorted(day for day in candidate_dates if day < closed_date):
            compacted += [
                table.compact(older_dates, _MAX_FOLDERS_PER_OLD_DATE)
                for table in dated_tables
            ]
        if any(compacted):
            store.extracts.gather_recent()
            for table in (store.units, store.file_statuses, store.archive_catalog):
                table.compact()


class PeriodicMaintenance:
    """Periodic compaction that stops a long-running job, such as a stream, accumulating small files.

    A table has one writer at a time, so no other job can compact it meanwhile. Call this between
    batches. Once per ``every``, it compacts the partitions that the run has written to. Data that
    the run both wrote and superseded is deleted one interval later, giving concurrent readers that
    long to finish. Folders from earlier runs, and from the last intervals before shutdown, are left
    to retention.
    """

    def __init__(self, store: Store, every: timedelta = UPKEEP_EVERY):
        self._store = store
        self._every = every
        self._last_turn = monotonic()

    def __call__(self) -> None:
        if monotonic() - self._last_turn < self._every.total_seconds():
            return
        store = self._store
        with store.listed_once():
            if store.production.folder.own:
                current_status(store)
            for table in store.tables():
                if table.folder.own:
                    table.compact(table.own_dates() if table.is_dated else None)
                    table.retire_own_superseded()
        self._last_turn = monotonic()


def compact_store(store: Store) -> list[str]:
    """Compact the small writes left by hourly runs, and return the folders that can be deleted.

    See :mod:`wattledger.jobs.retention` for why they are not deleted here. The status table is
    refreshed first, so that it stays valid.
    """
    with store.listed_once():
        current_status(store)
        store.extracts.gather_recent()
        for table in store.tables():
            table.compact()
        return [folder for _, folder, _ in list_deletable_folders(store)]
