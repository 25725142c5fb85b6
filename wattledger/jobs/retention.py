"""Retention: find the store's deletable folders and the space that deleting them would free.

The library never deletes data written by an earlier run, since only the operator knows when all
readers have finished. It lists the deletable folders instead, down to a write's date partitions.
"""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.report import finish_change_report
from wattledger.jobs.status import current_status
from wattledger.sources.files import add_folder_sizes
from wattledger.sources.store import Store

_DELETABLE_FOLDERS_SCHEMA = pa.schema(
    dict.fromkeys(["table_name", "folder", "reason"], pa.string())
)


def expire_logs(store: Store, keep_from: date) -> None:
    """Drop outbox and reject partitions before ``keep_from``, making their folders deletable.

    Readings never expire: loads need the full history to enforce first-write-wins.
    """
    reject_tables = (store.rejected_cells, store.rejected_feed, store.unusable_arrivals)
    for table in (store.outbox, store.change_outbox, *reject_tables):
        dates = table.dates(last=keep_from - timedelta(days=1))
        if not (expired_df := table.read(dates)).isEmpty():
            table.replace_dates(
                expired_df.limit(0).withColumn("ts_date", F.lit(keep_from)), dates
            )


def list_deletable_folders(store: Store) -> list[tuple[str, str, str]]:
    """Return ``(table, path, reason)`` for each folder that no later run needs.

    The reason is ``replaced`` (superseded by a later write) or ``abandoned`` (left by an
    interrupted job). Pending updates that depend on replaced writes are completed first. The
    folders can be deleted in any order.
    """
    with store.listed_once():
        current_status(store)
        finish_change_report(store)
        deletable = []
        for table in (*store.tables(), store.low_set):
            table_name = table.folder.path.rpartition("/")[2]
            deletable += [
                (table_name, folder, "replaced") for folder in table.superseded()
            ]
            deletable += [
                (table_name, folder, "abandoned") for folder in table.folder.abandoned()
            ]
        return deletable


def plan_retention(store: Store) -> DataFrame:
    """Save and return the :func:`list_deletable_folders` result with data ``files`` and ``bytes``."""
    rows = [
        dict(zip(_DELETABLE_FOLDERS_SCHEMA.names, row))
        for row in list_deletable_folders(store)
    ]
    folders_df = store.spark.createDataFrame(
        pa.Table.from_pylist(rows, _DELETABLE_FOLDERS_SCHEMA)
    )
    return store.retention_plan.replace(add_folder_sizes(folders_df))
