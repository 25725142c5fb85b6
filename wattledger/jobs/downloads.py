"""Download raw CSV extracts into a folder, either incrementally or to backfill a gap.

A download's window is recorded before any of its files is written, and an interrupted download is
completed before the next is planned, so no part of a download is ever lost.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import timestamp_literal
from wattledger.jobs.fetch import get_next_archive_window, write_raw_extract
from wattledger.jobs.files import write_raw_csv
from wattledger.operators.extracts import RAW
from wattledger.operators.fetching import (
    fetch_window,
    filter_published_as_of,
    window_label,
)
from wattledger.rules import NORMAL_MODE
from wattledger.sources.archive import Archive
from wattledger.sources.scratch import temporary_scratch
from wattledger.sources.store import Store


def make_run_tag(job: str, as_of: datetime) -> str:
    """Build the tag for a job's writes. A restart with the same ``as_of`` gets the same tag."""
    return f"{job}-{as_of.astimezone(UTC):%Y%m%dT%H%M%S}"


def plan_download(
    store: Store,
    archive: Archive,
    mode: str,
    as_of: datetime,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Build the row for ``store.planned_download``. Data published after ``cutoff`` is excluded."""
    timestamp_columns = {
        "run_ts": timestamp_literal(as_of),
        "published_by": F.lit(cutoff).cast("timestamp"),
    }
    return get_next_archive_window(store, archive, mode, as_of).withColumns(
        timestamp_columns
    )


def complete_download(
    store: Store, feed: DataFrame, folder: str, tag: str
) -> DataFrame:
    """Fetch and write the window planned under ``tag``, unless it is already recorded as saved.

    A window with no data writes no file, and its gap, if it has one, is marked as unfillable.
    Returns one row: the window, its ``label``, ``rows_fetched`` and the number of ``files``.
    """
    if not store.saved_download.has_tagged(tag):
        window = store.planned_download.read_tagged(tag)
        [plan] = window.toArrow().to_pylist()
        if plan["published_by"]:
            feed = filter_published_as_of(feed, plan["published_by"])
        fetched = fetch_window(feed, window.filter("start_ts < end_ts"), store.rules)
        extract = write_raw_extract(store, fetched, tag)
        counts = {"rows_fetched": extract.count(), "files": 0}
        if counts["rows_fetched"]:
            if not store.downloaded_files.has_tagged(tag):
                store.downloaded_files.replace(
                    write_raw_csv(extract, folder, store.rules), tag
                )
            counts["files"] = store.downloaded_files.read_tagged(tag).count()
        elif plan["gap_start"]:
            store.unfillable_gaps.append(window.select("gap_start", "gap_end"), tag)
        count_columns = (
            F.lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        store.saved_download.replace(
            window.select("*", window_label(store.rules), *count_columns), tag
        )
    return store.saved_download.read_tagged(tag)


def download_to_folder(
    store: Store,
    feed: DataFrame,
    folder: str,
    as_of: datetime,
    older_files: DataFrame | None = None,
    mode: str = NORMAL_MODE,
) -> DataFrame:
    """Download the next missing time range into a folder; see :func:`get_next_archive_window`.

    ``older_files`` is a table of files that are also part of the archive. A rerun with the same
    ``as_of`` and ``mode`` writes nothing. Returns the row from :func:`complete_download`.
    """
    tag = make_run_tag(mode, as_of)
    with store.listed_once(), temporary_scratch(store.spark):
        if last_plan := store.planned_download.last_write():
            complete_download(store, feed, folder, last_plan.tag)
        if not store.planned_download.has_tagged(tag):
            archive = Archive(store.spark, RAW.suffix, folder, older_files)
            store.planned_download.replace(
                plan_download(store, archive, mode, as_of), tag
            )
        return complete_download(store, feed, folder, tag)
