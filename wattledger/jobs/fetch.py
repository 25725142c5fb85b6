"""Determine which time range is missing, fetch it from the feed and save it as an extract."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.archive_catalog import refresh_catalog
from wattledger.jobs.status import current_status
from wattledger.operators.coverage import plan_history_window, plan_resume_window
from wattledger.operators.extracts import RAW, parse_line_timestamps, parse_extracts
from wattledger.operators.fetching import (
    EXTRACT_COLUMNS,
    fetch_ranges,
    fetch_window,
    summarize_request_outcomes,
)
from wattledger.rules import DEFAULT_RULES, HISTORY_MODE, NORMAL_MODE, Rules
from wattledger.sources.archive import Archive
from wattledger.sources.store import Store


def scan_timestamps(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the timestamp of every data line in an archive's valid raw extracts, skipping other files."""
    return parse_line_timestamps(parse_extracts(archive, RAW), rules)


def write_raw_extract(
    store: Store, fetched: DataFrame, tag: str | None = None
) -> DataFrame:
    """Save fetched rows under their label, overwriting any existing extract with that label.

    An empty fetch writes nothing. Returns the rows saved, now or earlier under the same ``tag``.
    """
    rows = fetched.select(*EXTRACT_COLUMNS)
    return (
        store.extracts.read_tagged(tag)
        if rows.isEmpty()
        else store.extracts.replace(rows, tag)
    )


def get_next_archive_window(
    store: Store, archive: Archive, mode: str, as_of: datetime
) -> DataFrame:
    """Return the next time range to fetch for a raw archive, as one row even if the range is empty.

    History mode targets the earliest gap that is not known to be unfillable. It uses the store's
    catalog, so it reads only files that are not cataloged yet. Normal mode resumes from the end of
    the newest file, and reads only that file.
    """
    if mode == HISTORY_MODE:
        catalog = refresh_catalog(store, archive)
        return plan_history_window(
            catalog, store.unfillable_gaps.read(), as_of, store.rules
        )
    if mode == NORMAL_MODE:
        timeline = scan_timestamps(archive.open_newest(), store.rules)
        return plan_resume_window(timeline, as_of, store.rules)
    raise ValueError(f"The fetch mode is {HISTORY_MODE} or {NORMAL_MODE}, not {mode!r}")


def fetch_next(
    store: Store, files: DataFrame, feed: DataFrame, mode: str, as_of: datetime
) -> DataFrame:
    """Fetch, save and return the next window's rows for ``files``; see :func:`get_next_archive_window`."""
    window = get_next_archive_window(
        store, Archive(store.spark, RAW.suffix, packed=files), mode, as_of
    )
    fetched = fetch_window(feed, window.filter("start_ts < end_ts"), store.rules)
    return write_raw_extract(store, fetched)


def fetch_since_stored(
    store: Store, feed: DataFrame, as_of: datetime, tag: str | None = None
) -> DataFrame:
    """Download from the store's latest reading up to ``as_of``, and return the rows."""
    timeline = current_status(store).select(F.col("last_ts").alias("ts"))
    window = plan_resume_window(timeline, as_of, store.rules)
    return write_raw_extract(store, fetch_window(feed, window, store.rules), tag)


def fetch_requests(store: Store, requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Save an extract for each request that returns data, and return every request's outcome.

    A request with no data writes nothing, so any extract it saved earlier is preserved: a
    temporarily empty source must not erase an existing download.
    """
    rows = fetch_ranges(feed, requests, store.rules).select(
        "request_id", *EXTRACT_COLUMNS
    )
    saved = rows.limit(0) if rows.isEmpty() else store.requested_extracts.replace(rows)
    return summarize_request_outcomes(requests, saved, store.rules)
