"""Backfill fleet-wide gaps in the reading history from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.jobs.load import LoadResult, load_feed_rows
from wattledger.operators.coverage import (
    add_backfill_window,
    get_distinct_timestamps,
    find_gaps,
)
from wattledger.operators.fetching import (
    EXTRACT_COLUMNS,
    fetch_generation,
    filter_monitored_rows,
    window_label,
)
from wattledger.rules import HISTORY_MODE, Rules
from wattledger.sources.scratch import materialize
from wattledger.sources.store import Store

_GAP_COLUMNS = ["gap_start", "gap_end"]


def _plan_windows(timeline: DataFrame, rules: Rules) -> DataFrame:
    windows = add_backfill_window(find_gaps(timeline, [], rules), rules)
    return windows.select(
        *_GAP_COLUMNS, "start_ts", "end_ts", F.lit(HISTORY_MODE).alias("fetch_mode")
    )


def backfill_store(store: Store, feed: DataFrame) -> LoadResult:
    """Fetch, clean and load one window per gap. The added readings include their ``gap_start``."""
    fetched = fetch_generation(
        feed, _plan_windows(store.production.read(), store.rules), store.rules
    )
    return load_feed_rows(store, fetched, "gap_start")


def _run_attempt(
    store: Store, windows: DataFrame, feed: DataFrame, tag: str
) -> DataFrame:
    """Fetch and save a set of windows, record the outcome of each, and return the saved rows."""
    usable_rows = filter_monitored_rows(feed, store.rules).filter(
        F.col("value").isNotNull()
    )
    rows = fetch_generation(usable_rows, windows, store.rules).select(*EXTRACT_COLUMNS)
    saved = store.extracts.append(rows, tag)
    fetch_counts = saved.groupBy("label").agg(
        F.count("*").alias("rows_fetched"), F.count_distinct("ts").alias("times_added")
    )
    attempts = (
        windows.select(window_label(store.rules), *_GAP_COLUMNS, "start_ts", "end_ts")
        .join(fetch_counts, "label", "left")
        .fillna(0)
        .withColumn("unfillable", F.col("rows_fetched") == 0)
    )
    store.backfill_attempts.append(attempts, tag)
    return saved


def _read_saved_rows(store: Store) -> DataFrame:
    """Read the feed rows saved by the recorded attempts of :func:`backfill_until_complete`."""
    successful_attempts = store.backfill_attempts.read().filter(~F.col("unfillable"))
    return store.extracts.read().join(successful_attempts, "label", "left_semi")


def backfill_until_complete(
    store: Store, readings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Download capped windows until every gap in ``readings`` is filled or found to be unfillable.

    Only monitored rows with a non-null value can fill a gap. Gaps are independent, so each
    iteration fetches the next window of every gap, and the longest gap determines the number of
    iterations. Attempts are recorded in the store and never repeated. Returns the attempts,
    numbered as if a sequential run had always processed the earliest open gap first.
    """
    timeline = materialize(get_distinct_timestamps(readings, _read_saved_rows(store)))
    while True:
        attempts = store.backfill_attempts.read()
        windows = materialize(
            _plan_windows(timeline, store.rules).join(
                attempts, _GAP_COLUMNS, "left_anti"
            )
        )
        digest = windows.agg(F.hex(F.bit_xor(F.xxhash64(*_GAP_COLUMNS)))).first()[0]
        if digest is None:
            break
        timeline = timeline.union(
            _run_attempt(store, windows, feed, f"backfill-{digest}").select("ts")
        )
    # Unpartitioned, as there are only a few attempts per day of history. A gap sorts before its sub-gaps.
    round_no = F.row_number().over(Window.orderBy("gap_start", F.desc("gap_end")))
    return attempts.select(round_no.alias("round_no"), "*").drop("label", *_GAP_COLUMNS)


def fill_all_holes(store: Store, feed: DataFrame) -> LoadResult:
    """Run :func:`backfill_until_complete` on the stored readings, and load the rows it saved."""
    backfill_until_complete(store, store.production.read(), feed)
    return load_feed_rows(store, _read_saved_rows(store))
