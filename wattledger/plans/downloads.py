"""Named queries that detect missing data and fetch it from the feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import backfill, fetch
from wattledger.jobs.downloads import download_to_folder
from wattledger.jobs.files import read_generation_csv
from wattledger.operators import coverage
from wattledger.operators.wide import get_raw_series_values
from wattledger.plans.common import AS_OF, create_scratch_store
from wattledger.rules import HISTORY_MODE, NORMAL_MODE
from wattledger.sources.inputs import read_archive, read_input, read_inputs
from wattledger.sources.scratch import new_scratch_path


def fetch_history_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fetch data for the first gap in the download archive and save it as an extract."""
    archive = read_archive(spark, data_dir, "raw_extracts")
    feed = read_input(spark, data_dir, "feed")
    return fetch.fetch_next(
        create_scratch_store(spark), archive, feed, HISTORY_MODE, as_of
    )


def fetch_resume_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fetch data from the end of the latest download up to ``as_of`` and save it as an extract."""
    archive, feed = read_inputs(spark, data_dir, "raw_extracts", "feed")
    return fetch.fetch_next(
        create_scratch_store(spark), archive, feed, NORMAL_MODE, as_of
    )


def download_to_folder_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the next download into a folder as raw CSV extracts, and read the new files back."""
    archive, feed = read_inputs(spark, data_dir, "raw_extracts", "feed")
    folder = new_scratch_path(spark, "downloads")
    download_to_folder(create_scratch_store(spark), feed, folder, as_of, archive)
    values = get_raw_series_values(read_generation_csv(spark, folder))
    return values.withColumnRenamed("monitored", "nuclear")


def fetch_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all download requests in one pass over the feed and return the status of each."""
    requests, feed = read_inputs(spark, data_dir, "fetch_requests", "feed")
    return fetch.fetch_requests(create_scratch_store(spark), requests, feed)


def timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fleet-wide gap in the stored history with its fetch window."""
    return coverage.find_timeline_gaps(read_input(spark, data_dir, "production"))


def _read_known_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_timestamps = fetch.scan_timestamps(
        read_archive(spark, data_dir, "raw_extracts")
    )
    return coverage.get_distinct_timestamps(
        archive_timestamps, read_input(spark, data_dir, "production")
    )


def first_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest gap that neither the download archive nor the stored history covers."""
    return coverage.get_first_gap(
        coverage.find_gaps(_read_known_timestamps(spark, data_dir), [])
    )


def next_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan the next fleet-wide fetch window per mode from the archive and the stored history."""
    timeline_summary = coverage.summarize_timeline(
        _read_known_timestamps(spark, data_dir), []
    )
    return coverage.plan_fetch_windows(timeline_summary, as_of)


def next_fetch_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan each unit's next history and normal fetch windows: bootstrap, fill a gap, or resume."""
    return coverage.plan_unit_fetch_windows(
        *read_inputs(spark, data_dir, "production", "units"), as_of
    )


def backfill_store_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one window from the feed for each fleet-wide gap and return the added readings."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    added = backfill.backfill_store(store, read_input(spark, data_dir, "feed"))
    return added.readings.select("name", "ts", "unit_id", "value", "gap_start")


def backfill_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill until every gap is filled or found to be unfillable, and return the attempts."""
    production, feed = read_inputs(spark, data_dir, "production", "feed")
    return backfill.backfill_until_complete(
        create_scratch_store(spark), production, feed
    )
