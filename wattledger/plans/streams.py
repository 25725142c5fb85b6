"""Named queries that replay an input table through a streaming job and return the job's result."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.times import timestamp_literal, utc_date
from wattledger.jobs.fetch import fetch_since_stored
from wattledger.jobs.files import write_raw_csv
from wattledger.jobs.maintenance import PeriodicMaintenance
from wattledger.jobs.report import ReportSubscription, publish_report
from wattledger.plans.common import (
    AS_OF,
    HIGHLIGHTED_UNIT,
    get_readings_from_files,
    create_scratch_store,
)
from wattledger.rules import Rules
from wattledger.sources.inputs import read_archive, read_input
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.store import Store
from wattledger.streaming import ingest, monitors
from wattledger.streaming.batches import StreamConfig, replay_log


def _run_job_on_arrivals(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *copies: str
) -> Store:
    """Seed a scratch store with ``copies``, replay all arrivals through ``job``, return the store."""
    store = create_scratch_store(spark, data_dir, *copies)
    replay_log(read_input(spark, data_dir, "arrivals"), "seq", partial(job, store))
    return store


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load raw extracts as they arrive, and return the inserted readings."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    archive = read_archive(spark, data_dir, "raw_extracts")
    replay_log(archive, "modified_at", partial(ingest.ingest_stream, store))
    return get_readings_from_files(store)


def ingest_folder_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream a download from dated folders, today's files first, and return the new readings."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    download = fetch_since_stored(store, read_input(spark, data_dir, "feed"), as_of)
    folder = new_scratch_path(spark, "landing")
    config = StreamConfig(new_scratch_path(spark, "progress"))
    is_today = utc_date("ts") == utc_date(timestamp_literal(as_of))
    for date_filter in (is_today, ~is_today):
        write_raw_csv(download.filter(date_filter), folder, Rules(dated_folders=True))
        ingest.ingest_folder(store, folder, config).awaitTermination()
    return get_readings_from_files(store).select("name", "ts", "value")


def compacting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arrivals with inline compaction and cleanup, and return the stored readings."""
    store = create_scratch_store(spark, data_dir, "production")
    maintenance = PeriodicMaintenance(store, every=timedelta(0))

    def start_query(arrivals: DataFrame, config: StreamConfig) -> StreamingQuery:
        return ingest.arrivals_stream(
            store, arrivals, replace(config, upkeep=maintenance)
        )

    replay_log(read_input(spark, data_dir, "arrivals"), "seq", start_query)
    return store.production.read().select("unit_id", "ts", "value", "seq")


def report_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Publish a fleet report after every batch of arrivals, and return the last one."""
    subscription = ReportSubscription(spotlight)
    job = partial(ingest.report_stream, audience=subscription, as_of=as_of)
    store = _run_job_on_arrivals(spark, data_dir, job, "units", "production")
    # The outbox already has this report, so publishing it again only returns its metrics.
    return publish_report(store, subscription, as_of).select(
        "report_ts",
        "stored_readings",
        "total_production",
        "load_factor",
        "spotlight_mw",
        "low_count",
        "missing_count",
        "message",
    )


def low_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a unit drops to low output or recovers."""
    return _run_job_on_arrivals(
        spark, data_dir, monitors.low_state_stream, "units"
    ).low_alerts.read()


def silent_units_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units whose readings are missing or stale relative to the rest of the fleet."""
    store = _run_job_on_arrivals(spark, data_dir, monitors.silent_units_stream, "units")
    return store.silent_units.read()


def hourly_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's hourly output, handling duplicates, revisions and backfills."""
    return _run_job_on_arrivals(
        spark, data_dir, monitors.hourly_output_stream
    ).hourly_output.read()


def coverage_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's contiguous coverage intervals, merged when a late reading fills a gap."""
    return _run_job_on_arrivals(
        spark, data_dir, monitors.coverage_stream
    ).stretches.read()


def feed_lateness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row counts and publication delay by country and hour."""
    store = create_scratch_store(spark)
    feed = read_input(spark, data_dir, "feed")
    timings = feed.select("country", "ts", "value", "published_at")
    replay_log(timings, "published_at", partial(monitors.feed_lateness_stream, store))
    return store.feed_lateness.read()
