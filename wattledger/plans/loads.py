"""Named queries that modify the unit register and readings, each on its own scratch copy."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs import load, storing
from wattledger.jobs.cycle import FolderCycle, catch_up_through_files, run_cycle
from wattledger.jobs.downloads import download_to_folder
from wattledger.jobs.maintenance import compact_closed_dates, describe_store
from wattledger.jobs.report import ReportSubscription
from wattledger.jobs.retention import plan_retention
from wattledger.operators import register
from wattledger.operators.cleaning import extract_unit_names
from wattledger.operators.extracts import FILTERED, RAW, parse_extracts
from wattledger.operators.fetching import filter_published_as_of
from wattledger.operators.joins import join_dimension
from wattledger.plans.common import (
    AS_OF,
    HIGHLIGHTED_UNIT,
    get_readings_from_files,
    create_scratch_store,
)
from wattledger.sources.inputs import read_archive, read_input, read_inputs
from wattledger.sources.low_state import read_distinct_names
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.store import Store
from wattledger.streaming.batches import replay_log
from wattledger.streaming.ingest import arrivals_stream

_HOUR = timedelta(hours=1)
_LOADED_COLUMNS = ("unit_id", "ts", "name", "value", "file_name")
_CYCLE_COLUMNS = (
    "units_added",
    "readings_added",
    "report_ts",
    "total_production",
    "load_factor",
    "low_count",
    "missing_count",
)


def _create_scratch_cycle(
    spark: SparkSession, data_dir: str, spotlight: str, catch_up: bool
) -> FolderCycle:
    """Create a cycle on scratch copies of the tables, seeding its archive with the raw extracts."""
    return FolderCycle(
        store=create_scratch_store(spark, data_dir, "units", "production"),
        feed=read_input(spark, data_dir, "feed"),
        folder=new_scratch_path(spark, "downloads"),
        audience=ReportSubscription(spotlight),
        earlier=read_archive(spark, data_dir, "raw_extracts"),
        catch_up=catch_up,
    )


def store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the unit register and history into a store and summarize each date partition."""
    return describe_store(create_scratch_store(spark, data_dir, "units", "production"))


def load_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the filtered extracts, registering new units, and return the inserted readings."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    files = read_archive(spark, data_dir, "filtered_extracts")
    return load.load_extracts(store, files, FILTERED).readings.select(*_LOADED_COLUMNS)


def load_extracts_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load filtered extracts keyed by wall-clock string to match a store that drops UTC offsets."""
    files = read_archive(spark, data_dir, "filtered_extracts")
    return load.load_by_wall_clock(create_scratch_store(spark), files)


def rebuild_store_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from the raw extracts alone and return its readings."""
    archive = read_archive(spark, data_dir, "raw_extracts")
    return load.load_extracts(
        create_scratch_store(spark), archive, RAW
    ).readings.select(*_LOADED_COLUMNS)


def register_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new monitored units found in the archive and return the updated register."""
    archive = read_archive(spark, data_dir, "raw_extracts")
    units, production = read_inputs(spark, data_dir, "units", "production")
    unregistered_names = register.find_unregistered_names(
        extract_unit_names(parse_extracts(archive, RAW)), units
    )
    new_units = register.build_new_units(unregistered_names, units, production)
    existing_units = units.withColumn("is_new", F.lit(False))
    all_units = existing_units.unionByName(new_units.withColumn("is_new", F.lit(True)))
    return create_scratch_store(spark).units.replace(all_units)


def merge_unit_updates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge manually maintained nominal capacities, sites and dates into the unit register."""
    tables = read_inputs(spark, data_dir, "units", "unit_updates", "production")
    return create_scratch_store(spark).units.replace(
        register.apply_unit_updates(*tables, as_of)
    )


def append_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the arrivals with first-write-wins deduplication and return all readings."""
    store = create_scratch_store(spark, data_dir, "production")
    storing.append_arrivals(store, read_input(spark, data_dir, "arrivals"))
    return store.production.read().select("unit_id", "ts", "value", "seq")


def upsert_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest arrival per unit and timestamp and return the inserts and updates."""
    store = create_scratch_store(spark, data_dir, "production")
    return storing.apply_revisions(store, read_input(spark, data_dir, "arrivals"))


def refresh_unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit status table from the history, then update it incrementally from arrivals."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    storing.current_status(store)
    storing.append_arrivals(store, read_input(spark, data_dir, "arrivals"))
    return storing.current_status(store).drop("last_reading_id")


def hourly_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Run one hourly cycle end to end: fetch, clean, load and report."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    result = run_cycle(
        store, read_input(spark, data_dir, "feed"), ReportSubscription(spotlight), as_of
    )
    return result.select(*_CYCLE_COLUMNS)


def folder_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Run two hourly CSV-based cycles, with the second resuming from the first one's download."""
    cycle = _create_scratch_cycle(spark, data_dir, spotlight, catch_up=False)
    runs = cycle.run(as_of - _HOUR).unionByName(cycle.run(as_of))
    return runs.select("run_ts", "start_ts", "rows_fetched", *_CYCLE_COLUMNS)


def history_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Backfill via CSV files in history mode, one window per run, until no open gaps remain."""
    cycle = _create_scratch_cycle(spark, data_dir, spotlight, catch_up=False)
    runs = reduce(DataFrame.union, cycle.fill_holes(as_of))
    return runs.select("run_no", *runs.drop("run_no", "run_ts", "message").columns)


def catch_up_cycle_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Return the readings a cycle loads when the archive and prior download were never loaded."""
    cycle = _create_scratch_cycle(spark, data_dir, spotlight, catch_up=True)
    store = Store(spark, cycle.store.root)
    interrupted_at = as_of - _HOUR
    feed_snapshot = filter_published_as_of(cycle.feed, interrupted_at)
    download_to_folder(
        store, feed_snapshot, cycle.folder, interrupted_at, cycle.earlier
    )
    interrupted_run_files = store.downloaded_files.read().selectExpr(
        "file_name", "'stopped_run' AS source"
    )
    cycle.run(as_of)
    current_run_files = store.downloaded_files.read_tagged(
        store.finished_run.last_write().tag
    )
    file_sources = interrupted_run_files.union(
        current_run_files.selectExpr("file_name", "'own_run'")
    )
    readings = join_dimension(
        get_readings_from_files(store), file_sources, "file_name", "left"
    )
    return readings.fillna("archive", "source").select(
        "name", "ts", "unit_id", "value", "source"
    )


def change_report_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run three hourly cycles that publish only low-output state changes and return the outbox."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    feed, state_files = read_inputs(spark, data_dir, "feed", "low_state_files")
    store.low_set.save(read_distinct_names(state_files))
    subscription = ReportSubscription(HIGHLIGHTED_UNIT, changes_only=True)
    for run_ts in (as_of - 2 * _HOUR, as_of - _HOUR, as_of):
        run_cycle(store, filter_published_as_of(feed, run_ts), subscription, run_ts)
    return store.change_outbox.read().drop("channel")


def compact_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrivals in batches, then compact the small files in each closed date partition."""
    store = create_scratch_store(spark, data_dir, "production")
    replay_log(
        read_input(spark, data_dir, "arrivals"), "seq", partial(arrivals_stream, store)
    )
    return compact_closed_dates(store).select(
        "ts_date",
        "closed",
        "readings",
        "unit_count",
        "value_sum",
        "files_before",
        "files_after",
    )


def store_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store loaded by a previous run and list the directories eligible for deletion."""
    previous_run_store = create_scratch_store(spark, data_dir, "production")
    storing.append_arrivals(previous_run_store, read_input(spark, data_dir, "arrivals"))
    store = Store(spark, previous_run_store.root)
    compact_closed_dates(store)
    relative_path = F.regexp_extract("folder", "/(write=[^/]*(?:/[^/]*)?)$", 1)
    return plan_retention(store).withColumn("folder", relative_path)


def load_through_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fetch new data into raw CSV files, clean and load them, and return the inserted readings."""
    store = create_scratch_store(spark, data_dir, "units", "production")
    feed = read_input(spark, data_dir, "feed")
    download_dir = new_scratch_path(spark, "downloads")
    catch_up_through_files(store, feed, download_dir, as_of)
    return get_readings_from_files(store).select("name", "ts", "value")
