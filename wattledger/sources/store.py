"""Persistent storage for all tables maintained by the jobs, under one root folder."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources import schemas
from wattledger.sources.low_state import LowStateStore
from wattledger.sources.table import Table


class Store:
    """The tables and business rules for one fleet. Tables are created on first write.

    Attributes:
        units: The unit registry, one row per unit.
        production: Readings, one per unit and timestamp, partitioned by UTC date.
        unit_status: Per-unit summary that lets loads and reports avoid a full history scan.
        wall_clock_readings: Readings keyed by wall-clock string instead of by instant.
        extracts: Downloads from the feed, partitioned by label.
        requested_extracts: On-demand downloads, partitioned by request and label.
        archive_catalog: Time intervals covered by each raw extract in the archive.
        unfillable_gaps: Archive gaps for which a download returned no data.
        backfill_attempts: Every attempted backfill window and its result.
        file_statuses: Why each file was accepted or rejected, and which job consumed it.
        rejected_cells: Non-numeric extract cells.
        rejected_feed: Consumption values that were already signed in the feed.
        unusable_arrivals: Arrivals missing a unit, timestamp or value.
        implausible_readings: Readings flagged by the latest audit.
        coverage_sketches: Daily sketches of the distinct units and readings in the feed.
        outbox: Reports pending delivery.
        change_outbox: Per-unit low-output and recovery notifications pending delivery.
        low_changes: Units that entered or left the low-output set.
        low_state: The folder of JSON files that hold the last reported ``low_set``.
        retention_plan: Folders eligible for deletion as of the latest retention plan.

    A CSV folder run checkpoints its progress in these tables, overwriting the previous run's:
        planned_download: The download window, recorded before any file is written.
        downloaded_files: The files written by the run.
        saved_download: The download window and its results, recorded once they are all persisted.
        finished_run: The run's outcome, recorded once its report is published.

    The streaming jobs maintain the remaining tables:
        low_alerts: Each drop below the low-output threshold and each recovery.
        low_alert_state: Each unit's latest event time and whether its output was low then.
        silent_units: Units that have stopped reporting.
        hourly_output: Hourly fleet output, aggregated from ``hourly_output_counted``.
        stretches: Each unit's contiguous intervals in ``stretches_counted``, partitioned by end date.
        feed_lateness: Feed volume and delay by country and hour.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.rules = rules

        def make_table(name: str, schema: str, *partition_by: str) -> Table:
            return Table(spark, f"{self.root}/{name}", schema, partition_by)

        self.units = make_table("units", schemas.UNITS_SCHEMA)
        self.production = make_table(
            "production", schemas.STORED_READINGS_SCHEMA, "ts_date"
        )
        self.unit_status = make_table("unit_status", schemas.UNIT_STATUS_SCHEMA)
        self.wall_clock_readings = make_table(
            "wall_clock", schemas.WALL_CLOCK_READINGS_SCHEMA, "ts_date"
        )

        self.extracts = make_table("extracts", schemas.EXTRACT_SCHEMA, "label")
        self.requested_extracts = make_table(
            "requested", schemas.REQUESTED_EXTRACT_SCHEMA, "request_id", "label"
        )
        self.archive_catalog = make_table(
            "archive_catalog", schemas.ARCHIVE_CATALOG_SCHEMA
        )
        self.unfillable_gaps = make_table("unfillable_gaps", schemas.GAPS_SCHEMA)
        self.backfill_attempts = make_table(
            "backfill_attempts", schemas.BACKFILL_ATTEMPTS_SCHEMA
        )

        self.planned_download = make_table(
            "planned_download", schemas.DOWNLOAD_WINDOW_SCHEMA
        )
        self.downloaded_files = make_table(
            "downloaded_files", schemas.FILE_LISTING_SCHEMA
        )
        self.saved_download = make_table("saved_download", schemas.DOWNLOAD_SCHEMA)
        self.finished_run = make_table("finished_run", schemas.FOLDER_RUN_SCHEMA)

        self.file_statuses = make_table("file_statuses", schemas.FILE_STATUSES_SCHEMA)
        self.rejected_cells = make_table(
            "rejected_cells", schemas.REJECTED_CELLS_SCHEMA, "ts_date"
        )
        self.rejected_feed = make_table(
            "rejected_feed", schemas.REJECTED_FEED_SCHEMA, "ts_date"
        )
        self.unusable_arrivals = make_table(
            "unusable_arrivals", schemas.ARRIVALS_SCHEMA, "ts_date"
        )
        self.implausible_readings = make_table(
            "implausible_readings", schemas.IMPLAUSIBLE_READINGS_SCHEMA
        )
        self.coverage_sketches = make_table(
            "coverage_sketches", schemas.COVERAGE_SKETCHES_SCHEMA
        )

        self.outbox = make_table("outbox", schemas.OUTBOX_SCHEMA, "ts_date")
        self.change_outbox = make_table(
            "change_outbox", schemas.CHANGE_OUTBOX_SCHEMA, "ts_date"
        )
        self.low_changes = make_table("low_changes", schemas.LOW_CHANGES_SCHEMA)
        self.low_state = f"{self.root}/low_state"
        self.low_set = LowStateStore(spark, self.low_state)
        self.retention_plan = make_table(
            "retention_plan", schemas.RETENTION_PLAN_SCHEMA
        )

        self.low_alerts = make_table("low_alerts", schemas.LOW_ALERTS_SCHEMA)
        self.low_alert_state = make_table(
            "low_alert_state", schemas.LOW_ALERT_STATE_SCHEMA
        )
        self.silent_units = make_table("silent_units", schemas.SILENT_UNITS_SCHEMA)
        self.hourly_output = make_table("hourly_output", schemas.HOURLY_OUTPUT_SCHEMA)
        self.hourly_output_counted = make_table(
            "hourly_counted", schemas.COUNTED_READINGS_SCHEMA, "ts_date"
        )
        self.stretches = make_table(
            "stretches", schemas.READING_SESSIONS_SCHEMA, "ts_date"
        )
        self.stretches_counted = make_table(
            "stretches_counted", schemas.COUNTED_READINGS_SCHEMA, "ts_date"
        )
        self.feed_lateness = make_table("feed_lateness", schemas.FEED_LATENESS_SCHEMA)

    def tables(self) -> list[Table]:
        """Return all tables, including those not yet written."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache each table's file listing from its first use until the block exits."""
        with ExitStack() as stack:
            for table in (*self.tables(), self.low_set):
                stack.enter_context(table.folder.listed_once())
            yield
