"""The hourly pipeline: fetch, clean, load and report. A run aborts at the first stage that fails."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.backlog import BATCH_BYTES, clean_and_load, filter_unloaded
from wattledger.jobs.downloads import complete_download, plan_download, make_run_tag
from wattledger.jobs.fetch import fetch_since_stored
from wattledger.jobs.files import write_raw_csv
from wattledger.jobs.load import LoadResult, load_feed_rows
from wattledger.jobs.report import ReportSubscription, publish_report
from wattledger.operators.extracts import RAW
from wattledger.rules import HISTORY_MODE, NORMAL_MODE
from wattledger.sources.archive import Archive
from wattledger.sources.scratch import materialize, temporary_scratch
from wattledger.sources.store import Store


def _publish_cycle_report(
    store: Store, added: LoadResult, audience: ReportSubscription, as_of: datetime
) -> DataFrame:
    value_sum = F.coalesce(F.sum("value"), F.lit(0.0))
    return publish_report(store, audience, as_of).select(
        added.units.agg(F.count("*")).scalar().alias("units_added"),
        added.readings.agg(F.count("*")).scalar().alias("readings_added"),
        added.readings.agg(value_sum).scalar().alias("added_value_sum"),
        "*",
    )


def run_cycle(
    store: Store, feed: DataFrame, audience: ReportSubscription, as_of: datetime
) -> DataFrame:
    """Load incrementally from the store's latest reading up to ``as_of``, and publish a report.

    Writes are tagged with ``as_of``, so a restart with the same value resumes from the saved
    extract rather than from a partially updated store. Returns the report with
    ``units_added``, ``readings_added`` and ``added_value_sum``.
    """
    tag = make_run_tag("cycle", as_of)
    with store.listed_once():
        with temporary_scratch(store.spark):
            added = load_feed_rows(
                store, fetch_since_stored(store, feed, as_of, tag), tag=tag
            )
        return _publish_cycle_report(store, added, audience, as_of)


@dataclass(frozen=True)
class FolderCycle:
    """The hourly pipeline for teams that keep raw and filtered CSV files between stages.

    If a run is interrupted at any stage, the next run, with the same or a later ``as_of``, ensures
    that every download is loaded.

    Attributes:
        folder: The folder that holds the extracts.
        earlier: A table of older raw extracts that are also part of the archive.
        catch_up: Load every raw extract that is not loaded yet, whichever job saved it. Otherwise a
            run loads only its own download, after finishing the previous run if it was interrupted.
        batch_bytes: The approximate size of each backlog batch to clean and load.
    """

    store: Store
    feed: DataFrame
    folder: str
    audience: ReportSubscription
    earlier: DataFrame | None = None
    catch_up: bool = True
    batch_bytes: int = BATCH_BYTES

    def run(self, as_of: datetime, mode: str = NORMAL_MODE) -> DataFrame:
        """Run once, and return one row with the columns of ``store.finished_run``.

        Normal mode fetches data published by ``as_of``, from the end of the latest download.
        History mode backfills the archive's earliest open gap. A finished run is not repeated.
        """
        return self._run(make_run_tag(mode, as_of), as_of, mode)

    def fill_holes(self, as_of: datetime) -> Iterator[DataFrame]:
        """Run in history mode until no open gap remains, and yield each result with its ``run_no``.

        A restart with the same ``as_of`` yields the stored results of finished runs, then resumes.
        """
        for run_no in count(1):
            tag = f"{make_run_tag(HISTORY_MODE, as_of)}-{run_no}"
            result = self._run(tag, as_of, HISTORY_MODE, needs_gap=run_no > 1)
            if result is None:
                return
            yield result.withColumn("run_no", F.lit(run_no))

    def _run(
        self, tag: str, as_of: datetime, mode: str, needs_gap: bool = False
    ) -> DataFrame | None:
        store = self.store
        archive = Archive(store.spark, RAW.suffix, self.folder, self.earlier)
        with store.listed_once(), temporary_scratch(store.spark):
            if not store.planned_download.has_tagged(tag):
                self._recover(archive)
                plan = plan_download(
                    store, archive, mode, as_of, as_of if mode == NORMAL_MODE else None
                )
                if needs_gap and not self._has_new_gap(plan := materialize(plan)):
                    return None
                store.planned_download.replace(plan, tag)
            if not store.finished_run.has_tagged(tag):
                self._finish(archive, tag, as_of)
            return store.finished_run.read_tagged(tag)

    def _has_new_gap(self, plan: DataFrame) -> bool:
        """Return whether a plan targets a gap.

        Raises ``RuntimeError`` if it repeats the previous run's gap, to prevent an infinite loop.
        """
        gap = F.when(F.col("gap_end").isNotNull(), F.struct("gap_start", "gap_end"))
        last_gap = self.store.planned_download.read().select(gap).scalar()
        planned_gap, is_repeated = plan.select(gap, gap == last_gap).first()
        if is_repeated:
            raise RuntimeError(
                f"The last download is missing from {self.folder}, or unreadable"
            )
        return planned_gap is not None

    def _recover(self, archive: Archive) -> None:
        """Recover an interrupted run. With ``catch_up``, only its download needs completing here."""
        last_plan = self.store.planned_download.last_write()
        if not last_plan or self.store.finished_run.has_tagged(last_plan.tag):
            return
        download = complete_download(self.store, self.feed, self.folder, last_plan.tag)
        if not self.catch_up:
            self._finish(
                archive, last_plan.tag, download.toArrow()["run_ts"][0].as_py()
            )

    def _finish(self, archive: Archive, tag: str, as_of: datetime) -> None:
        """Fetch, clean, load and report for the run planned under ``tag``."""
        store = self.store
        download = complete_download(store, self.feed, self.folder, tag)
        files_to_load = store.downloaded_files.read_tagged(tag).withColumn(
            "is_packed", F.lit(False)
        )
        if self.catch_up:
            other_files = archive.listing.join(
                files_to_load, ["file_name", "is_packed"], "left_anti"
            )
            files_to_load = filter_unloaded(
                store, files_to_load.unionByName(other_files)
            )
        if self.catch_up or store.downloaded_files.has_tagged(tag):
            clean_and_load(store, archive, files_to_load, tag, self.batch_bytes)

        added = LoadResult(store.units.read_run(tag), store.production.read_run(tag))
        window = download.select(
            F.struct("run_ts", "start_ts", "end_ts", "rows_fetched")
        ).scalar()
        result = _publish_cycle_report(store, added, self.audience, as_of).withColumn(
            "window", window
        )
        store.finished_run.replace(result.select("window.*", "*").drop("window"), tag)


def catch_up_through_files(
    store: Store, feed: DataFrame, folder: str, as_of: datetime
) -> None:
    """Fetch data since the latest stored reading into a folder; clean and load all pending files."""
    archive = Archive(store.spark, RAW.suffix, folder)
    with store.listed_once(), temporary_scratch(store.spark):
        write_raw_csv(fetch_since_stored(store, feed, as_of), folder, store.rules)
        clean_and_load(
            store,
            archive,
            filter_unloaded(store, archive.listing),
            make_run_tag("files", as_of),
        )
