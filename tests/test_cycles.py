"""Recovery tests for hourly runs that fail at any stage and restart at the same or a later time."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    delete_folders,
    feed_row,
    check_concurrently,
    create_df,
    rows,
    inject_write_failure,
    make_unit_row,
)
from tests.test_archive import HOUR, MIDNIGHT, SECOND, write_file_with_mtime, raw_text
from wattledger import Store
from wattledger.jobs.backlog import read_pending_files, filter_unloaded
from wattledger.jobs.cycle import FolderCycle, run_cycle
from wattledger.jobs.files import clean_extracts
from wattledger.jobs.load import load_extracts
from wattledger.jobs.maintenance import compact_store
from wattledger.jobs.report import ReportSubscription
from wattledger.jobs.storing import import_units
from wattledger.operators.extracts import FILTERED, RAW
from wattledger.sources import schemas
from wattledger.sources.files import list_folder
from wattledger.sources.low_state import read_low_state
from wattledger.sources.writes import SUCCESS_MARKER


def hourly_feed(spark, values: dict[int, float]):
    feed_rows = [
        feed_row("A 1", str(MIDNIGHT + hour * HOUR), mw) for hour, mw in values.items()
    ]
    return create_df(spark, schemas.FEED_SCHEMA, feed_rows)


def readings(store: Store) -> dict[int, float]:
    stored_rows = rows(store.production.read(), "ts", "value")
    assert len(dict(stored_rows)) == len(stored_rows)
    return {(ts - MIDNIGHT) // HOUR: value for ts, value in stored_rows}


def with_write_failure(cycle: FolderCycle, table: str) -> FolderCycle:
    return replace(cycle, store=inject_write_failure(cycle.store, table))


@pytest.fixture
def new_cycle(spark, tmp_path):
    def build(name: str, values: dict[int, float], **options) -> FolderCycle:
        store = Store(spark, f"{tmp_path}/{name}/store")
        folder = f"{tmp_path}/{name}/files"
        import_units(
            store, create_df(spark, schemas.UNITS_SCHEMA, [make_unit_row(1, "A 1")])
        )
        return FolderCycle(
            store,
            hourly_feed(spark, values),
            folder,
            ReportSubscription("A 1"),
            **options,
        )

    return build


def test_later_run_recovers_all_data_after_failure_at_any_stage(new_cycle):
    values = {0: 1.0, 1: 2.0, 2: 3.0}

    def check(case):
        table, catch_up = case
        cycle = new_cycle(f"{table}-{catch_up}", values, catch_up=catch_up)
        with pytest.raises(Stopped):
            with_write_failure(cycle, table).run(MIDNIGHT + HOUR)
        assert rows(cycle.run(MIDNIGHT + 5 * HOUR), "rows_fetched") == [(1,)]
        assert readings(cycle.store) == values
        report_hours = [
            ts.hour for (ts,) in rows(cycle.store.outbox.read(), "report_ts")
        ]
        assert report_hours == ([2] if catch_up else [1, 2])

    stages = ("downloaded_files", "production", "outbox")
    cases = [(table, catch_up) for table in stages for catch_up in (False, True)]
    check_concurrently(
        [*cases, ("file_statuses", True), ("finished_run", False)], check
    )


def test_backlog_loads_in_raw_file_order_even_without_new_download(new_cycle):
    cycle = new_cycle("backlog", {}, batch_bytes=250_000)
    folder, store = Path(cycle.folder), cycle.store
    write_file_with_mtime(folder / "z_output.csv", raw_text(0, value=1.0), 1)
    write_file_with_mtime(folder / "a_output.csv", raw_text(0, 1, value=2.0), 2)
    write_file_with_mtime(folder / "a_output2_output.csv", raw_text(1, 2, value=3.0), 2)
    write_file_with_mtime(folder / "broken_output.csv", raw_text(9) + "soon,1\n", 3)
    write_file_with_mtime(
        folder / "2024/b_output.csv", raw_text(2, 3, value=4.0) + f"{MIDNIGHT},n/e\n", 4
    )
    with pytest.raises(Stopped):
        with_write_failure(cycle, "file_statuses").run(MIDNIGHT)
    write_file_with_mtime(folder / "_meanwhile_output.csv", raw_text(4, value=5.0), 2)
    assert rows(cycle.run(MIDNIGHT), "rows_fetched", "readings_added") == [(0, 5)]
    assert readings(store) == {0: 1.0, 1: 2.0, 2: 3.0, 3: 4.0, 4: 5.0}
    assert rows(store.rejected_cells.read(), "file_name", "cell") == [
        ("2024/b_output.csv", "n/e")
    ]
    rejected_files_df = store.file_statuses.read().filter("status <> 'ok'")
    assert rows(rejected_files_df, "file_name", "status") == [
        ("broken_output.csv", "bad_time")
    ]

    cleaned_mtimes = {
        path: path.stat().st_mtime_ns for path in folder.rglob("*_filtered.csv")
    }
    assert rows(cycle.run(MIDNIGHT + HOUR), "readings_added") == [(0,)]
    assert len(cleaned_mtimes) == 5 and cleaned_mtimes == {
        path: path.stat().st_mtime_ns for path in cleaned_mtimes
    }
    assert read_pending_files(store, cycle.folder, FILTERED).isEmpty()


def test_restart_loads_file_that_was_locked_during_failed_run(spark, new_cycle):
    def create_archive_df(text: str | None):
        files = [
            ("a_output.csv", MIDNIGHT, text),
            ("b_output.csv", MIDNIGHT, raw_text(1)),
        ]
        return create_df(spark, schemas.FILES_SCHEMA, files)

    cycle = new_cycle("locked", {}, earlier=create_archive_df(None))
    with pytest.raises(Stopped):
        with_write_failure(cycle, "file_statuses").run(MIDNIGHT)
    replace(cycle, earlier=create_archive_df(raw_text(0))).run(MIDNIGHT)
    assert readings(cycle.store) == {0: 1.0, 1: 1.0}


def test_separately_cleaned_file_stays_pending_until_filtered_file_is_loaded(
    store, tmp_path
):
    write_file_with_mtime(tmp_path / "files/a_output.csv", raw_text(0), 1)
    folder = f"{tmp_path}/files"
    listing_df = list_folder(store.spark, folder, RAW.suffix)
    clean_extracts(store, read_pending_files(store, folder, RAW), folder)
    assert filter_unloaded(store, listing_df).count() == 1
    load_extracts(store, read_pending_files(store, folder, FILTERED), FILTERED)
    assert filter_unloaded(store, listing_df).isEmpty()


def test_history_runs_skip_unfillable_gap_and_resume_after_failure(new_cycle):
    def check(table: str):
        cycle = new_cycle(table, {8: 1.0}, catch_up=False)
        write_file_with_mtime(
            Path(cycle.folder, "old_output.csv"), raw_text(0, 5, 10), 1
        )
        with pytest.raises(Stopped):
            list(with_write_failure(cycle, table).fill_holes(MIDNIGHT))
        runs = [
            rows(run, "start_ts", "readings_added")
            for run in cycle.fill_holes(MIDNIGHT)
        ]
        assert runs == [[(MIDNIGHT + SECOND, 0)], [(MIDNIGHT + 5 * HOUR + SECOND, 1)]]
        assert rows(cycle.run(MIDNIGHT + HOUR, "HIST"), "end_ts", "rows_fetched") == [
            (None, 0)
        ]
        assert rows(cycle.store.unfillable_gaps.read()) == [
            (MIDNIGHT, MIDNIGHT + 5 * HOUR)
        ]
        assert readings(cycle.store) == {8: 1.0}
        assert rows(cycle.store.outbox.read(), "report_ts") == [
            (None,),
            (MIDNIGHT + 8 * HOUR,),
        ]

    check_concurrently(
        ["planned_download", "saved_download", "downloaded_files", "file_statuses"],
        check,
    )


def test_changes_are_published_exactly_once_after_failure_at_any_stage(new_cycle):
    subscription = ReportSubscription("A 1", "alerts", changes_only=True)

    def check(failing_stage: str):
        cycle = new_cycle(failing_stage, {0: 5.0, 1: 900.0, 2: 950.0})
        store = cycle.store
        write_file_with_mtime(Path(store.low_state, "seed.json"), '["GONE 1"]', 1)
        if failing_stage == "low_state":
            run_cycle(store, cycle.feed, subscription, MIDNIGHT)
            next(Path(store.low_state).glob(f"*/{SUCCESS_MARKER}")).unlink()
        else:
            with pytest.raises(Stopped):
                run_cycle(
                    inject_write_failure(store, failing_stage),
                    cycle.feed,
                    subscription,
                    MIDNIGHT,
                )
            run_cycle(store, cycle.feed, subscription, MIDNIGHT)
        run_cycle(store, cycle.feed, subscription, MIDNIGHT + HOUR)
        delete_folders(compact_store(store))
        run_cycle(store, cycle.feed, subscription, MIDNIGHT + 2 * HOUR)
        published_df = store.change_outbox.read().filter("channel = 'alerts'")
        assert rows(published_df, "run_ts", "message") == [
            (MIDNIGHT, "A 1: entered (5.0 MW, read at 2024-01-01T00:00:00 UTC)"),
            (MIDNIGHT, "GONE 1: recovered (N/A MW, read at N/A UTC)"),
            (
                MIDNIGHT + HOUR,
                "A 1: recovered (900.0 MW, read at 2024-01-01T01:00:00 UTC)",
            ),
        ]
        assert len(store.change_outbox.writes()) == 1 and not store.outbox.writes()
        assert rows(read_low_state(store.spark, store.low_state)) == []

    check_concurrently(["production", "change_outbox", "low_state"], check)
