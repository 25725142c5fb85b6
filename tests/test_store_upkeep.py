"""Store maintenance tests: the read cost of an hourly run must not grow with store history."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    parse_ts,
    delete_folders,
    contents,
    feed_row,
    create_df,
    rows,
    inject_write_failure,
    make_unit_row,
)
from wattledger import Store
from wattledger.jobs import maintenance, retention, status, storing
from wattledger.jobs.cycle import FolderCycle, run_cycle
from wattledger.jobs.report import ReportSubscription
from wattledger.sources import schemas, writes

NOW = parse_ts("2024-03-10 12:50")
READINGS = [
    (1, 1, parse_ts("2024-03-08"), 900.0),
    (2, 1, parse_ts("2024-03-09"), 300.0),
    (3, 2, parse_ts("2024-03-08"), 900.0),
    (4, 2, parse_ts("2024-03-09"), 300.0),
]


@pytest.fixture(autouse=True)
def two_units(spark, store):
    storing.import_units(
        store,
        create_df(
            spark,
            schemas.UNITS_SCHEMA,
            [make_unit_row(1, "A 1"), make_unit_row(2, "B 1")],
        ),
    )
    storing.import_readings(
        store, create_df(spark, schemas.PRODUCTION_SCHEMA, READINGS)
    )
    status.current_status(store)


@contextmanager
def second_arguments(module, *names):
    """Spy on the named functions of ``module`` and record the second argument of each call."""
    captured = []

    def make_spy(function):
        return lambda *args: captured.append(args[1]) or function(*args)

    with pytest.MonkeyPatch.context() as patch:
        for name in names:
            patch.setattr(module, name, make_spy(getattr(module, name)))
        yield captured


def refresh_status(store) -> tuple[list[int], list[tuple]]:
    """Refresh the unit status and return the processed reading IDs and the status rows."""
    with second_arguments(status, "advance_status") as batches:
        status_rows = rows(
            status.current_status(store), "unit_id", "readings", "last_above_ts"
        )
    return [
        reading_id
        for batch_df in batches
        for (reading_id,) in rows(batch_df, "reading_id")
    ], status_rows


def create_arrival_df(spark, unit_id: int, ts: str, value: float):
    return create_df(
        spark, schemas.ARRIVALS_SCHEMA, [(1, unit_id, parse_ts(ts), value, NOW)]
    )


def test_cycle_does_not_scan_historical_writes(spark, store):
    for table in (store.production, store.outbox, store.rejected_feed):
        for number in range(2, 2002):
            day = date(2023, 1, 1) + timedelta(hours=number)
            folder = Path(table.path, f"write={number:08d}-append.{day}.{day}-earlier")
            (folder / f"ts_date={day}").mkdir(parents=True)
            (folder / writes.SUCCESS_MARKER).touch()
    up_to_date_tag = store.unit_status.last_write().tag.replace("upto1", "upto2001")
    store.unit_status.replace(store.unit_status.read(), up_to_date_tag)

    feed_rows = [
        feed_row("A 1", "2024-03-09 23:00", 1.0),
        feed_row("A 1", "2024-03-10 12:00", 2.0),
        feed_row("B 1", "2024-03-10 12:00", -3.0, "Actual Consumption"),
    ]
    with second_arguments(writes, "exists", "paths_in") as accessed_paths:
        summary_df = run_cycle(
            store,
            create_df(spark, schemas.FEED_SCHEMA, feed_rows),
            ReportSubscription("A 1"),
            NOW,
        )
        maintenance.compact_closed_day(store, NOW)
    assert rows(summary_df, "readings_added", "stored_readings") == [(2, 6)]
    assert [path for path in accessed_paths if "-earlier" in path] == []
    assert store.production.last_write().kind == writes.COMPACT
    assert len(store.units.writes()) == 1


def test_compaction_and_noop_unit_update_do_not_reprocess_readings(spark, store):
    storing.append_arrivals(store, create_arrival_df(spark, 1, "2024-03-09 01:00", 1.0))
    delete_folders(maintenance.compact_store(store))
    storing.update_units(store, create_df(spark, schemas.UNIT_UPDATES_SCHEMA, []), NOW)
    assert refresh_status(store) == (
        [],
        [(1, 3, parse_ts("2024-03-09")), (2, 2, parse_ts("2024-03-09"))],
    )


def test_revision_or_capacity_change_recomputes_only_affected_unit(spark, store):
    storing.apply_revisions(store, create_arrival_df(spark, 1, "2024-03-09", 1.0))
    assert refresh_status(store) == (
        [1, 2],
        [(1, 2, parse_ts("2024-03-08")), (2, 2, parse_ts("2024-03-09"))],
    )
    update_df = create_df(
        spark, schemas.UNIT_UPDATES_SCHEMA, [(1, "B 1", NOW, None, None, None, 2000.0)]
    )
    storing.update_units(store, update_df, NOW)
    assert refresh_status(store) == (
        [3, 4],
        [(1, 2, parse_ts("2024-03-08")), (2, 2, parse_ts("2024-03-08"))],
    )


def test_status_includes_readings_compacted_before_refresh(spark, store):
    storing.append_arrivals(store, create_arrival_df(spark, 1, "2024-03-09 01:00", 1.0))
    store.production.compact()
    delete_folders(store.production.superseded())
    assert refresh_status(store)[1] == [
        (1, 3, parse_ts("2024-03-09")),
        (2, 2, parse_ts("2024-03-09")),
    ]


def test_append_if_absent_deduplicates_after_compaction(spark, store):
    messages = [
        (NOW, "fleet", "first"),
        (NOW, "fleet", "second"),
        (None, "fleet", "empty"),
    ]
    for batch in (messages[:1], messages):
        storing.append_if_absent(
            store.outbox, create_df(spark, schemas.OUTBOX_SCHEMA, batch), "report_ts"
        )
    store.outbox.compact()
    storing.append_if_absent(
        store.outbox, create_df(spark, schemas.OUTBOX_SCHEMA, messages), "report_ts"
    )
    assert (
        set(rows(store.outbox.read())) == set(messages)
        and len(store.outbox.writes()) == 3
    )


@pytest.mark.parametrize("through_files", [False, True])
def test_cycle_lists_each_table_once(spark, store, tmp_path, through_files):
    feed_df = create_df(
        spark, schemas.FEED_SCHEMA, [feed_row("C 1", "2024-03-10 12:00", 2.0)]
    )
    with second_arguments(writes, "paths_in") as listed_paths:
        if through_files:
            summary_df = FolderCycle(
                store, feed_df, f"{tmp_path}/files", ReportSubscription("A 1")
            ).run(NOW)
        else:
            summary_df = run_cycle(store, feed_df, ReportSubscription("A 1"), NOW)
    assert rows(summary_df, "units_added", "readings_added") == [(1, 1)]
    listing_counts = Counter(path for path in listed_paths if store.root in path)
    assert store.units.path in listing_counts and set(listing_counts.values()) == {1}


def test_retention_plan_lists_all_obsolete_files_after_reopening_store(spark, store):
    late_arrival_df = create_arrival_df(spark, 1, "2024-03-08 01:00", 1.0)
    with pytest.raises(Stopped):
        storing.append_arrivals(
            inject_write_failure(store, "production"), late_arrival_df
        )
    storing.append_arrivals(store, late_arrival_df)
    before = contents(store, "units", "production")
    reopened_store = Store(spark, store.root)
    live_file_count = sum(
        n
        for (n,) in rows(
            maintenance.compact_closed_dates(reopened_store), "files_after"
        )
    )

    def get_file_sizes() -> list[int]:
        return [
            file.stat().st_size
            for file in Path(store.production.path).rglob("*.parquet")
        ]

    plan_df = retention.plan_retention(reopened_store)
    sizes_before = get_file_sizes()
    _, folders, reasons, file_counts, byte_counts = zip(
        *rows(plan_df.filter("table_name = 'production'"))
    )
    assert folders[0].endswith("write=00000001-append/ts_date=2024-03-08")
    assert reasons == ("replaced", "abandoned", "replaced")
    delete_folders(folder for (folder,) in rows(plan_df, "folder"))
    assert (
        len(get_file_sizes()) == len(sizes_before) - sum(file_counts) == live_file_count
    )
    assert sum(get_file_sizes()) == sum(sizes_before) - sum(byte_counts)
    assert (
        contents(store, *before) == before
        and retention.list_deletable_folders(store) == []
    )
    assert refresh_status(store) == (
        [],
        [(1, 3, parse_ts("2024-03-09")), (2, 2, parse_ts("2024-03-09"))],
    )


def test_retention_leaves_one_write_per_table_for_closed_day(spark, store):
    run_times = ["2024-03-10 21:00", "2024-03-10 22:00", "2024-03-11 00:00"]
    feed_df = create_df(
        spark, schemas.FEED_SCHEMA, [feed_row("A 1", ts, 5.0) for ts in run_times]
    )
    for ts in run_times:
        run_cycle(store, feed_df, ReportSubscription("A 1"), parse_ts(ts))
        maintenance.compact_closed_day(store, parse_ts(ts))
    before = contents(store, "production", "outbox", "extracts", "unit_status")
    delete_folders(folder for _, folder, _ in retention.list_deletable_folders(store))
    assert [len(getattr(store, name).writes()) for name in before] == [3, 2, 1, 1]
    assert contents(store, *before) == before


def test_compacts_partial_day_after_outage_but_skips_day_with_late_reading(
    spark, store
):
    for hour_offset in range(5):
        messages = [
            (
                parse_ts("2024-03-09") + timedelta(hours=19 + hour_offset),
                "fleet",
                "report",
            )
        ]
        storing.append_if_absent(
            store.outbox, create_df(spark, schemas.OUTBOX_SCHEMA, messages), "report_ts"
        )
    reopened_store = Store(spark, store.root)
    for ts in ("2024-03-08 01:00", "2024-03-10 00:00"):
        storing.append_arrivals(reopened_store, create_arrival_df(spark, 1, ts, 1.0))
    before = contents(store, "production", "outbox")
    maintenance.compact_closed_day(reopened_store, parse_ts("2024-03-14"))
    assert len(store.outbox.superseded()) == 5 and store.production.superseded() == []
    assert contents(store, *before) == before


def test_logs_expire_by_date_and_readings_do_not(spark, store):
    messages = [
        (parse_ts("2024-03-08"), "fleet", "old"),
        (parse_ts("2024-03-09"), "fleet", "new"),
    ]
    storing.append_if_absent(
        store.outbox, create_df(spark, schemas.OUTBOX_SCHEMA, messages), "report_ts"
    )
    for _ in range(2):
        retention.expire_logs(store, keep_from=date(2024, 3, 9))
    [(table, folder, _)] = retention.list_deletable_folders(store)
    assert (table, folder.rpartition("/")[2]) == ("outbox", "ts_date=2024-03-08")
    delete_folders([folder])
    assert (
        rows(store.outbox.read()) == messages[1:]
        and store.production.read().count() == 4
    )
