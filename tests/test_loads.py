"""Loads are incremental and idempotent, and recover from a write failure at any table."""

from datetime import date

import pytest

from tests.examples import FILTERED_TEXT, RAW_TEXT
from tests.support import (
    Stopped,
    parse_ts,
    contents,
    feed_row,
    check_concurrently,
    create_df,
    rows,
    inject_write_failure,
    make_unit_row,
)
from wattledger import Store
from wattledger.jobs import load, storing
from wattledger.jobs.backfill import backfill_store
from wattledger.jobs.cycle import FolderCycle, run_cycle
from wattledger.jobs.report import ReportSubscription
from wattledger.jobs.status import current_status
from wattledger.operators.extracts import FILTERED, RAW
from wattledger.sources import schemas

BEFORE_DST_CHANGE = parse_ts("2024-10-27 01:00+02:00")
FIRST_TWO = parse_ts("2024-10-27 02:00+02:00")
SECOND_TWO = parse_ts("2024-10-27 02:00+01:00")
NOW = parse_ts("2024-10-27 12:50")
STORED_READINGS = [
    (5, 1, BEFORE_DST_CHANGE, None),
    (9, 1, parse_ts("2024-10-20"), 700.0),
    (7, 40, BEFORE_DST_CHANGE, 1.0),
]
ARRIVALS = [
    (1, 1, FIRST_TWO, None, NOW),
    (2, 1, FIRST_TWO, 10.0, NOW),
    (2, 1, FIRST_TWO, 10.0, NOW),
    (3, 1, BEFORE_DST_CHANGE, 20.0, NOW),
    (4, 1, FIRST_TWO, 30.0, NOW),
    (5, 1, parse_ts("2024-09-01"), 900.0, NOW),
]


@pytest.fixture
def new_store(spark, tmp_path):
    """Return a factory for stores seeded with one unit, its two readings and an orphan reading."""

    def create_store(name: str = "store") -> Store:
        store = Store(spark, str(tmp_path / name))
        storing.import_units(
            store, create_df(spark, schemas.UNITS_SCHEMA, [make_unit_row(1, "BETA 1")])
        )
        storing.import_readings(
            store, create_df(spark, schemas.PRODUCTION_SCHEMA, STORED_READINGS)
        )
        return store

    return create_store


def create_archive_df(spark, name, text):
    return create_df(spark, schemas.FILES_SCHEMA, [(name, NOW, text)])


def check_restarts(new_store, job, *tables):
    """Assert that reruns and retries match a single clean run, and return the table contents.

    The job is run once, run twice, and retried after a write failure at each of ``tables``.
    """

    def run_scenario(scenario):
        store = new_store(scenario)
        if scenario in tables:
            with pytest.raises(Stopped):
                job(inject_write_failure(store, scenario))
        for _ in range(2 if scenario == "twice" else 1):
            job(store)
        return contents(store, *tables)

    baseline, *reruns = check_concurrently(["once", "twice", *tables], run_scenario)
    assert reruns == [baseline] * len(reruns)
    reading_ids = [row[0] for row in baseline["production"]]
    assert len(reading_ids) == len(set(reading_ids))
    return baseline


def test_load_extracts_is_idempotent(spark, new_store):
    files_df = create_archive_df(spark, "a_output.csv", RAW_TEXT)
    tables = check_restarts(
        new_store,
        lambda store: load.load_extracts(store, files_df, RAW),
        *("units", "production", "rejected_cells", "file_statuses"),
    )
    placeholders = ("Unknown", "Unknown", date(2023, 1, 1), "{}", None)
    new_units = [(41, "ALPHA 1"), (42, "DELTA 1"), (43, "GAMMA 1")]
    assert tables["units"] == [
        make_unit_row(1, "BETA 1"),
        *(unit + placeholders for unit in new_units),
    ]
    assert [row[:4] for row in tables["production"][:3]] == sorted(STORED_READINGS)
    assert sorted(row[1:4] for row in tables["production"][3:]) == [
        (1, FIRST_TWO, 905.0),
        (1, SECOND_TWO, 910.0),
        (41, BEFORE_DST_CHANGE, -12.0),
        (41, FIRST_TWO, 0.0),
        (41, SECOND_TWO, 100.0),
        (43, BEFORE_DST_CHANGE, -5.0),
        (43, SECOND_TWO, -6.0),
    ]
    assert [row[-1] for row in tables["rejected_cells"]] == ["bad", "--7.0"]


def test_load_extracts_ignores_revised_file(spark, store):
    load.load_extracts(
        store, create_archive_df(spark, "a_filtered.csv", FILTERED_TEXT), FILTERED
    )
    revised_df = create_archive_df(
        spark, "b_filtered.csv", FILTERED_TEXT.replace("900.0", "1.0")
    )
    assert [
        rows(added_df) for added_df in load.load_extracts(store, revised_df, FILTERED)
    ] == [[], []]
    assert rows(store.units.read(), "unit_id") == [(1,), (2,), (3,), (4,)]


def test_wall_clock_load_drops_and_reports_repeated_dst_hour(spark, store):
    files_df = create_archive_df(spark, "a_filtered.csv", FILTERED_TEXT)
    added_rows = rows(load.load_by_wall_clock(store, files_df))
    assert len(added_rows) == 6
    assert ("BETA 1", "2024-10-27T02:00:00", 905.0, 1, 2) in added_rows
    assert rows(load.load_by_wall_clock(store, files_df)) == []


def test_append_arrivals_is_idempotent(spark, new_store):
    arrivals_df = create_df(spark, schemas.ARRIVALS_SCHEMA, ARRIVALS)
    tables = check_restarts(
        new_store,
        lambda store: storing.append_arrivals(store, arrivals_df),
        *("production", "unusable_arrivals"),
    )
    assert [row[3] for row in tables["production"]] == [None, 1.0, 700.0, 900.0, 10.0]
    assert tables["unusable_arrivals"] == ARRIVALS[:1]


def test_revisions_preserve_reading_ids_and_unaffected_rows(spark, new_store):
    arrivals_df = create_df(spark, schemas.ARRIVALS_SCHEMA, ARRIVALS)
    tables = check_restarts(
        new_store,
        lambda store: storing.apply_revisions(store, arrivals_df),
        "production",
    )
    values = [(row[0], row[3]) for row in tables["production"]]
    assert values[:3] == [(5, 20.0), (7, 1.0), (9, 700.0)]
    assert sorted(value for _, value in values[3:]) == [30.0, 900.0]


def test_status_handles_replayed_and_late_arrivals(spark, new_store):
    store = new_store()
    for batch in (ARRIVALS[:4], ARRIVALS[4:], ARRIVALS[4:]):
        storing.append_arrivals(store, create_df(spark, schemas.ARRIVALS_SCHEMA, batch))
    assert rows(current_status(store).drop("last_reading_id")) == [
        (1, 4, 2, parse_ts("2024-09-01"), FIRST_TWO, 10.0, parse_ts("2024-10-20")),
        (40, 1, 0, BEFORE_DST_CHANGE, BEFORE_DST_CHANGE, 1.0, None),
    ]


def test_reimport_keeps_keys_unique(spark, new_store):
    before = contents(new_store(), "units", "production")
    store = new_store()
    assert contents(store, "units", "production") == before
    with pytest.raises(ValueError, match="BETA 1"):
        storing.import_units(
            store, create_df(spark, schemas.UNITS_SCHEMA, [make_unit_row(2, "BETA 1")])
        )


def test_update_units_is_idempotent(spark, new_store):
    changes = [
        (1, "BETA 1", BEFORE_DST_CHANGE, "WEST", None, None, None),
        (2, "NEW 1", BEFORE_DST_CHANGE, None, None, None, 5.0),
    ]
    store = new_store()
    updates_df = create_df(spark, schemas.UNIT_UPDATES_SCHEMA, changes)
    first_run_df, second_run_df = (
        storing.update_units(store, updates_df, NOW) for _ in range(2)
    )
    assert rows(first_run_df, "unit_id", "action") == [(1, "updated"), (41, "inserted")]
    assert rows(second_run_df) == [
        (*row[:-1], "unchanged") for row in rows(first_run_df)
    ]


def test_backfill_store_is_idempotent(spark, new_store):
    feed_rows = [
        feed_row("BETA 1", "2024-10-20 00:00", 1.0),
        feed_row("NEW 1", "2024-10-21 00:00", 2.0),
        feed_row("NEW 1", "2024-10-22 00:00", -3.0, "Actual Consumption"),
    ]
    feed_df = create_df(spark, schemas.FEED_SCHEMA, feed_rows)
    tables = check_restarts(
        new_store,
        lambda store: backfill_store(store, feed_df),
        "units",
        "production",
        "rejected_feed",
    )
    assert [row[1:4] for row in tables["production"][3:]] == [
        (41, parse_ts("2024-10-21"), 2.0)
    ]
    assert tables["rejected_feed"] == [("NEW 1", parse_ts("2024-10-22"), -3.0)]


def test_hourly_cycle_is_idempotent(spark, new_store):
    feed_rows = [
        feed_row("BETA 1", "2024-10-26 23:00:59", 1.0),
        feed_row("BETA 1", "2024-10-27 12:00", 100.0),
        feed_row("NEW 1", "2024-10-27 12:00", 3.0, "Actual Consumption"),
        feed_row("NEW 2", "2024-10-27 12:00", -3.0, "Actual Consumption"),
        feed_row("ABROAD 1", "2024-10-27 12:00", 4.0, country="BE"),
    ]
    feed_df = create_df(spark, schemas.FEED_SCHEMA, feed_rows)

    def run_and_check_cycle(store):
        summary_df = run_cycle(store, feed_df, ReportSubscription("BETA 1"), NOW)
        count_columns = ("units_added", "readings_added", "low_count", "missing_count")
        assert rows(summary_df, *count_columns, "total_production") == [
            (2, 2, 1, 1, 97.0)
        ]

    table_names = ("extracts", "rejected_feed", "units", "production", "outbox")
    tables = check_restarts(new_store, run_and_check_cycle, *table_names)
    assert [len(tables[name]) for name in table_names] == [3, 1, 3, 5, 1]


def test_direct_and_file_based_cycles_produce_same_readings_and_report(
    spark, new_store, tmp_path
):
    name, country, _, metric, ts, *_ = original_row = feed_row(
        "BETA 1", "2024-10-27 12:00", 100.0
    )
    revised_row = (name, country, "Nuclear (small)", metric, ts, 900.0, NOW)
    other_type_row = (name, country, "Hydro", metric, ts, 999.0, NOW)
    feed_df = create_df(
        spark, schemas.FEED_SCHEMA, [original_row, revised_row, other_type_row]
    )

    def run_and_collect(folder):
        store = new_store("through files" if folder else "direct")
        if folder:
            FolderCycle(store, feed_df, folder, ReportSubscription("BETA 1")).run(NOW)
        else:
            run_cycle(store, feed_df, ReportSubscription("BETA 1"), NOW)
        return rows(store.production.read(), "unit_id", "ts", "value"), rows(
            store.outbox.read()
        )

    direct, file_based = check_concurrently(
        [None, str(tmp_path / "downloads")], run_and_collect
    )
    assert direct == file_based and (1, ts, 900.0) in direct[0] and len(direct[1]) == 1
