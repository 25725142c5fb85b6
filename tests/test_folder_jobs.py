"""Tests for folder download, load cycle and compaction jobs against pure Python references."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.awkward_fleet import PARIS
from tests.support import (
    Stopped,
    assert_same_table,
    parse_ts,
    feed_row,
    create_df,
    rows,
    run_sql,
    inject_write_failure,
)
from wattledger import Store
from wattledger.jobs import storing
from wattledger.jobs.cycle import FolderCycle
from wattledger.jobs.downloads import download_to_folder
from wattledger.jobs.files import read_generation_csv
from wattledger.jobs.maintenance import compact_closed_dates
from wattledger.jobs.report import ReportSubscription
from wattledger.plans import downloads, downloads_sql, loads, loads_sql
from wattledger.plans.common import AS_OF
from wattledger.plans.common_sql import EXTRACT_CTES, TABLE_CTES
from wattledger.sources import schemas

NOW = parse_ts("2024-01-02 00:50")
MINUTE = timedelta(minutes=1)


def parametrize_samples(query):
    cases = [(query, name) for name in ("sf0.001", "awkward", "empty")]
    return pytest.mark.parametrize(("query", "dataset"), cases)


@pytest.fixture
def result(results, query, dataset) -> list[dict]:
    return results[query, dataset].result().to_pylist()


@pytest.fixture
def sql(datasets, dataset):
    return lambda statement: run_sql(datasets[dataset], statement).to_pylist()


def get_series_key(row: dict) -> tuple:
    is_consumption = (row["metric"] or "").strip(" ").lower() == "actual consumption"
    is_nuclear = "nuclear" in (row["production_type"] or "").lower()
    return (
        row["unit_name"],
        is_nuclear,
        "consumption" if is_consumption else "generation",
    )


def sort_by_publication_time(feed: list[dict]) -> list[dict]:
    non_null_rows = (row for row in feed if row["value"] is not None)
    return sorted(non_null_rows, key=lambda row: (row["published_at"], row["value"]))


def to_utc(ts: datetime | None) -> datetime | None:
    return ts and parse_ts(str(ts))


@parametrize_samples(downloads.download_to_folder_job)
def test_downloaded_files_contain_latest_version_of_each_series(result, sql):
    fetched = sort_by_publication_time(sql(downloads_sql.RESUMED_DOWNLOAD))
    latest = {
        (*get_series_key(row), to_utc(row["ts"])): row["value"] for row in fetched
    }
    expected = [
        (*key, str(key[-1].astimezone(PARIS)), value) for key, value in latest.items()
    ]
    assert sorted(tuple(row.values())[:-1] for row in result) == sorted(expected)


class ReferenceStore:
    """In-memory reference model of the units, readings and the monitored country's feed."""

    def __init__(self, sql):
        tables = ("published", "register", "stored")
        feed, units, readings = (
            sql(f"WITH {TABLE_CTES} FROM {table}") for table in tables
        )
        self.feed = [
            {**row, "ts": to_utc(row["ts"])} for row in feed if row["country"] == "FR"
        ]
        self._ids = {unit["name"]: unit["unit_id"] for unit in units}
        self._stored = {
            (row["unit_id"], to_utc(row["ts"])): row["value"] for row in readings
        }

    def check_load(self, fetched: list[dict], run: dict) -> float:
        """Load feed rows, verify the run's metrics, and return the sum of inserted values."""
        nuclear_rows, stored, inserted = (
            [row for row in fetched if get_series_key(row)[1]],
            self._stored,
            {},
        )
        new_names = {row["unit_name"] for row in nuclear_rows} - self._ids.keys()
        self._ids |= {name: name for name in new_names}
        sorted_rows = sorted(
            sort_by_publication_time(nuclear_rows),
            key=lambda row: get_series_key(row)[2],
        )
        for key, row in {
            (self._ids[row["unit_name"]], row["ts"]): row for row in sorted_rows
        }.items():
            if key not in stored and get_series_key(row)[2] == "generation":
                inserted[key] = row["value"]
            elif key not in stored and row["value"] >= 0:
                inserted[key] = -row["value"]
        stored |= inserted

        latest_ts = max((ts for _, ts in stored), default=None)
        total = sum(value or 0 for (_, ts), value in stored.items() if ts == latest_ts)
        counts = [
            run[name] for name in ("rows_fetched", "units_added", "readings_added")
        ]
        assert (
            counts == [len(fetched), len(new_names), len(inserted)]
            and run["report_ts"] == latest_ts
        )
        assert (run["total_production"] or 0) == pytest.approx(total)
        return sum(inserted.values())


@parametrize_samples(loads.folder_cycle_job)
def test_each_run_loads_rows_published_since_last_download(result, sql, dataset):
    reference = ReferenceStore(sql)
    runs = sorted(result, key=lambda run: run["run_ts"])
    start = runs[0]["start_ts"]
    assert [run["run_ts"] for run in runs] == [
        parse_ts("2024-11-05 11:50"),
        parse_ts("2024-11-05 12:50"),
    ]
    for run in runs:
        start = run["run_ts"] - 120 * MINUTE if dataset == "empty" else start
        published = (
            row
            for row in reference.feed
            if to_utc(row["published_at"]) <= run["run_ts"]
        )
        fetched = [row for row in published if start <= row["ts"] <= run["run_ts"]]
        assert run["start_ts"] == start
        reference.check_load(fetched, run)
        start = max((row["ts"] + MINUTE for row in fetched), default=start)


@parametrize_samples(loads.history_cycle_job)
def test_history_runs_backfill_earliest_gap_until_none_remain(result, sql):
    archived = sql(
        f"WITH {EXTRACT_CTES} SELECT ts FROM timed_lines WHERE layout = 'raw'"
    )
    reference, timestamps, unfillable_gaps = (
        ReferenceStore(sql),
        {to_utc(row["ts"]) for row in archived},
        set(),
    )
    one_second = timedelta(seconds=1)
    max_window = timedelta(hours=240)

    def find_open_gaps() -> list[tuple]:
        intervals = set(pairwise(sorted(timestamps))) - unfillable_gaps
        return sorted(gap for gap in intervals if gap[1] - gap[0] > 180 * MINUTE)

    runs = sorted(result, key=lambda run: run["run_no"])
    for run_no, run in enumerate(runs, 1):
        gap = next(iter(find_open_gaps()), None)
        if gap:
            start, end = gap[0] + one_second, min(
                gap[1] - one_second, gap[0] + one_second + max_window
            )
        else:
            start, end = (None, None) if timestamps else (AS_OF - max_window, AS_OF)
        assert (run["run_no"], run["start_ts"], run["end_ts"]) == (run_no, start, end)
        fetched = [row for row in reference.feed if start and start <= row["ts"] <= end]
        assert run["added_value_sum"] == pytest.approx(
            reference.check_load(fetched, run)
        )
        timestamps |= {row["ts"] for row in fetched}
        unfillable_gaps |= set() if fetched else {gap}
        assert bool(find_open_gaps()) == (run_no < len(runs))
    assert runs


@parametrize_samples(loads.catch_up_cycle_job)
def test_catch_up_loads_archive_and_both_downloads(
    results, query, dataset, datasets, sql
):
    result = results[query, dataset].result()
    expected = run_sql(datasets[dataset], loads_sql.CAUGHT_UP_READINGS)
    assert_same_table(result.drop_columns("unit_id"), expected)
    ids_by_name = {
        row["name"]: row["unit_id"] for row in sql("SELECT name, unit_id FROM units")
    }
    used_ids = {
        *ids_by_name.values(),
        *(row["unit_id"] for row in sql("SELECT unit_id FROM production")),
    }
    pairs = set(zip(result["name"].to_pylist(), result["unit_id"].to_pylist()))
    assert len(pairs) == len(dict(pairs)) == len({unit_id for _, unit_id in pairs})
    assert all(
        ids_by_name[name] == unit_id if name in ids_by_name else unit_id not in used_ids
        for name, unit_id in pairs
    )


@parametrize_samples(loads.store_retention_plan)
def test_retention_lists_superseded_folders_of_closed_dates_with_new_rows(result, sql):
    readings = sql(loads_sql.MERGED_READINGS)
    existing_dates = {
        reading["ts"].date() for reading in readings if reading["seq"] is None
    }
    incoming_dates = {
        reading["ts"].date() for reading in readings if reading["seq"] is not None
    }
    rewritten_dates = {
        day
        for day in existing_dates & incoming_dates
        if day < max(existing_dates | incoming_dates)
    }
    listed_folders = {
        row["folder"]
        for row in result
        if row["table_name"] == "production" and row["files"]
    }
    expected = {f"write=00000001-append/ts_date={day}" for day in rewritten_dates}
    assert expected <= listed_folders or "write=00000001-append" in listed_folders


@parametrize_samples(loads.compact_store_job)
def test_compaction_leaves_one_file_per_closed_date_and_preserves_readings(result, sql):
    readings_by_date = defaultdict(list)
    for reading in sql(loads_sql.MERGED_READINGS):
        readings_by_date[reading["ts"].date()].append(reading)
    assert sorted(row["ts_date"] for row in result) == sorted(readings_by_date)
    for row in result:
        readings = readings_by_date[row["ts_date"]]
        assert (row["readings"], row["unit_count"]) == (
            len(readings),
            len({r["unit_id"] for r in readings}),
        )
        assert (row["value_sum"] or 0) == pytest.approx(
            sum(r["value"] or 0 for r in readings)
        )
        assert row["closed"] == (row["ts_date"] < max(readings_by_date))
        assert row["files_after"] == (1 if row["closed"] else row["files_before"])


def test_compaction_deletes_only_current_run_files_and_is_idempotent(
    spark, store, tmp_path
):
    def append_readings(target_store: Store, *timestamps: str) -> None:
        arrivals = [(1, 1, parse_ts(ts), 1.0, NOW) for ts in timestamps]
        storing.append_arrivals(
            target_store, create_df(spark, schemas.ARRIVALS_SCHEMA, arrivals)
        )

    append_readings(Store(spark, store.root), "2024-01-01 01:00")
    append_readings(store, "2024-01-01 02:00", "2024-01-02")
    rows_before = rows(store.production.read())
    with pytest.raises(Stopped):
        compact_closed_dates(inject_write_failure(store, "production"))
    for files_before in (2, 1):
        summary = rows(
            compact_closed_dates(store), "closed", "files_before", "files_after"
        )
        assert summary == [(False, 1, 1), (True, files_before, 1)]
    assert rows(store.production.read()) == rows_before
    write_folders = sorted(
        path.parent.name[:14] for path in tmp_path.rglob("ts_date=2024-01-01")
    )
    assert write_folders == [f"write=0000000{write_no}" for write_no in (1, 4)]


@pytest.fixture
def over_midnight(spark):
    timestamps = ("2024-01-01 23:00", "2024-01-02 00:00", "2024-01-02 01:00")
    return create_df(
        spark, schemas.FEED_SCHEMA, [feed_row("A 1", ts, 1.0) for ts in timestamps]
    )


def test_interrupted_download_is_completed_before_next_download(
    store, over_midnight, tmp_path
):
    folder = tmp_path / "downloads"
    with pytest.raises(Stopped):
        download_to_folder(
            inject_write_failure(store, "downloaded_files"),
            over_midnight,
            str(folder),
            NOW,
        )
    next(folder.glob("*_2024-01-01_*")).unlink()
    download_to_folder(store, over_midnight, str(folder), NOW + 60 * MINUTE)
    assert rows(read_generation_csv(store.spark, str(folder)), "ts") == rows(
        over_midnight, "ts"
    )


def test_folder_cycle_resumes_after_each_write_failure(store, over_midnight, tmp_path):
    def run_cycle(target_store: Store):
        return FolderCycle(
            target_store, over_midnight, f"{tmp_path}/files", ReportSubscription("A 1")
        ).run(NOW)

    for table in ("extracts", "file_statuses", "production", "outbox"):
        with pytest.raises(Stopped):
            run_cycle(inject_write_failure(store, table))
    assert rows(run_cycle(store), "rows_fetched", "units_added", "readings_added") == [
        (2, 1, 2)
    ]
    assert [store.production.read().count(), store.outbox.read().count()] == [2, 1]
