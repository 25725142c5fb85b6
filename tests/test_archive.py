"""Tests for distributed archive listing and incremental catalog refresh."""

import os
import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import (
    Stopped,
    parse_ts,
    delete_folders,
    create_df,
    get_physical_plan,
    rows,
    inject_write_failure,
)
from wattledger import Rules, Store
from wattledger.jobs.archive_catalog import refresh_catalog
from wattledger.jobs.backlog import iter_file_batches
from wattledger.jobs.fetch import get_next_archive_window
from wattledger.jobs.files import clean_extracts
from wattledger.jobs.maintenance import compact_store
from wattledger.operators.coverage import plan_history_window
from wattledger.operators.extracts import RAW, get_latest_file
from wattledger.sources import file_tasks, schemas
from wattledger.sources.archive import Archive
from wattledger.sources.files import list_folder, write_files

MIDNIGHT = parse_ts("2024-01-01")
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def raw_text(*hours: float, value: float = 1.0) -> str:
    lines = (f"{MIDNIGHT + hour * HOUR},{value}\n" for hour in hours)
    return ",A 1\n,Nuclear\n,\n" + "".join(lines)


def write_file_with_mtime(path: Path, text: str, mtime: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "downloads"


@pytest.fixture
def archive(spark, folder):
    """Return a factory that creates a fresh Archive for the folder, as a new run would."""
    return lambda: Archive(spark, RAW.suffix, str(folder))


def test_listing_recurses_only_into_dated_subfolders(spark, folder):
    included = [
        "2024-01-02/_a.csv",
        "2024/01/03/a.csv",
        "a.csv",
        "year=2024/day=5/.a.csv",
    ]
    for name in (
        *included,
        "old/a.csv",
        ".trash/2024/a.csv",
        "2024/01/a.txt",
        "b.csv/a.csv",
    ):
        write_file_with_mtime(folder / name, "text", 7)
    expected = [(name, parse_ts("1970-01-01 00:00:07"), 4) for name in included]
    assert rows(list_folder(spark, str(folder), ".csv")) == expected


def test_distributed_listing_finds_latest_of_100_000_files(
    spark, archive, folder, tmp_path
):
    rng, mtimes = random.Random(1), {}
    for day in range(100):
        (subfolder := folder / f"{MIDNIGHT + 24 * day * HOUR:%Y/%m-%d}").mkdir(
            parents=True
        )
        for index in range(1000):
            os.mknod(path := f"{subfolder}/{index}_output.csv")
            mtimes[path] = rng.randrange(5000)
            os.utime(path, (0, mtimes[path]))
    latest_name = max(mtimes, key=lambda path: (mtimes[path], path)).removeprefix(
        f"{folder}/"
    )
    list_subfolder = file_tasks.list_subfolder

    def list_subfolder_in_task(*args):
        (tmp_path / f"lister-{TaskContext.get().taskAttemptId()}").touch()
        return list_subfolder(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(file_tasks, "list_subfolder", list_subfolder_in_task)
        current_archive = archive()
        latest_df = get_latest_file(current_archive.listing, RAW)
        assert rows(latest_df, "candidates", "file_name") == [(100_000, latest_name)]
        assert rows(current_archive.open_newest(), "file_name", "content") == [
            (latest_name, "")
        ]
    assert len(
        list(tmp_path.glob("lister-*"))
    ) > 4 and "LocalTableScan" not in get_physical_plan(latest_df)


def test_cleaned_files_are_written_next_to_raw_files_without_path_traversal(
    spark, store, folder
):
    names = ["2024/01/a_output.csv", "../b_output.csv", "2024/../../c_output.csv"]
    files_df = create_df(
        spark, schemas.FILES_SCHEMA, [(name, MIDNIGHT, raw_text(0)) for name in names]
    )
    clean_extracts(store, files_df, str(folder))
    assert sorted(str(path.relative_to(folder)) for path in folder.rglob("*.csv")) == [
        "..%2Fb_output_filtered.csv",
        "2024%2F..%2F..%2Fc_output_filtered.csv",
        "2024/01/a_output_filtered.csv",
    ]
    traversal_df = create_df(
        spark, "file_name string, line_no int, line string", [("1/../../x", 1, "")]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(traversal_df, str(folder))


def test_batches_include_each_file_once_in_order_and_respect_target_size(unbroadcast):
    rng, batch_bytes = random.Random(2), 10_000_000
    files = [
        (f"{n}", MIDNIGHT + n % 7 * HOUR, rng.randrange(batch_bytes // 10))
        for n in range(80)
    ]
    listing_df = create_df(unbroadcast, schemas.FILE_LISTING_SCHEMA, files)
    batches = [
        rows(df, "modified_at", "file_name", "size")
        for df in iter_file_batches(listing_df, batch_bytes)
    ]
    assert sum(batches, []) == rows(listing_df, "modified_at", "file_name", "size")
    assert all(sum(file[2] for file in batch[:-1]) < batch_bytes for batch in batches)
    assert len(batches) == 5


def test_refresh_reads_only_new_and_changed_files(store, archive, folder):
    def refresh(target_store: Store = store) -> list[tuple]:
        catalog_df = refresh_catalog(target_store, archive())
        columns = ("file_name", "stretch_no", "status", "instants", "refresh_no")
        return [
            (name.removesuffix(RAW.suffix), *rest)
            for name, *rest in rows(catalog_df, *columns)
        ]

    def get_next_gap() -> list[tuple]:
        return rows(
            get_next_archive_window(store, archive(), "HIST", MIDNIGHT),
            "gap_start",
            "gap_end",
        )

    write_file_with_mtime(folder / "a_output.csv", raw_text(0, 3, 3, 7), 1)
    write_file_with_mtime(folder / "2024/b_output.csv", raw_text(12), 1)
    write_file_with_mtime(folder / "_empty_output.csv", "", 1)
    initial_rows = [("2024/b", 1, "ok", 1, 1), ("_empty", 0, "empty", 0, 1)]
    unchanged_rows = [("a", 1, "ok", 2, 1), ("a", 2, "ok", 1, 1)]
    assert refresh() == initial_rows + unchanged_rows

    # Corrupt the file but preserve its size and mtime: rereading it would change its status.
    write_file_with_mtime(folder / "a_output.csv", "?" * len(raw_text(0, 3, 3, 7)), 1)
    assert get_next_gap() == [(MIDNIGHT + 3 * HOUR, MIDNIGHT + 7 * HOUR)]
    assert len(store.archive_catalog.writes()) == 1

    write_file_with_mtime(folder / "late_output.csv", raw_text(5), 0)
    with pytest.raises(Stopped):
        refresh(inject_write_failure(store, "archive_catalog"))
    assert get_next_gap() == [(MIDNIGHT + 7 * HOUR, MIDNIGHT + 12 * HOUR)]

    delete_folders(compact_store(store))
    write_file_with_mtime(folder / "_empty_output.csv", raw_text(), 1)
    (folder / "2024/b_output.csv").unlink()
    assert refresh() == [
        ("_empty", 0, "ok", 0, 3),
        *unchanged_rows,
        ("late", 1, "ok", 1, 2),
    ]
    assert get_next_gap() == [(None, None)]

    strict_store = Store(store.spark, store.root, Rules(gap=HOUR))
    assert ("a", 0, "bad_header", 0, 4) in refresh(strict_store)


def test_gaps_in_overlapping_intervals_match_gaps_in_merged_timestamps(spark):
    rng = random.Random(3)
    starts = [MIDNIGHT + rng.randrange(150) * HOUR for _ in range(25)]
    intervals = [
        [ts + 3 * n * HOUR for n in range(rng.choice([1, 2, 9]))] for ts in starts
    ]
    gaps = [(a, b) for a, b in pairwise(sorted(sum(intervals, []))) if b - a > 3 * HOUR]
    bounds = [
        (None, None),
        *((timestamps[0], timestamps[-1]) for timestamps in intervals),
    ]
    catalog_df = create_df(spark, "first_ts timestamp, last_ts timestamp", bounds)
    expected = [
        ("HIST", start + SECOND, end - SECOND, start, end) for start, end in gaps
    ]
    assert len(gaps) > 2
    for unfillable_count, window in enumerate(
        [*expected, ("HIST", None, None, None, None)]
    ):
        unfillable_df = create_df(spark, schemas.GAPS_SCHEMA, gaps[:unfillable_count])
        assert rows(plan_history_window(catalog_df, unfillable_df, MIDNIGHT)) == [
            window
        ]
