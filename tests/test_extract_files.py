"""Tests for reading and writing extract files on disk, using synthetic and malformed data."""

import csv
import os
from datetime import timedelta

import pytest

from tests.awkward_fleet import PARIS
from tests.examples import FILTERED_TEXT, RAW_TEXT
from tests.support import (
    parse_ts,
    feed_row,
    create_df,
    get_physical_plan,
    rows,
    make_unit_row,
)
from wattledger.jobs import fetch, files, load
from wattledger.jobs.backlog import read_pending_files
from wattledger.operators import extracts
from wattledger.operators.cleaning import clean_cells
from wattledger.operators.extracts import FILTERED, RAW
from wattledger.sources import file_tasks, schemas
from wattledger.sources.files import read_folder, write_files, write_large_files


@pytest.fixture
def folder(tmp_path):
    (path := tmp_path / "my extracts").mkdir()
    return path


def read_text_files(folder, pattern="*"):
    return {path.name: path.read_text("utf-8") for path in folder.glob(pattern)}


def parse_text(spark, text, layout):
    archive_df = create_df(
        spark,
        schemas.FILES_SCHEMA,
        [(f"a{layout.suffix}", parse_ts("2024-01-01"), text)],
    )
    return extracts.parse_extracts(archive_df, layout)


def test_cleaning_writes_one_file_per_valid_extract_and_records_statuses(
    spark, store, folder
):
    header_only = ',"É ""B"", 2",X 10,X 1\r\n,nuclear,nuclear,nuclear\r\n,,\r\n'
    input_files = {
        "_hidden_output.csv": RAW_TEXT.encode(),
        "quoted_output.csv": header_only.encode(),
        "late_output.csv": f"{RAW_TEXT}soon,1\n".encode(),
        "short_output.csv": b",X 1\n",
        "zero_output.csv": b"",
        "binary_output.csv": b"\xff\xfe\x00",
        "notes.txt": b"hello",
    }
    for name, content in input_files.items():
        (folder / name).write_bytes(content)
    cleaned = files.clean_extracts(store, read_folder(spark, str(folder)), str(folder))
    header, *lines = csv.reader(
        read_text_files(folder, "_*filtered.csv").popitem()[1].splitlines()
    )
    assert "split(" not in get_physical_plan(cleaned.cells)
    assert rows(cleaned.cells) == [
        ("_hidden_output.csv", line_no, name, line[0], cell or None)
        for line_no, line in enumerate(lines, start=1)
        for name, cell in zip(header[1:], line[1:])
    ]
    assert read_text_files(folder, "*_filtered.csv") == {
        "_hidden_output_filtered.csv": FILTERED_TEXT,
        "quoted_output_filtered.csv": 'TIME,X 1,X 10,"É ""B"", 2"\n',
    }
    assert dict(rows(store.file_statuses.read(), "file_name", "status")) == {
        "_hidden_output.csv": "ok",
        "quoted_output.csv": "ok",
        "late_output.csv": "bad_time",
        "short_output.csv": "bad_header",
        "zero_output.csv": "empty",
        "binary_output.csv": "empty",
        "notes.txt": "ignored",
    }


def test_cleaning_rerun_overwrites_only_its_own_output(store, folder):
    (folder / "other_filtered.csv").write_text("TIME\n")
    for value in ("900.0", "901.0"):
        (folder / "a_output.csv").write_text(RAW_TEXT.replace("900.0", value))
        files.clean_extracts(
            store, read_pending_files(store, str(folder), RAW), str(folder)
        )
    assert read_text_files(folder, "*_filtered.csv") == {
        "a_output_filtered.csv": FILTERED_TEXT.replace("900.0", "901.0"),
        "other_filtered.csv": "TIME\n",
    }
    assert read_pending_files(store, str(folder), RAW).isEmpty()


def test_read_generation_csv_returns_cells_and_treats_missing_folder_as_empty(
    spark, folder
):
    (folder / "_a_output.csv").write_text(RAW_TEXT)
    assert files.read_generation_csv(spark, str(folder)).count() == 24
    assert files.read_generation_csv(spark, str(folder / "absent")).count() == 0


def test_latest_file_is_selected_by_mtime_then_name(spark, folder):
    mtimes = {"z_output.csv": 1, "A_output.csv": 2, "_output.csv": 2, "z.csv": 3}
    for name, mtime in mtimes.items():
        (folder / name).touch()
        os.utime(folder / name, (mtime, mtime))
    latest_df = extracts.get_latest_file(read_folder(spark, str(folder)), RAW)
    assert rows(latest_df) == [
        ("raw", 3, "_output.csv", parse_ts("1970-01-01 00:00:02"))
    ]


def test_local_times_are_resolved_across_blocks_of_long_file(spark):
    timestamps = [
        parse_ts("2024-10-26 23:00") + timedelta(seconds=second)
        for second in range(4 * 3600)
    ]
    lines = [f"{ts.astimezone(PARIS):%Y-%m-%d %H:%M:%S},1" for ts in timestamps]
    parsed = parse_text(
        spark, "\n".join(["TIME,X 1", "2024-03-31 02:30:00", *lines]), FILTERED
    )
    expected = list(enumerate([parse_ts("2024-03-31 01:30"), *timestamps], start=1))
    assert rows(clean_cells(parsed), "line_no", "ts") == expected


def test_later_timestamp_affects_dst_resolution_in_all_subsequent_blocks(spark):
    ambiguous_times = [
        f"2024-10-27 02:{second // 60:02}:{second % 60:02}" for second in range(2021)
    ]
    header = ",".join(["TIME", *(f"U {i}" for i in range(1000))])
    lines = [*ambiguous_times[:21], "2024-10-27 05:00:00", *ambiguous_times[21:]]
    parsed = parse_text(spark, "\n".join([header, *lines]), FILTERED)
    resolved = rows(
        extracts.explode_data_lines(extracts.repartition_blocks(parsed)),
        "line_no",
        "resolution",
    )
    assert [resolution for _, resolution in resolved] == [
        *["first"] * 21,
        "plain",
        *["second"] * 2000,
    ]


def test_wide_file_merges_distant_duplicate_unit_columns(spark):
    unit_names = [f"U {i}" for i in range(5000)]
    metrics = ["", "", "Actual Consumption"]
    csv_rows = [
        ["", *unit_names * 3],
        ["", *["Nuclear"] * 15_000],
        ["", *(metric for metric in metrics for _ in unit_names)],
        ["2024-01-01 00:00:00Z", *[""] * 5000, *["nan"] * 5000, *map(str, range(5000))],
    ]
    parsed = parse_text(spark, "\n".join(map(",".join, csv_rows)), RAW)
    merged = rows(clean_cells(parsed).filter("cell IS NOT NULL"), "unit_name", "value")
    assert dict(merged) == {name: -i for i, name in enumerate(unit_names)}


def test_write_files_preserves_line_order_across_batches(spark, folder):
    lines_df = spark.range(50_000).selectExpr(
        "string(id % 2) AS file_name", "-id AS line_no", "string(id) AS line"
    )
    assert write_files(lines_df, str(folder)).count() == 2
    assert read_text_files(folder)["1"].split() == [
        str(i) for i in range(49_999, 0, -2)
    ]


def test_write_large_files_sorts_skewed_file_across_multiple_tasks(
    unbroadcast, tmp_path
):
    lines_df = unbroadcast.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS file_name",
        "nullif(-id, 0) AS line_no",
        "string(id) AS line",
    )
    original_write_parts = file_tasks.write_parts

    def spy_write_parts(uri, batches):
        for batch in original_write_parts(uri, batches):
            (tmp_path / f"{batch['file_name'][0]}-{batch['part'][0]}").touch()
            yield batch

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(file_tasks, "write_parts", spy_write_parts)
        write_large_files(lines_df, str(tmp_path / "in parts"))
    write_files(lines_df, str(tmp_path / "whole"))
    assert read_text_files(tmp_path / "in parts") == read_text_files(tmp_path / "whole")
    assert len(list(tmp_path.glob("hot-*"))) >= 3


def test_files_stay_pending_after_validation_wall_clock_load_or_failed_read(
    spark, store, folder
):
    (folder / "a_filtered.csv").write_text(FILTERED_TEXT)

    def read_pending():
        return read_pending_files(store, str(folder), FILTERED)

    load.record_statuses(store, extracts.parse_extracts(read_pending(), FILTERED))
    load.load_by_wall_clock(store, read_pending())
    unreadable_df = read_pending().selectExpr(
        "file_name", "modified_at", "string(NULL) AS content"
    )
    load.load_extracts(store, unreadable_df, FILTERED)
    assert load.load_extracts(store, read_pending(), FILTERED).readings.count() == 8
    assert read_pending().isEmpty()


def test_refetch_after_multi_day_multi_part_download_is_empty(spark, store, folder):
    (folder / "old_output.csv").write_text(",A\n,nuclear\n,\n2024-01-01 00:00:00Z,1\n")
    feed_rows = [
        feed_row(f"U {n}", f"2024-01-0{day}", 1.0) for n in range(700) for day in "234"
    ]
    feed_df = create_df(
        spark,
        schemas.FEED_SCHEMA,
        [*feed_rows, feed_row("U 5", "2024-01-04 09:00", 1.0)],
    )

    def download() -> int:
        archive_df = read_folder(spark, str(folder), RAW.suffix)
        extract_df = fetch.fetch_next(
            store, archive_df, feed_df, "NORM", parse_ts("2024-01-05")
        )
        return files.write_raw_csv(extract_df, str(folder)).count()

    assert [download(), download()] == [33, 0]
    assert (
        "2024-01-04 10:00:00+01:00" in max(read_text_files(folder, "NORM*").items())[1]
    )


def test_export_uses_filtered_layout_and_round_trips_values_exactly(spark, folder):
    unit_specs = [
        (1, 'B "1", 2', "A/B"),
        (2, "A 1", "A/B"),
        (3, "C 1", "Unknown"),
        (4, "D 1", "IDLE"),
    ]
    units = [
        make_unit_row(unit_id, name, location=location)
        for unit_id, name, location in unit_specs
    ]
    first_ts = parse_ts("2024-10-27 00:00")
    second_ts = parse_ts("2024-10-27 01:00")
    readings = [
        (1, 1, second_ts, 1e-7),
        (2, 1, first_ts, 0.1 + 0.2),
        (3, 3, first_ts, 5.0),
    ]
    production_df = create_df(spark, schemas.PRODUCTION_SCHEMA, readings)
    files.export_sites(
        production_df, create_df(spark, schemas.UNITS_SCHEMA, units), str(folder)
    )
    assert list(read_text_files(folder).values()) == [
        'TIME,A 1,"B ""1"", 2"\n'
        "2024-10-27T02:00:00+02:00,,0.30000000000000004\n"
        "2024-10-27T02:00:00+01:00,,1.0E-7\n"
    ]
    cells_df = files.read_wide_csv(spark, str(folder)).dropna()
    assert rows(cells_df, "ts", "value") == [(first_ts, 0.1 + 0.2), (second_ts, 1e-7)]


def test_write_raw_csv_writes_three_header_lines_and_latest_versions(spark, folder):
    feed_rows = [
        feed_row("A 1", "2024-01-01 10:00", 4.0, "actual consumption"),
        feed_row("A 1", "2024-01-01 11:00", 900.0),
        (*feed_row("A 1", "2024-01-01 11:00", 800.0)[:-1], parse_ts("2024-01-02")),
        feed_row("B, 1", "2024-01-01 11:00", None),
        *(feed_row("two\nlines", f"2024-01-01 {hour}:00", 1.0) for hour in (11, 12)),
        feed_row("", "2024-01-02 00:00", 1.0),
    ]
    extract_df = create_df(spark, schemas.FEED_SCHEMA, feed_rows).withColumnRenamed(
        "country", "label"
    )
    files.write_raw_csv(extract_df, str(folder))
    assert read_text_files(folder) == {
        "FR_2024-01-01_0_output.csv": 'unit_name,A 1,A 1,"B, 1"\n'
        "production_type,Nuclear,Nuclear,Nuclear\n"
        "metric,Actual Aggregated,actual consumption,Actual Aggregated\n"
        "2024-01-01 11:00:00+01:00,,4.0,\n"
        "2024-01-01 12:00:00+01:00,800.0,,\n"
        "2024-01-01 13:00:00+01:00,,,\n",
        "FR_2024-01-02_0_output.csv": "unit_name\nproduction_type\nmetric\n"
        "2024-01-02 01:00:00+01:00\n",
    }
