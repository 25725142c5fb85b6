"""End-to-end CLI tests that chain commands the way an operator would."""

import pytest

from tests.support import parse_ts, feed_row, rows, make_unit_row, write_input_tables
from wattledger import cli

AS_OF_ARGS = ("--as-of", "2024-01-01T12:50Z")


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "units": [make_unit_row(1, "A 1", location="A")],
        "production": [
            (1, 1, parse_ts("2024-01-01 06:00"), 900.0),
            (2, 1, parse_ts("2024-01-01 11:00"), 1.0),
        ],
        "feed": [
            feed_row("A 1", "2024-01-01 09:00", 800.0),
            feed_row("A 1", "2024-01-01 12:00", 7.0, "Actual Consumption"),
            feed_row("B 1", "2024-01-01 12:00", 50.0),
        ],
        "unit_updates": [(1, "B 1", parse_ts("2024-01-01"), "A", None, None, 500.0)],
    }
    return write_input_tables(tmp_path, tables)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_command


def test_file_based_fetch_clean_load_and_report(run, store, data_dir, tmp_path):
    store_args = ("--store", store.root)
    folder_args = ("--folder", f"{tmp_path}/downloads")
    assert "1 files" in run(
        "fetch",
        *store_args,
        *folder_args,
        "--feed",
        f"{data_dir}/feed.parquet",
        *AS_OF_ARGS,
    )
    run("clean", *store_args, *folder_args, "--files", "newest")
    assert "2 units and 2 readings added" in run("load", *store_args, *folder_args)
    run("update-units", *store_args, "--updates", f"{data_dir}/unit_updates.parquet")
    report = run("report", *store_args, "--spotlight", "A 1", *AS_OF_ARGS)
    assert "A 1: -7.0 MW" in report and "- B 1 (50.0 MW, 0 days)" in report
    assert "entered" in run("changes", *store_args)


def test_import_cycle_backfill_compact_and_export(run, store, data_dir, tmp_path):
    store_args = ("--store", store.root)
    feed_args = ("--feed", f"{data_dir}/feed.parquet")
    production_args = ("--production", f"{data_dir}/production.parquet")
    run("import", *store_args, "--units", f"{data_dir}/units.parquet", *production_args)
    assert "Units low now: 1" in run(
        "cycle", *store_args, *feed_args, "--spotlight", "A 1", *AS_OF_ARGS
    )
    assert "0 units and 1 readings added" in run("backfill", *store_args, *feed_args)
    assert "production/write=00000001" in run("compact", *store_args)
    run("export", *store_args, "--folder", f"{tmp_path}/sites")
    [exported] = (tmp_path / "sites").iterdir()
    assert exported.read_text().splitlines() == [
        "TIME,A 1",
        "2024-01-01T07:00:00+01:00,900.0",
        "2024-01-01T10:00:00+01:00,800.0",
        "2024-01-01T12:00:00+01:00,1.0",
        "2024-01-01T13:00:00+01:00,-7.0",
    ]


def test_history_runs_write_dated_folders_and_report_changes(
    run, store, data_dir, tmp_path
):
    store_args = ("--store", store.root)
    folder = tmp_path / "downloads"
    production_args = ("--production", f"{data_dir}/production.parquet")
    run("import", *store_args, "--units", f"{data_dir}/units.parquet", *production_args)
    cycle_args = (
        "cycle",
        *store_args,
        "--feed",
        f"{data_dir}/feed.parquet",
        "--spotlight",
        "A 1",
        *AS_OF_ARGS,
    )
    options = ("--mode", "HIST", "--until-done", "--changes-only", "--dated-folders")
    with pytest.raises(SystemExit, match="--through"):
        run(*cycle_args, *options)
    assert "A 1: -7.0 MW" in run(*cycle_args, *options, "--through", str(folder))
    assert len(list(folder.glob("2024-01-01/HIST_*.csv"))) == 2
    assert rows(store.change_outbox.read(), "name", "change") == [("A 1", "entered")]
    assert rows(store.outbox.read()) == []
    assert "ok|    1" in run("catalog", *store_args, "--folder", str(folder))
    assert "change_outbox" in run("retention", *store_args, "--logs-from", "2024-02-01")


def test_monitor_processes_available_landing_files(run, store, data_dir, tmp_path):
    stream_args = (
        "--landing",
        f"{data_dir}/feed*",
        "--checkpoint",
        f"{tmp_path}/saved",
    )
    run("monitor", "--store", store.root, "--table", "feed_lateness", *stream_args)
    assert rows(store.feed_lateness.read(), "row_count") == [(1,), (2,)]


def test_named_queries_are_listed_and_run(run, spark, data_dir, tmp_path):
    assert "fleet_summary: What the fleet produces now" in run("queries")
    assert "A 1" in run("query", "fleet_snapshot", "--data", data_dir)
    run("query", "fleet_snapshot", "--data", data_dir, "--out", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_rejects_timestamp_without_utc_offset(run, store):
    with pytest.raises(SystemExit):
        run(
            "report",
            "--store",
            store.root,
            "--spotlight",
            "A 1",
            "--as-of",
            "2024-01-01T12:50",
        )
