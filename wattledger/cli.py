"""Command-line interface: one subcommand per job, plus ``query`` for the named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from wattledger.jobs import (
    backfill,
    cycle,
    files,
    load,
    maintenance,
    report,
    retention,
    storing,
)
from wattledger.jobs.archive_catalog import refresh_catalog
from wattledger.jobs.backlog import BATCH_BYTES, read_pending_files
from wattledger.jobs.downloads import download_to_folder
from wattledger.operators.extracts import FILTERED, RAW, Layout
from wattledger.plans.catalog import get_named_queries
from wattledger.rules import DEFAULT_RULES, HISTORY_MODE, NORMAL_MODE, Rules
from wattledger.session import build_session
from wattledger.sources import schemas
from wattledger.sources.archive import Archive
from wattledger.sources.inputs import read_parquet
from wattledger.sources.store import Store
from wattledger.streaming import monitors
from wattledger.streaming.batches import StreamConfig, read_parquet_stream
from wattledger.streaming.ingest import ingest_folder

Arguments = argparse.Namespace

# Maps each live table to the streaming job that maintains it and that job's input schema.
_MONITORS = {
    "low_alerts": (monitors.low_state_stream, schemas.ARRIVALS_SCHEMA),
    "silent_units": (monitors.silent_units_stream, schemas.ARRIVALS_SCHEMA),
    "hourly_output": (monitors.hourly_output_stream, schemas.ARRIVALS_SCHEMA),
    "stretches": (monitors.coverage_stream, schemas.ARRIVALS_SCHEMA),
    "feed_lateness": (monitors.feed_lateness_stream, schemas.FEED_SCHEMA),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs an offset, such as Z or +01:00")
    return timestamp


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_progress(store: Store, args: Arguments) -> StreamConfig:
    return StreamConfig(
        args.checkpoint,
        args.every,
        maintenance.PeriodicMaintenance(store, args.upkeep_hours),
    )


def _read_feed(store: Store, args: Arguments) -> DataFrame:
    return read_parquet(store.spark, args.feed, schemas.FEED_SCHEMA)


def _select_files(store: Store, args: Arguments, layout: Layout) -> DataFrame:
    if args.files == "pending":
        return read_pending_files(store, args.folder, layout)
    archive = Archive(store.spark, layout.suffix, args.folder)
    return archive.open_newest() if args.files == "newest" else archive.open()


def _run_import(store: Store, args: Arguments) -> None:
    """Import an existing unit registry and reading history into the store."""
    storing.import_units(
        store, read_parquet(store.spark, args.units, schemas.UNITS_SCHEMA)
    )
    storing.import_readings(
        store, read_parquet(store.spark, args.production, schemas.PRODUCTION_SCHEMA)
    )


def _run_fetch(store: Store, args: Arguments) -> None:
    """Download the next required time range into a folder of raw extracts."""
    feed_df = _read_feed(store, args)
    download_df = download_to_folder(
        store, feed_df, args.folder, args.as_of, mode=args.mode
    )
    print(f"{download_df.first().files} files written")


def _run_catalog(store: Store, args: Arguments) -> None:
    """Refresh the catalog of time ranges covered by a folder's raw extracts."""
    catalog_df = refresh_catalog(store, Archive(store.spark, RAW.suffix, args.folder))
    catalog_df.filter("stretch_no <= 1").groupBy("status").count().show()


def _run_clean(store: Store, args: Arguments) -> None:
    """Write a filtered extract alongside each raw extract in a folder."""
    result = files.clean_extracts(store, _select_files(store, args, RAW), args.folder)
    result.statuses.groupBy("status").count().show()


def _run_load(store: Store, args: Arguments) -> None:
    """Load the extracts in a folder, registering new units."""
    layout = RAW if args.raw else FILTERED
    _print_load_summary(
        load.load_extracts(store, _select_files(store, args, layout), layout)
    )


def _run_report(store: Store, args: Arguments) -> None:
    """Queue the fleet report in the outbox and print it."""
    subscription = report.ReportSubscription(
        args.spotlight, args.channel, args.changes_only
    )
    print(report.publish_report(store, subscription, args.as_of).first().message)


def _run_changes(store: Store, args: Arguments) -> None:
    """Queue a message for each unit whose low-output state changed since the last run."""
    report.publish_changes(store, args.as_of, args.channel).groupBy(
        "change"
    ).count().show()


def _run_cycle(store: Store, args: Arguments) -> None:
    """Fetch, clean, load and report in one run, then compact the previous day's writes."""
    if (args.mode == HISTORY_MODE and not args.through) or (
        args.until_done and args.mode != HISTORY_MODE
    ):
        raise SystemExit(
            f"--mode {HISTORY_MODE} needs --through, and --until-done needs both"
        )
    feed_df = _read_feed(store, args)
    subscription = report.ReportSubscription(
        args.spotlight, args.channel, args.changes_only
    )
    folder_cycle = cycle.FolderCycle(
        store,
        feed_df,
        args.through,
        subscription,
        None,
        not args.own_files,
        args.batch_bytes,
    )
    with store.listed_once():
        if args.until_done:
            *_, result_df = folder_cycle.fill_holes(args.as_of)
        elif args.through:
            result_df = folder_cycle.run(args.as_of, args.mode)
        else:
            result_df = cycle.run_cycle(store, feed_df, subscription, args.as_of)
        print(result_df.first().message)
        maintenance.compact_closed_day(store, args.as_of)


def _run_backfill(store: Store, args: Arguments) -> None:
    """Backfill every fleet-wide gap in the store that the feed has data for."""
    job = backfill.backfill_store if args.once else backfill.fill_all_holes
    _print_load_summary(job(store, _read_feed(store, args)))


def _run_ingest(store: Store, args: Arguments) -> None:
    """Watch a folder and load raw extracts as they arrive."""
    ingest_folder(
        store, args.folder, _build_progress(store, args), args.batch_bytes
    ).awaitTermination()


def _run_monitor(store: Store, args: Arguments) -> None:
    """Maintain a live table by streaming arrivals or feed rows from a Parquet landing folder."""
    job, schema = _MONITORS[args.table]
    stream_df = read_parquet_stream(store.spark, args.landing, schema, args.batch_bytes)
    job(store, stream_df, _build_progress(store, args)).awaitTermination()


def _run_update_units(store: Store, args: Arguments) -> None:
    """Update the unit registry with manually maintained nominal power, sites and dates."""
    updates_df = read_parquet(store.spark, args.updates, schemas.UNIT_UPDATES_SCHEMA)
    storing.update_units(store, updates_df, args.as_of).groupBy("action").count().show()


def _run_export(store: Store, args: Arguments) -> None:
    """Export the stored history to a folder as one filtered extract per site."""
    files.export_sites(
        store.production.read(), store.units.read(), args.folder, store.rules
    )


def _run_compact(store: Store, _: Arguments) -> None:
    """Compact the store's small writes and print the superseded folders."""
    print("\n".join(maintenance.compact_store(store)))


def _run_retention(store: Store, args: Arguments) -> None:
    """Save the list of all deletable folders and show the reclaimable space per table."""
    if args.logs_from:
        retention.expire_logs(store, args.logs_from)
    totals_df = (
        retention.plan_retention(store)
        .groupBy("table_name", "reason")
        .sum("files", "bytes")
    )
    totals_df.orderBy("table_name").show(2 * len(store.tables()), truncate=False)


def _print_load_summary(result: load.LoadResult) -> None:
    print(f"{result.units.count()} units and {result.readings.count()} readings added")


_REPORT_OPTIONS = ["--spotlight", "--channel", "--changes-only", "--as-of"]
_FOLDER_OPTIONS = [
    "--through",
    "--mode",
    "--until-done",
    "--own-files",
    "--batch-bytes",
]
_STREAM_OPTIONS = ["--checkpoint", "--every", "--batch-bytes", "--upkeep-hours"]
# Maps each subcommand to its handler and its options, excluding the shared store and rule options.
_JOBS: dict[str, tuple[Callable[[Store, Arguments], None], list[str]]] = {
    "import": (_run_import, ["--units", "--production"]),
    "fetch": (_run_fetch, ["--feed", "--folder", "--mode", "--as-of"]),
    "catalog": (_run_catalog, ["--folder"]),
    "clean": (_run_clean, ["--folder", "--files"]),
    "load": (_run_load, ["--folder", "--files", "--raw"]),
    "report": (_run_report, _REPORT_OPTIONS),
    "changes": (_run_changes, ["--channel", "--as-of"]),
    "cycle": (_run_cycle, ["--feed", *_FOLDER_OPTIONS, *_REPORT_OPTIONS]),
    "backfill": (_run_backfill, ["--feed", "--once"]),
    "ingest": (_run_ingest, ["--folder", *_STREAM_OPTIONS]),
    "monitor": (_run_monitor, ["--table", "--landing", *_STREAM_OPTIONS]),
    "update-units": (_run_update_units, ["--updates", "--as-of"]),
    "export": (_run_export, ["--folder"]),
    "compact": (_run_compact, []),
    "retention": (_run_retention, ["--logs-from"]),
}
_RULE_OPTIONS = [
    "--country",
    "--zone",
    "--production-type",
    "--low-ratio",
    "--fresh-all-day",
    "--dated-folders",
]


def _build_options() -> dict[str, dict]:
    def required(help_text: str) -> dict:
        return {"required": True, "help": help_text}

    return {
        "--store": required("the store's root folder"),
        "--units": required("a Parquet table of units"),
        "--production": required("a Parquet table of readings"),
        "--feed": required("the Parquet table that the upstream source publishes into"),
        "--updates": required("a Parquet table of changes to the register"),
        "--folder": required("a folder of CSV extracts"),
        "--landing": required("a folder in which Parquet files land"),
        "--table": {"required": True, "choices": list(_MONITORS)},
        "--checkpoint": required("where the stream saves its progress"),
        "--spotlight": required("the unit whose output gets a line of its own"),
        "--data": required("a folder of input tables"),
        "--out": {
            "help": "a new folder for the result as Parquet; without it, rows are shown"
        },
        "--through": {
            "help": "a folder in which to keep raw and filtered CSV extracts"
        },
        "--batch-bytes": {
            "type": int,
            "default": BATCH_BYTES,
            "help": "the input of one batch",
        },
        "--mode": {"choices": [HISTORY_MODE, NORMAL_MODE], "default": NORMAL_MODE},
        "--files": {"choices": ["pending", "newest", "all"], "default": "pending"},
        "--raw": {
            "action": "store_true",
            "help": "load raw extracts, not filtered ones",
        },
        "--once": {
            "action": "store_true",
            "help": "one window per hole, even if tried before",
        },
        "--until-done": {
            "action": "store_true",
            "help": "repeat until no open hole is left",
        },
        "--own-files": {
            "action": "store_true",
            "help": "leave extracts that others saved alone",
        },
        "--changes-only": {
            "action": "store_true",
            "help": "queue only falls and recoveries",
        },
        "--logs-from": {
            "type": date.fromisoformat,
            "help": "drop older reports and rejects",
        },
        "--channel": {"default": report.DEFAULT_CHANNEL},
        "--every": {
            "help": "an interval like '1 hour'; without it, take what is there and stop"
        },
        "--upkeep-hours": {
            "type": _parse_hours,
            "default": maintenance.UPKEEP_EVERY,
            "help": "how often a stream merges its writes, and how long it keeps those replaced",
        },
        "--as-of": {
            "type": _parse_timestamp,
            "default": datetime.now(UTC),
            "help": "by default, now",
        },
        "--country": {"default": DEFAULT_RULES.country},
        "--zone": {"default": DEFAULT_RULES.zone},
        "--production-type": {"default": DEFAULT_RULES.production_type},
        "--low-ratio": {"type": float, "default": DEFAULT_RULES.low_ratio},
        "--fresh-all-day": {
            "action": "store_true",
            "help": "a unit seen that day is not silent",
        },
        "--dated-folders": {
            "action": "store_true",
            "help": "save downloads in a folder per date",
        },
        "--conf": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattledger", description="Monitor a power-generation fleet."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    options = _build_options()

    def add_command(
        name: str, help_text: str, flags: list[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
        return subparser

    for name, (job, flags) in _JOBS.items():
        add_command(name, job.__doc__, ["--store", *flags, *_RULE_OPTIONS, "--conf"])
    add_command("queries", "List the named queries.", [])
    query_parser = add_command(
        "query", "Run a named query.", ["--data", "--out", "--conf"]
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    return parser


def _build_rules(args: Arguments) -> Rules:
    field_names = (
        option.removeprefix("--").replace("-", "_") for option in _RULE_OPTIONS
    )
    return Rules(**{name: getattr(args, name) for name in field_names})


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    if args.command in _JOBS:
        job, _ = _JOBS[args.command]
        job(Store(spark, args.store, _build_rules(args)), args)
    elif args.out:
        get_named_queries()[args.name](spark, args.data).write.parquet(args.out)
    else:
        get_named_queries()[args.name](spark, args.data).show(truncate=False)
