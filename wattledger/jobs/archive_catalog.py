"""Catalog of the timestamps in each downloaded file, stored to avoid rescanning the whole archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import to_seconds
from wattledger.operators.coverage import build_coverage_intervals
from wattledger.operators.extracts import (
    FILE_ORDER,
    RAW,
    parse_line_timestamps,
    parse_extracts,
    drop_cells,
)
from wattledger.rules import Rules
from wattledger.sources.archive import Archive
from wattledger.sources.scratch import materialize, stage, temporary_scratch
from wattledger.sources.store import Store

# A file is rescanned if any of these columns differs from its catalog entry.
_FILE_VERSION_COLUMNS = [*FILE_ORDER, "size", "read_by"]


def _summarize_files(files: DataFrame, listing: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per file and coverage interval, or a zero-filled row for a file with none."""
    extracts = stage(drop_cells(parse_extracts(files, RAW)).drop("columns", "timed"))
    intervals = build_coverage_intervals(
        parse_line_timestamps(extracts, rules), FILE_ORDER, rules
    )
    return (
        extracts.select(*FILE_ORDER, "status")
        .join(listing.select(*_FILE_VERSION_COLUMNS), FILE_ORDER)
        .join(intervals, FILE_ORDER, "left")
        .fillna(0, ["stretch_no", "instants"])
    )


def refresh_catalog(store: Store, archive: Archive) -> DataFrame:
    """Incrementally sync the store's catalog with the archive of raw extracts, and return it.

    The catalog has one row per valid file and gap-free interval of its timestamps. Any other file
    has one row, with ``stretch_no`` 0 and its ``status``. Only files that are new, or whose
    modification time or size has changed, are read, unless the time zone or the gap threshold has
    changed. Stale rows for modified or deleted files are removed. ``refresh_no`` counts the
    refreshes that had files to read.

    A refresh is a single write, or none if nothing changed, so it is safe to retry if interrupted.
    """
    catalog = store.archive_catalog
    rules = store.rules
    listing = archive.listing.withColumn(
        "read_by", F.lit(f"{rules.zone} {to_seconds(rules.gap)}")
    )
    with store.listed_once(), temporary_scratch(store.spark):
        if not catalog.last_write():
            initial_rows = _summarize_files(archive.open(), listing, rules)
            catalog.append(initial_rows.withColumn("refresh_no", F.lit(1)))
            return catalog.read()

        existing = catalog.read()
        joined = listing.join(
            existing.filter("stretch_no <= 1"), _FILE_VERSION_COLUMNS, "full"
        )
        is_new = F.col("refresh_no").isNull()
        is_stale = F.col("is_packed").isNull()
        changes = materialize(
            joined.filter(is_new | is_stale).select(*listing.columns, "refresh_no")
        )
        new_count, stale_count = changes.agg(
            F.count_if(is_new), F.count_if(is_stale)
        ).first()
        new_rows = existing.limit(0)
        if new_count:
            refresh_no = existing.agg(
                F.coalesce(F.max("refresh_no"), F.lit(1)) + 1
            ).scalar()
            unread = changes.filter(is_new)
            new_rows = _summarize_files(archive.open(unread), unread, rules).withColumn(
                "refresh_no", refresh_no
            )
        if stale_count:
            catalog.replace(
                new_rows.unionByName(
                    existing.join(changes, _FILE_VERSION_COLUMNS, "left_anti")
                )
            )
        elif new_count:
            catalog.append(new_rows)
        return catalog.read()
