"""Load extracts or fetched feed rows into the unit register and the readings table.

Units are written before readings, and every write inserts only missing rows. Loads are therefore
idempotent: rerunning one, or restarting it between any two writes, produces the same tables.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import wall_clock
from wattledger.jobs.steps import run_concurrently
from wattledger.jobs.storing import add_readings, add_units, append_if_absent
from wattledger.operators import cleaning, loading
from wattledger.operators.extracts import (
    FILTERED,
    LINE_ORDER,
    Layout,
    file_statuses,
    parse_extracts,
)
from wattledger.operators.fetching import deduplicate_readings, filter_monitored_rows
from wattledger.operators.partitions import BatchExtent, clustered, with_partition_date
from wattledger.operators.register import resolve_unit_ids
from wattledger.sources.scratch import materialize, stage
from wattledger.sources.store import Store

# Names of the jobs that consume a file, as recorded in its status.
CLEANING = "cleaning"
LOAD = "load"
WALL_CLOCK_LOAD = "wall_clock_load"


class LoadResult(NamedTuple):
    """The rows added by a load. The readings also include their unit's ``name`` and their source."""

    units: DataFrame
    readings: DataFrame


def record_statuses(
    store: Store, extracts: DataFrame, job: str | None = None
) -> DataFrame:
    """Record each parsed file's status and the job that consumed it; return the new records."""
    return store.file_statuses.append_missing(file_statuses(extracts, job))


def record_rejects(store: Store, cells: DataFrame) -> DataFrame:
    """Record non-numeric cells as rejected, and return those not recorded before."""
    return append_if_absent(
        store.rejected_cells, materialize(cleaning.rejected_cells(cells)), "ts"
    )


def _prepare_candidates(
    store: Store, readings: DataFrame
) -> tuple[DataFrame, BatchExtent]:
    """Return the readings with a non-null ``value``, with unit IDs resolved, and their batch extent."""
    non_null = readings.filter(F.col("value").isNotNull())
    units = store.units.read()
    candidates, extent = run_concurrently(
        store.spark,
        lambda: resolve_unit_ids(non_null, units),
        lambda: BatchExtent.of(non_null),
    )
    return candidates, extent


def _add_first_writes(store: Store, cells: DataFrame, tag: str | None) -> DataFrame:
    readings = cells.select(
        F.col("unit_name").alias("name"), "ts", "value", *LINE_ORDER
    )
    candidates, extent = _prepare_candidates(store, readings)
    deduplicate = partial(loading.drop_later_writes, unit="unit_id")
    return add_readings(store, candidates, extent, tag, choose=deduplicate)


def load_parsed(
    store: Store, extracts: DataFrame, tag: str | None = None
) -> LoadResult:
    """Store the units, readings and rejected cells of parsed and staged extracts."""
    cells, units = run_concurrently(
        store.spark,
        lambda: stage(
            loading.filter_non_blank_cells(cleaning.clean_cells(extracts, store.rules))
        ),
        lambda: add_units(
            store, cleaning.extract_unit_names(extracts, store.rules), tag
        ),
    )
    rejected = cells.filter(cleaning.is_rejected()).drop("modified_at").distinct()
    readings, _ = run_concurrently(
        store.spark,
        lambda: _add_first_writes(store, cells, tag),
        lambda: record_rejects(store, rejected),
    )
    return LoadResult(units, readings)


def load_extracts(
    store: Store, files: DataFrame, layout: Layout, tag: str | None = None
) -> LoadResult:
    """Load raw or filtered extracts. Stored readings take precedence, then the earliest file's.

    An invalid header or timestamp rejects the whole file; a non-numeric cell rejects only that cell.
    """
    with store.listed_once():
        extracts = stage(parse_extracts(files, layout))
        added = load_parsed(store, extracts, tag)
        # Record statuses last, so that a file is marked as consumed only once fully processed.
        record_statuses(store, extracts, LOAD)
    return added


def load_by_wall_clock(store: Store, files: DataFrame) -> DataFrame:
    """Load filtered extracts into the table keyed by wall-clock string, and return the added rows."""
    join_keys = ["unit_name", "wall_time"]
    wall_ts = wall_clock("wall_time")
    extracts = stage(parse_extracts(files, FILTERED))
    deduped = stage(
        loading.deduplicate_by_wall_clock(cleaning.clean_cells(extracts, store.rules))
    )
    dates = BatchExtent.of(deduped, wall_ts).dates
    new_rows = with_partition_date(
        deduped.join(store.wall_clock_readings.read(dates), join_keys, "left_anti"),
        wall_ts,
    )
    added = store.wall_clock_readings.append(clustered(new_rows), dates=dates)
    record_statuses(store, extracts, WALL_CLOCK_LOAD)
    return added.drop("ts_date")


def load_feed_rows(
    store: Store, rows: DataFrame, *extra_columns: str, tag: str | None = None
) -> LoadResult:
    """Clean and load fetched feed rows, passing ``extra_columns`` through to the result."""
    deduped = stage(
        deduplicate_readings(filter_monitored_rows(rows, store.rules), *extra_columns)
    )
    rejected = deduped.filter(
        F.col("value").isNull() & F.col("published_value").isNotNull()
    )
    units, _ = run_concurrently(
        store.spark,
        lambda: add_units(store, deduped.select("name"), tag),
        lambda: append_if_absent(
            store.rejected_feed, rejected.drop("value", *extra_columns), "ts"
        ),
    )
    candidates, extent = _prepare_candidates(store, deduped.drop("published_value"))
    return LoadResult(units, add_readings(store, candidates, extent, tag))
