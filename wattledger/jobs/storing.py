"""Write operations for the unit register and readings. All other jobs modify them through here."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.jobs.status import current_status
from wattledger.jobs.steps import run_concurrently
from wattledger.operators import loading, register
from wattledger.operators.hour_runs import HOUR_BUCKET, not_among
from wattledger.operators.loading import READING_KEY
from wattledger.operators.numbering import max_id, with_reading_ids
from wattledger.operators.partitions import BatchExtent, clustered, with_partition_date
from wattledger.sources.scratch import stage
from wattledger.sources.store import Store
from wattledger.sources.table import Table


def append_if_absent(
    table: Table, df: DataFrame, ts_col: str, keys: list[str] | None = None
) -> DataFrame:
    """Append and return the rows missing from a log table partitioned by the date of ``ts_col``.

    Only the matching partitions are read. Rows with a null timestamp go to 1970-01-01.
    """
    partition_ts = F.coalesce(ts_col, F.timestamp_seconds(F.lit(0)))
    dates = BatchExtent.of(df, partition_ts).dates
    return table.append_missing(
        with_partition_date(df, partition_ts), keys, dates
    ).drop("ts_date")


def add_units(store: Store, names_df: DataFrame, tag: str | None = None) -> DataFrame:
    """Register the unknown units in ``names_df`` with placeholder attributes and return them."""
    units = store.units.read()
    unregistered_df, status_df = run_concurrently(
        store.spark,
        lambda: register.find_unregistered_names(names_df, units),
        lambda: current_status(store),
    )
    if unregistered_df.isEmpty():
        return store.units.read_tagged(tag)
    return store.units.append(
        register.build_new_units(unregistered_df, units, status_df, store.rules), tag
    )


def _assign_reading_ids(
    store: Store, readings_df: DataFrame, extent: BatchExtent
) -> DataFrame:
    last_id = max_id("last_reading_id", current_status(store))
    return with_reading_ids(readings_df, last_id, extent)


def add_readings(
    store: Store,
    candidates_df: DataFrame,
    extent: BatchExtent,
    tag: str | None = None,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append and return the candidates whose ``(unit_id, ts)`` key is not already stored.

    All candidates must lie within ``extent``. If they can contain duplicate keys, ``choose`` must
    deduplicate them; it receives only the new rows. The cost scales with the period that the
    candidates cover, not with the length of the history.
    """
    existing_df = extent.same_period(store.production)
    # Counting whole date partitions uses only the file footers, so no rows are scanned.
    max_existing_rows = store.production.read(extent.dates).count()
    deduped_df = choose(not_among(candidates_df, existing_df, max_existing_rows))
    new_df = with_partition_date(
        deduped_df.select(
            *READING_KEY, *deduped_df.drop(*READING_KEY, HOUR_BUCKET).columns
        )
    )
    return store.production.append(
        _assign_reading_ids(store, new_df, extent), tag, extent.dates
    )


def import_units(store: Store, units: DataFrame) -> None:
    """Import units, preserving their ids. Units that are already stored are left unchanged."""
    if store.units.last_write():
        existing_df = store.units.read()
        units = existing_df.unionByName(
            units.join(existing_df, ["unit_id", "name"], "left_anti")
        )
        for key in ("unit_id", "name"):
            if duplicate := units.groupBy(key).count().filter("count > 1").first():
                raise ValueError(
                    f"Two different units would have the {key} {duplicate[key]!r}"
                )
    store.units.replace(units)


def import_readings(store: Store, production: DataFrame) -> None:
    """Import historical readings. An empty store loads them as is, including their reading ids."""
    if store.production.last_write():
        add_readings(store, production.drop("reading_id"), BatchExtent.of(production))
    else:
        store.production.append(clustered(with_partition_date(production)))


def append_arrivals(store: Store, arrivals_df: DataFrame) -> DataFrame:
    """Append the first valid arrival per new ``(unit_id, ts)`` and return those rows with ``seq``."""
    invalid_df = arrivals_df.filter(~loading.is_valid_arrival()).distinct()
    extent, *_ = run_concurrently(
        store.spark,
        lambda: BatchExtent.of(arrivals_df.filter(loading.is_valid_arrival())),
        lambda: append_if_absent(
            store.unusable_arrivals, invalid_df, "received_at", ["seq"]
        ),
        lambda: current_status(store),
    )
    return add_readings(store, loading.get_first_arrivals(arrivals_df), extent)


def apply_revisions(store: Store, arrivals_df: DataFrame) -> DataFrame:
    """Upsert the latest valid arrival per ``(unit_id, ts)`` and return the resulting changes.

    Only the affected date partitions are rewritten, in a single write. Updated rows keep their ids.
    Unchanged rows are flagged ``untouched`` in the files to avoid recomputing their units' status.
    """
    existing_df = BatchExtent.of(
        arrivals_df.filter(loading.is_valid_arrival())
    ).same_period(store.production)
    changes_df = stage(
        loading.revisions(existing_df, loading.get_last_arrivals(arrivals_df))
    )
    extent = BatchExtent.of(changes_df)
    if extent.rows_per_day:
        readings_df = with_partition_date(changes_df.drop("old_value", "action"))
        is_new = F.col("reading_id").isNull()
        inserts_df = _assign_reading_ids(
            store, readings_df.filter(is_new).drop("reading_id"), extent
        )
        unmatched_df = store.production.read(extent.dates).join(
            changes_df, READING_KEY, "left_anti"
        )
        untouched_df = unmatched_df.withColumn("untouched", F.lit(True))
        upserts_df = readings_df.filter(~is_new).unionByName(inserts_df)
        merged_df = untouched_df.unionByName(upserts_df, allowMissingColumns=True)
        store.production.replace(clustered(merged_df), dates=extent.dates)
    return changes_df.select(*READING_KEY, "action", "old_value", "value", "seq")


def update_units(store: Store, updates_df: DataFrame, as_of: datetime) -> DataFrame:
    """Apply manual updates effective at ``as_of``; return the register with each unit's ``action``."""
    units = store.units.read()
    used_ids_df = current_status(store)
    updated_df = register.apply_unit_updates(
        units, updates_df, used_ids_df, as_of, store.rules
    )
    return store.units.replace(updated_df)
