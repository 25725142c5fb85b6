"""Incremental status table that keeps the cost of an hourly run independent of history length."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import join_dimension
from wattledger.operators.status import advance_status
from wattledger.sources.scratch import materialize
from wattledger.sources.store import Store
from wattledger.sources.writes import APPEND, COMPACT, REPLACE, TableWrite

_TAG_TEMPLATE = "ratio{}-units{}-upto{}"


def _get_saved_status(store: Store) -> tuple[list[TableWrite], int, int]:
    """Return the latest status write and its high-water marks for unit and reading writes.

    A status computed with a different low ratio is treated as missing.
    """
    write = store.unit_status.last_write()
    pattern = _TAG_TEMPLATE.format(
        re.escape(str(store.rules.low_ratio)), r"(\d+)", r"(\d+)"
    )
    tag_match = write and re.fullmatch(pattern, write.tag)
    return ([write], int(tag_match[1]), int(tag_match[2])) if tag_match else ([], 0, 0)


def _get_writes_since(store: Store, watermark: int) -> list[TableWrite]:
    """Return reading writes after ``watermark``, skipping compactions that hold no new data."""
    writes = store.production.writes(after=watermark)
    while writes and (writes[0].kind, writes[0].tag) == (COMPACT, str(watermark)):
        watermark = writes.pop(0).number
    return writes


def _find_invalidated_units(
    store: Store, status_df: DataFrame, rewrites: list[TableWrite]
) -> DataFrame:
    """Return the units that need a full recompute due to a changed nominal or a revised reading."""
    units_df = store.units.read().select(
        "unit_id", F.col("nominal").alias("nominal_now")
    )
    rerated_df = status_df.join(units_df, "unit_id", "left").filter(
        "NOT nominal <=> nominal_now"
    )
    rewritten_df = store.production.read_writes(
        rewrites, "unit_id bigint, untouched boolean"
    )
    revised_df = rewritten_df.filter("untouched IS NULL")
    return materialize(
        rerated_df.select("unit_id").union(revised_df.select("unit_id")).distinct()
    )


def current_status(store: Store) -> DataFrame:
    """Incrementally refresh the per-unit status table and return it.

    Each saved status is tagged with the last writes it covers, so only later writes are read and
    none is counted twice. A revision or a changed nominal recomputes only the affected unit. A
    saved status is rebuilt from the full history only when the low ratio changes or unprocessed
    readings have been compacted.
    """
    status_writes, units_watermark, readings_watermark = _get_saved_status(store)
    status_df, new_writes = store.unit_status.read_writes(
        status_writes
    ), _get_writes_since(store, readings_watermark)
    unit_writes = store.units.writes(after=units_watermark)
    rewrites = [write for write in new_writes if write.kind == REPLACE]
    may_be_invalid = rewrites or any(write.kind != APPEND for write in unit_writes)
    if not new_writes and not (status_writes and may_be_invalid):
        return status_df.drop("nominal")

    if not status_writes or any(write.kind == COMPACT for write in new_writes):
        status_df, readings_df = status_df.limit(0), store.production.read()
    else:
        readings_df = store.production.read_writes(
            [w for w in new_writes if w.kind == APPEND]
        )
        if (
            may_be_invalid
            and not (
                stale_ids_df := _find_invalidated_units(store, status_df, rewrites)
            ).isEmpty()
        ):
            status_df, readings_df = (
                df.join(stale_ids_df, "unit_id", "left_anti")
                for df in (status_df, readings_df)
            )
            readings_df = readings_df.unionByName(
                join_dimension(store.production.read(), stale_ids_df, "unit_id")
            )

    units_watermark = max(
        (write.number for write in unit_writes), default=units_watermark
    )
    tag = _TAG_TEMPLATE.format(
        store.rules.low_ratio, units_watermark, store.production.last_write().number
    )
    updated_df = advance_status(status_df, readings_df, store.units.read(), store.rules)
    return store.unit_status.replace(updated_df, tag).drop("nominal")
