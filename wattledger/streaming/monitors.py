"""Monitoring tables maintained from a stream of arrivals or feed rows.

Small state, with one entry per unit or per hour, is managed by Spark's streaming aggregations.
State that grows with history, such as which readings have been counted, is stored in a
date-partitioned table, and each batch reads only the partitions it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.times import hour_start
from wattledger.operators import alerts
from wattledger.operators.coverage import (
    merge_coverage_intervals,
    find_nearby_intervals,
)
from wattledger.operators.feed_audit import compute_hourly_lateness
from wattledger.operators.loading import (
    READING_KEY,
    get_first_arrivals,
    is_valid_arrival,
)
from wattledger.operators.partitions import BatchExtent, clustered, with_partition_date
from wattledger.operators.resampling import hourly_output
from wattledger.sources.scratch import materialize, stage
from wattledger.sources.store import Store
from wattledger.sources.table import Table
from wattledger.streaming.batches import StreamConfig, for_each_batch


def _record_new_readings(
    counted_table: Table, arrivals: DataFrame, extent: BatchExtent, tag: str
) -> DataFrame:
    """Append and return the readings not yet in ``counted_table``. A retry returns the same rows."""
    existing_df = extent.same_period(counted_table)
    new_df = (
        get_first_arrivals(arrivals)
        .drop("seq")
        .join(existing_df, READING_KEY, "left_anti")
    )
    return counted_table.append(
        clustered(with_partition_date(new_df)), tag, extent.dates
    )


def low_state_stream(
    store: Store, arrivals: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Append to ``store.low_alerts`` whenever a unit's output becomes low or recovers.

    Keyed streaming state would send all rows of a high-volume unit through one task. To avoid that
    skew, each unit's latest timestamp and state are stored in a table and joined to the batch.
    """

    def emit_alerts(batch_df: DataFrame, tag: str) -> None:
        state_df = store.low_alert_state.read()
        units_df = store.units.read()
        readings_df = stage(
            alerts.get_new_readings(batch_df, state_df, units_df, store.rules)
        )
        store.low_alerts.append(alerts.low_alerts(readings_df, state_df, units_df), tag)
        store.low_alert_state.replace(alerts.next_low_state(readings_df, state_df), tag)

    return for_each_batch(arrivals, progress, emit_alerts)


def silent_units_stream(
    store: Store, arrivals: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Maintain ``store.silent_units`` with the units that lag the stream's latest event time."""
    last_seen_df = (
        arrivals.filter(is_valid_arrival())
        .groupBy("unit_id")
        .agg(F.max("ts").alias("last_ts"))
    )

    def refresh_silent_units(batch_df: DataFrame, tag: str) -> None:
        silent_df = alerts.silent_units(
            materialize(batch_df), store.units.read(), store.rules
        )
        store.silent_units.replace(silent_df, tag)

    return for_each_batch(last_seen_df, progress, refresh_silent_units, "complete")


def hourly_output_stream(
    store: Store, arrivals: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Maintain ``store.hourly_output``, recomputing only the hours with new readings."""

    def upsert_hourly_output(batch_df: DataFrame, tag: str) -> None:
        extent = BatchExtent.of(batch_df)
        added_df = _record_new_readings(
            store.hourly_output_counted, batch_df, extent, tag
        )
        # Small enough to broadcast: at most 24 rows per date in the batch.
        hours_df = F.broadcast(
            added_df.select(hour_start("ts").alias("hour_ts")).distinct()
        )
        counted_df = store.hourly_output_counted.read(extent.dates)
        affected_df = counted_df.join(
            hours_df, hour_start("ts") == F.col("hour_ts"), "left_semi"
        )
        store.hourly_output.upsert(hourly_output(affected_df), ["hour_ts"], tag)

    return for_each_batch(
        arrivals.filter(is_valid_arrival()), progress, upsert_hourly_output
    )


def coverage_stream(
    store: Store, arrivals: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Maintain ``store.stretches`` with each unit's contiguous coverage intervals.

    Intervals are partitioned by end date. A batch skips partitions too old to merge with its
    readings, and overwrites only those that lose or gain an interval.
    """

    def update_intervals(batch_df: DataFrame, tag: str) -> None:
        extent = BatchExtent.of(batch_df)
        added_df = _record_new_readings(store.stretches_counted, batch_df, extent, tag)
        if not extent.dates or store.stretches.has_tagged(tag):
            return
        recent_df = store.stretches.read(
            store.stretches.dates(extent.date_before(store.rules.gap))
        )
        nearby_df = materialize(find_nearby_intervals(recent_df, added_df, store.rules))
        merged_df = materialize(
            merge_coverage_intervals(nearby_df, added_df, store.rules)
        )
        dates = BatchExtent.of(nearby_df.unionByName(merged_df), "end_ts").dates
        unchanged_df = store.stretches.read(dates).join(
            nearby_df, ["unit_id", "start_ts"], "left_anti"
        )
        updated_df = with_partition_date(merged_df.unionByName(unchanged_df), "end_ts")
        store.stretches.replace_dates(clustered(updated_df), dates, tag)

    return for_each_batch(
        arrivals.filter(is_valid_arrival()), progress, update_intervals
    )


def feed_lateness_stream(
    store: Store, feed: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Maintain ``store.feed_lateness`` with publication volume and delay by country and hour."""

    def upsert_lateness(changed_hours_df: DataFrame, tag: str) -> None:
        # Materialize even if a retry skips the write, or Spark would not commit the batch's state.
        store.feed_lateness.upsert(
            materialize(changed_hours_df), ["country", "hour_ts"], tag
        )

    return for_each_batch(
        compute_hourly_lateness(feed, store.rules), progress, upsert_lateness, "update"
    )
