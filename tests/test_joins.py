"""Tests that joins and ID assignment give the same rows across strategies and avoid skew."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import parse_ts, create_df, get_physical_plan, rows
from wattledger.operators.joins import join_dimension, range_join
from wattledger.operators.numbering import with_consecutive_ids, with_reading_ids
from wattledger.operators.partitions import BatchExtent, with_partition_date
from wattledger.operators.sequences import with_previous, with_running_aggregate

NUM_FACT_ROWS = 30_000


def skewed_join(session, how):
    """Join skewed facts (a third have key 0, some are null) to a dimension with only even keys."""
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 3 == 0, 0).when(row_id % 100 > 0, row_id % 5000).alias("key")
    )
    facts_df = session.range(NUM_FACT_ROWS).select(
        join_key, F.timestamp_seconds(300 * row_id).alias("ts")
    )
    dimension_df = session.range(0, 5000, 2).select(
        row_id.alias("key"), (-row_id).alias("detail")
    )
    return join_dimension(facts_df, dimension_df, "key", how)


def max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_is_broadcast_only_within_threshold(spark, unbroadcast, how):
    broadcast_join_df = skewed_join(spark, how)
    shuffle_join_df = skewed_join(unbroadcast, how)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert rows(shuffle_join_df) == rows(broadcast_join_df)


def test_shuffle_join_distributes_hot_key_across_partitions(unbroadcast):
    assert max_partition_rows(skewed_join(unbroadcast, "left")) < NUM_FACT_ROWS / 4


def test_window_operations_partition_hot_key_by_day(unbroadcast):
    facts_df = skewed_join(unbroadcast, "left").withColumn("one", F.lit(1))
    lagged_df = with_previous(facts_df, ["key"], [], F.col("previous.ts").isNotNull())
    running_count_df = with_running_aggregate(facts_df, ["key"], "one", "count").filter(
        "count > 0"
    )
    assert (
        max(max_partition_rows(lagged_df), max_partition_rows(running_count_df))
        < NUM_FACT_ROWS / 4
    )


def test_range_join_includes_both_bounds_and_handles_overlapping_ranges(
    spark, unbroadcast
):
    base_ts = parse_ts("2024-01-01")
    points = [
        (key, base_ts + timedelta(hours=hour))
        for key in "ab"
        for hour in range(-5, 100)
    ]
    hour_ranges = [(0, 0), (0, 50), (0, 50), (49.5, 50.5), (7, 3), (-90_000, 90_000)]
    ranges = [
        ("a", *(base_ts + timedelta(hours=hour) for hour in bounds))
        for bounds in hour_ranges
    ]
    expected = sorted(
        (ts, start_ts, end_ts)
        for key, ts in points
        for range_key, start_ts, end_ts in ranges
        if key == range_key and start_ts <= ts <= end_ts
    )
    for session in (spark, unbroadcast):
        facts_df = create_df(session, "key string, ts timestamp", points)
        ranges_df = create_df(
            session, "key string, start_ts timestamp, end_ts timestamp", ranges
        )
        assert (
            rows(range_join(facts_df, ranges_df, ["key"]), "ts", "start_ts", "end_ts")
            == expected
        )


def test_consecutive_ids_follow_sort_order_across_partitions(unbroadcast):
    names_df = unbroadcast.range(500).select(F.col("id").cast("string").alias("name"))
    numbered_df = with_consecutive_ids(names_df, "number", ["name"], F.lit(10))
    assert rows(numbered_df) == list(enumerate(sorted(map(str, range(500))), start=11))


def test_reading_ids_are_unique_and_deterministic_and_skewed_date_is_split(unbroadcast):
    num_rows, row_id = 600_000, F.col("id")
    epoch_seconds = F.when(row_id < 100, row_id * 86_400).otherwise(0)
    batch_df = unbroadcast.range(num_rows).select(
        row_id.alias("unit_id"), F.timestamp_seconds(epoch_seconds).alias("ts")
    )
    first_run_df, second_run_df = (
        with_reading_ids(with_partition_date(df), F.lit(7), BatchExtent.of(batch_df))
        for df in (batch_df, batch_df.repartition(3))
    )
    agg_exprs = [
        F.count_distinct("reading_id"),
        F.min("reading_id"),
        F.bit_xor(F.xxhash64("*")),
    ]
    assert first_run_df.agg(*agg_exprs).first()[:2] == (num_rows, 8)
    assert first_run_df.agg(*agg_exprs).first() == second_run_df.agg(*agg_exprs).first()
    assert max_partition_rows(first_run_df.filter("reading_id > 0")) < num_rows * 0.7
