"""Distributed row numbering and id generation."""

import math
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.joins import get_shuffle_partitions
from wattledger.operators.partitions import BatchExtent
from wattledger.sources.scratch import materialize

_MIN_BUCKET_ROWS = 100_000
_MAX_BUCKET_ROWS = 4_000_000


def with_consecutive_ids(
    df: DataFrame, id_col: str, order_by: list[str], start_after: Column
) -> DataFrame:
    """Assign consecutive ids in ``order_by`` order, starting at ``start_after + 1``.

    Rows are range-sorted and checkpointed, so executor loss cannot move them between partitions.
    Each partition then needs only the row count of the preceding partitions. These offsets are
    embedded in the query plan as literals.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.count("*"), F.max("_position")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, *_ in partition_stats), default=0)
    )
    running_count = 0
    for partition_id, count, last_position in sorted(partition_stats):
        running_count += count
        offsets[partition_id] = running_count - last_position
    offset = F.expr(f"array({', '.join(map('{}L'.format, offsets))})[_part]")
    return sorted_df.select(
        (F.col("_position") + offset + start_after).alias(id_col), *df.columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, amount: Column, order_by: list[str]
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows in ``order_by`` order.

    As in :func:`with_consecutive_ids`, only one total per sorted partition is combined globally.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_part", F.spark_partition_id())
    )
    partition_offset = F.sum(F.sum(amount)).over(Window.orderBy("_part")) - F.sum(
        amount
    )
    offsets = sorted_df.groupBy("_part").agg(partition_offset.alias("_shift"))
    partition_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_shift") + F.sum(amount).over(partition_window) - amount
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _compute_buckets_per_day(extent: BatchExtent, num_partitions: int) -> list[int]:
    daily_counts = extent.rows_per_day.values()
    bucket_size = min(
        max(sum(daily_counts) // num_partitions, _MIN_BUCKET_ROWS), _MAX_BUCKET_ROWS
    )
    return [math.ceil(count / bucket_size) for count in daily_counts]


def with_reading_ids(
    readings: DataFrame, start_after: Column, extent: BatchExtent
) -> DataFrame:
    """Assign a unique ``reading_id`` above ``start_after`` that is deterministic across retries.

    Requires ``ts_date``. For each day in ``extent``, units are hashed into as many buckets as the
    row count needs. Bucket ``k`` of ``n`` gets the ids ``k``, ``k + n``, and so on, which avoids a
    global sort. A bucket is about the target file size, so writing needs no further shuffle.
    """
    spark = readings.sparkSession
    buckets_per_day = _compute_buckets_per_day(extent, get_shuffle_partitions(spark))
    bucket_lookup = pa.table(
        {
            "ts_date": pa.array(list(extent.rows_per_day), pa.date32()),
            "_lanes": pa.array(buckets_per_day, pa.int64()),
            "_last_lane": pa.array(accumulate(buckets_per_day), pa.int64()),
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy("ts_date", "_lane").orderBy("unit_id", "ts")
    )
    return (
        readings.join(F.broadcast(spark.createDataFrame(bucket_lookup)), "ts_date")
        .withColumn(
            "_lane", F.col("_last_lane") - F.pmod(F.xxhash64("unit_id"), "_lanes")
        )
        .withColumn(
            "_number",
            (row_number - 1).cast("long") * sum(buckets_per_day) + F.col("_lane"),
        )
        .select((start_after + F.col("_number")).alias("reading_id"), *readings.columns)
    )


def max_id(id_col: str, *tables: DataFrame) -> Column:
    """Return the maximum ``id_col`` across the tables as a scalar subquery, 0 if all are empty."""
    ids = reduce(DataFrame.union, (table.select(id_col) for table in tables))
    return ids.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
