"""Hour buckets: groups of timestamps that are whole hours apart within a 64-hour period.

Every timestamp maps to one offset in one bucket. A unit's bucket therefore stays small at any
reporting frequency, and its occupied offsets fit in a single 64-bit bitmask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import HOUR, slot
from wattledger.operators.joins import get_shuffle_partitions

HOUR_BUCKET = "_run"

_HOURS_PER_BUCKET = 64
# Limits a task's hash table to about 200 MB, even if every reading falls in a separate bucket.
_TAKEN_PER_TASK = 2_000_000


def _offset_in_bucket() -> Column:
    return F.pmod(slot("ts", HOUR), F.lit(_HOURS_PER_BUCKET))


def with_hour_bucket(rows: DataFrame) -> DataFrame:
    """Derive ``HOUR_BUCKET`` from ``ts``. An existing column is kept to preserve partitioning."""
    bucket_start = F.unix_micros("ts") - _offset_in_bucket() * (HOUR * 1_000_000)
    return (
        rows
        if HOUR_BUCKET in rows.columns
        else rows.withColumn(HOUR_BUCKET, bucket_start)
    )


def by_run(rows: DataFrame, unit: str) -> DataFrame:
    """Repartition by ``unit`` and ``HOUR_BUCKET``, co-locating nearby rows so they compress well.

    Input that already has ``HOUR_BUCKET``, such as :func:`not_among` output, is not reshuffled.
    """
    return (
        rows
        if HOUR_BUCKET in rows.columns
        else with_hour_bucket(rows).repartition(unit, HOUR_BUCKET)
    )


def not_among(
    rows: DataFrame, taken: DataFrame, most_taken: int | None = None
) -> DataFrame:
    """Anti-join ``rows`` against ``taken`` on ``unit_id`` and ``ts``, adding ``HOUR_BUCKET``.

    ``taken`` is shuffled as one bitmask per bucket; rows from :func:`by_run` are not reshuffled.
    If ``most_taken``, an upper bound on the row count of ``taken``, is given, a shuffle hash join
    avoids sorting either side, using enough partitions to keep the hash tables small.
    """
    rows, offset_bit = with_hour_bucket(rows), F.call_function(
        "shiftleft", F.lit(1).cast("long"), _offset_in_bucket()
    )
    bitmasks = (
        with_hour_bucket(taken)
        .groupBy("unit_id", HOUR_BUCKET)
        .agg(F.bit_or(offset_bit).alias("_taken"))
    )
    if most_taken is not None:
        if most_taken > _TAKEN_PER_TASK:
            num_partitions = max(
                -(-most_taken // _TAKEN_PER_TASK),
                get_shuffle_partitions(rows.sparkSession),
            )
            # Repartition both sides: Spark overrides a partition count set on only one of them.
            rows, bitmasks = (
                side.repartition(num_partitions, "unit_id", HOUR_BUCKET)
                for side in (rows, bitmasks)
            )
        bitmasks = bitmasks.hint("shuffle_hash")
    is_unmatched = F.coalesce(F.col("_taken").bitwiseAND(offset_bit), F.lit(0)) == 0
    return (
        rows.join(bitmasks, ["unit_id", HOUR_BUCKET], "left")
        .filter(is_unmatched)
        .select(*rows.columns)
    )
