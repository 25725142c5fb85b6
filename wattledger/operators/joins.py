"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.functions.times import HOUR, slot
from wattledger.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.wattledger.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_HOT_KEY_SHARE = 0.001
_BUCKETS_PER_RANGE = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed in-memory size of ``df``."""
    variable_width_cols = (
        name for name, dtype in df.dtypes if "string" in dtype or "array" in dtype
    )
    string_cols = (F.col(name).cast("string") for name in variable_width_cols)
    fixed_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    row_size = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in string_cols), fixed_size
    )
    return F.coalesce(F.sum(row_size), F.lit(0)).alias("size")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "inner",
    salt_by: ColumnOrName = "ts",
) -> DataFrame:
    """Join facts to a dimension that is unique on ``join_key``; ``how`` is ``inner`` or ``left``.

    The dimension is broadcast if its estimated size is within ``BROADCAST_LIMIT_SETTING``.
    Otherwise a sort-merge join is used, and facts with hot keys (at most a thousand keys) are
    salted on ``salt_by`` to spread them across all partitions.
    """
    spark = facts.sparkSession
    if dimension.agg(size_in_bytes(dimension)).first().size <= _get_broadcast_limit(
        spark
    ):
        return facts.join(F.broadcast(dimension), join_key, how)

    key_hash = F.xxhash64(join_key)
    hot_key_hashes = (
        facts.select(key_hash.alias(join_key))
        .freqItems([join_key], _HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = (
        F.when(key_hash.isin(hot_key_hashes), get_shuffle_partitions(spark))
        .otherwise(1)
        .cast("long")
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(
        salted_dimension.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def range_join(facts: DataFrame, ranges: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join facts to ranges on ``join_keys`` where ``start_ts <= ts <= end_ts``.

    Timestamps are bucketed to make this an equi-join. The bucket width scales with the mean range
    length, which bounds total range replication however long any single range is. The overall
    time bounds are pushed down to the fact scan as literals.
    """
    ranges = materialize(ranges.filter(F.col("start_ts") <= F.col("end_ts")))
    stats = ranges.agg(
        size_in_bytes(ranges),
        F.min(F.unix_micros("start_ts")).alias("earliest"),
        F.max(F.unix_micros("end_ts")).alias("latest"),
        F.avg(F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias(
            "mean_length"
        ),
    ).first()
    bucket_width = max(HOUR, int(stats.mean_length or 0) // _BUCKETS_PER_RANGE)
    buckets = F.sequence(slot("start_ts", bucket_width), slot("end_ts", bucket_width))
    bucketed_ranges = ranges.withColumn("_slot", F.explode(buckets))
    can_broadcast = stats.size * (_BUCKETS_PER_RANGE + 2) <= _get_broadcast_limit(
        facts.sparkSession
    )
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(bound).cast("long"))
        for bound in (stats.earliest, stats.latest)
    )
    return (
        facts.filter(F.col("ts").between(min_ts, max_ts))
        .withColumn("_slot", slot("ts", bucket_width))
        .join(
            bucketed_ranges.hint("broadcast" if can_broadcast else "merge"),
            [*join_keys, "_slot"],
        )
        .filter(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
        .drop("_slot")
    )
