"""Helpers for starting streaming queries and replaying stored logs through them."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattledger.jobs.backlog import BATCH_BYTES
from wattledger.operators.joins import size_in_bytes
from wattledger.sources import landing_source
from wattledger.sources.files import list_dated_subfolders
from wattledger.sources.inputs import with_finite_doubles
from wattledger.sources.paths import (
    exists,
    make_folder,
    move_folder,
    paths_in,
    qualify_path,
)
from wattledger.sources.schemas import FILE_LISTING_SCHEMA
from wattledger.sources.scratch import new_scratch_path, temporary_scratch

cloudpickle.register_pickle_by_value(landing_source)

SWEEP_INTERVAL = timedelta(days=1)

# By default, Spark ignores files modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"
_QUANTILE_ACCURACY = 100


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and maintenance hook for a stream.

    ``every`` is an interval like ``"1 hour"``. If unset, the stream processes the available data
    and stops. ``upkeep`` is called before each batch that is not a retry, when all of the stream's
    writes are committed; see :class:`wattledger.jobs.maintenance.PeriodicMaintenance`.
    """

    checkpoint: str
    every: str | None = None
    upkeep: Callable[[], None] | None = None

    def has_open_batch(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint has an uncommitted batch that will be retried on restart."""

        def get_last_batch_id(log_name: str) -> int:
            names = map(
                posixpath.basename, paths_in(spark, f"{self.checkpoint}/{log_name}")
            )
            return max(map(int, filter(str.isdigit, names)), default=-1)

        return get_last_batch_id("offsets") > get_last_batch_id("commits")


def for_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(batch_df, tag)`` for each micro-batch.

    The tag is unique to the query and batch and stable across retries, so table writes that use it
    happen exactly once. Data staged during a batch is deleted when the batch ends.
    """
    is_retry = config.upkeep and config.has_open_batch(stream_df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_retry
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch(batch_df.sparkSession):
            # A retry looks up its earlier writes by tag, so they must not be compacted first.
            if config.upkeep and not is_retry:
                config.upkeep()
            handler(batch_df, f"{query_id}-{batch_id}")
        is_retry = False

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using an explicit schema.

    A backlog is processed oldest files first, in batches of ``batch_bytes`` (unlimited if None).
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return with_finite_doubles(reader.parquet(folder))


def read_listing_stream(
    spark: SparkSession,
    folder: str,
    suffix: str,
    config: StreamConfig,
    sweep_interval: timedelta = SWEEP_INTERVAL,
) -> DataFrame:
    """Stream file listings for the parts of a folder tree that have received new files.

    Every file with the suffix is emitted at least once, and again whenever its parent folder
    changes. A full listing runs once per ``sweep_interval`` to detect files modified in place, or
    on every trigger if the storage has no folder modification times. Listing always runs in
    executor tasks; see :mod:`wattledger.sources.landing_source`.
    """
    registry_path = qualify_path(spark, f"{config.checkpoint}/watched_folders")
    if not exists(spark, registry_path):
        make_folder(spark, registry_path)
        landing_source.register_subfolders(
            registry_path, list_dated_subfolders(spark, folder)
        )
    spark.dataSource.register(landing_source.LandingSource)
    reader = spark.readStream.format(landing_source.LandingSource.name()).schema(
        FILE_LISTING_SCHEMA
    )
    options = {
        "notes": registry_path,
        "suffix": suffix,
        "sweep_seconds": sweep_interval.total_seconds(),
    }
    return reader.options(folder=qualify_path(spark, folder), **options).load()


def _write_ranges(
    log_df: DataFrame, order_by: str, max_ranges: int, folder: str
) -> list[str]:
    """Write a log as up to ``max_ranges`` similar-sized ranges and return their folders in order."""
    sort_key = F.col(order_by).cast("long")
    quantiles = [index / max_ranges for index in range(max_ranges)]
    lower_bounds = set(
        log_df.agg(
            F.percentile_approx(sort_key, quantiles, _QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    if not lower_bounds:
        log_df.write.parquet(folder)
        return [folder]
    bound_flags = (
        (sort_key >= bound).cast("int") for bound in sorted(lower_bounds)[1:]
    )
    log_df.withColumn("_range", sum(bound_flags, F.lit(0))).write.partitionBy(
        "_range"
    ).parquet(folder)
    return [f"{folder}/_range={index}" for index in range(len(lower_bounds))]


def replay_log(
    log_df: DataFrame,
    order_by: str,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay a stored log through a streaming job, ordered by an integer or timestamp column.

    The log is split into ranges of one or more files, which are moved into a landing folder one at
    a time. The job resumes from its checkpoint after each move, so each range is one micro-batch.
    More than ``batches`` ranges are used if each would otherwise exceed ``batch_bytes``.
    """
    spark = log_df.sparkSession
    folder = new_scratch_path(spark, "replay")
    landing_folder = f"{folder}/landing"
    config = StreamConfig(f"{folder}/checkpoint")
    make_folder(spark, landing_folder)
    stream_df = read_parquet_stream(
        spark, f"{landing_folder}/*", log_df.schema, batch_bytes=None
    )
    batches = max(
        batches, -(-log_df.agg(size_in_bytes(log_df)).first().size // batch_bytes)
    )
    for index, range_folder in enumerate(
        _write_ranges(log_df, order_by, batches, f"{folder}/waiting")
    ):
        move_folder(spark, range_folder, f"{landing_folder}/{index}")
        start_query(stream_df, config).awaitTermination()
