"""Task utilities shared across operators: row keys, per-worker state and shared file I/O."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.joins import join_dimension
from wattledger.sources.file_tasks import resolve_filesystem

NODE_TYPE = "struct<id: bigint, text_hash: bigint>"

_BYTES_PER_READER = 16 * 1024 * 1024
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def node_key(id_col: str, text_col: str) -> Column:
    """Build the composite ``node`` key, which sorts by id and disambiguates ids by text hash."""
    row_id = F.col(id_col).cast("long").alias("id")
    return (
        F.struct(row_id, F.xxhash64(text_col).alias("text_hash"))
        .cast(NODE_TYPE)
        .alias("node")
    )


def salted_lookup(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`join_dimension` salted by source partition id, to spread even identical rows."""
    return join_dimension(df, dimension, key, how, salt_by=F.spark_partition_id())


class WorkerSingleton:
    """Lazily evaluates and caches ``factory(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no query plan still needs it."""
        self._state.destroy()


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 8 * 1024 * 1024) -> None:
    """Cap the size of the Arrow batches sent to Python, unless the session already sets a limit.

    A UDF that adds a large column cannot split its own batch, as it must return the whole result at
    once. The setting is session-wide, so applications should call this, not operators.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, max_bytes)


def choose_partition_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return a partition count that uses every core and averages at most ``target_size`` each."""
    return max(
        spark.sparkContext.defaultParallelism, -(-(total_size or 0) // target_size)
    )


@contextmanager
def new_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and output stream of a file that is moved into place once fully written.

    File names are unique per task attempt. Readers only use the names that Spark committed to a
    manifest, so orphaned files from failed or duplicate attempts are never read.
    """
    file_system, folder = resolve_filesystem(folder_uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    temp_path = f"{folder}/.{file_name}.unfinished"
    with file_system.open_output_stream(
        temp_path, None, buffer_size=1024 * 1024
    ) as stream:
        yield file_name, stream
    file_system.move(temp_path, f"{folder}/{file_name}")


def open_file(folder_uri: str, file_name: str) -> pa.NativeFile:
    """Open a file in ``folder_uri`` for random-access reads."""
    file_system, folder = resolve_filesystem(folder_uri)
    return file_system.open_input_file(f"{folder}/{file_name}")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest, choosing the partition count from its total ``n_bytes``."""
    total_bytes = manifest.agg(F.sum("n_bytes")).first()[0]
    return manifest.repartition(
        choose_partition_count(manifest.sparkSession, total_bytes, _BYTES_PER_READER)
    )
