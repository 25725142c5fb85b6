"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.paths import own_folder

# Set as a Spark local property, so a job's threads inherit it but other jobs do not.
_TEMP_FOLDER_CONF_KEY = "wattledger.temporaryFolder"


def _get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="wattledger-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    shared_folder = _get_shared_folder(spark)
    parent = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_CONF_KEY) or shared_folder
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. It must not be read afterwards."""
    context = spark.sparkContext
    previous_folder = context.getLocalProperty(_TEMP_FOLDER_CONF_KEY)
    with own_folder(spark, _get_shared_folder(spark)) as folder:
        context.setLocalProperty(_TEMP_FOLDER_CONF_KEY, folder)
        try:
            yield
        finally:
            context.setLocalProperty(_TEMP_FOLDER_CONF_KEY, previous_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small DataFrame once and truncate its lineage with a reliable checkpoint."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write a large DataFrame, such as the readings, to scratch Parquet and read it back.

    This has slightly more overhead than :func:`materialize`, but uses less storage and allows
    column pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
