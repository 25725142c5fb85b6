"""Access folders of individually named text files as DataFrames with one row per file.

Spark's file sources silently skip empty files and names that start with ``_`` or ``.``, and its
writers generate their own file names. Downloads can have such names, and downstream consumers
expect exact names, so these files are listed and opened directly in Spark tasks.

A folder may be flat or have dated subfolders to any depth, such as ``2024-11-05`` or ``2024/11``.
``file_name`` is the path relative to the folder. Subfolders with other names are ignored.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources import file_tasks
from wattledger.sources.paths import make_folder, qualify_path
from wattledger.sources.schemas import FILE_LISTING_SCHEMA
from wattledger.sources.scratch import materialize, new_scratch_path, temporary_scratch

cloudpickle.register_pickle_by_value(file_tasks)

_BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 64 * 1024
_LISTING_TASKS_PER_CORE = 4


def _walk(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List files and dated subfolders recursively, repartitioning the folders at each level."""
    list_level = partial(
        file_tasks.list_subfolders, qualify_path(spark, folder), suffix
    )
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_name"))
    levels = []
    while True:
        levels.append(materialize(folders.mapInArrow(list_level, FILE_LISTING_SCHEMA)))
        folders = levels[-1].filter(F.col("file_name").endswith("/"))
        if not (num_folders := folders.count()):
            return reduce(DataFrame.union, levels)
        folders = folders.repartition(min(num_folders, max_tasks), "file_name")


def list_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Snapshot the ``file_name``, ``modified_at`` and ``size`` of files ending in ``suffix``.

    Tasks write the listing directly to shared storage. A missing folder returns no rows.
    """
    return _walk(spark, folder, suffix).filter(~F.col("file_name").endswith("/"))


def list_dated_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of dated subfolders at any depth, each with a trailing slash."""
    return [row.file_name for row in _walk(spark, folder, suffix="/").collect()]


def add_folder_sizes(folders: DataFrame) -> DataFrame:
    """Add the number of Parquet ``files`` under each row's ``folder`` and their total ``bytes``."""
    repartitioned = folders.repartition(
        folders.sparkSession.sparkContext.defaultParallelism
    )
    schema = f"{folders.schema.toDDL()}, files bigint, bytes bigint"
    return repartitioned.mapInArrow(file_tasks.measure_folders, schema)


def read_cost_bytes() -> Column:
    """Estimate the cost of reading a listed file in bytes: its size plus a fixed open cost."""
    return F.col("size") + _FILE_OPEN_COST_BYTES


def read_file_contents(folder: str, listing: DataFrame) -> DataFrame:
    """Replace each listed file's ``size`` with its ``content``, scaling parallelism to read cost.

    The content is null if a file cannot be opened, and empty if it is not UTF-8. A file is opened
    only if its content is used after all filters on the other columns.
    """
    spark = listing.sparkSession
    uri = qualify_path(spark, folder)

    @F.arrow_udf("string")
    def read_content(names: pa.Array) -> pa.Array:
        return file_tasks.read_texts(uri, names)

    num_files, total_cost = listing.agg(F.count("*"), F.sum(read_cost_bytes())).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (total_cost or 0) // _BYTES_PER_TASK
    )
    repartitioned = listing.drop("size").repartition(
        max(min(num_files, num_tasks), 1), "file_name"
    )
    return repartitioned.withColumn("content", read_content("file_name"))


def read_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read the files ending in ``suffix`` as ``file_name``, ``modified_at`` and ``content``."""
    return read_file_contents(folder, list_folder(spark, folder, suffix))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from the files that are visible to Spark's text source.

    Unlike :func:`read_folder`, this splits large files across tasks but does not keep line order.
    """
    lines = spark.read.text(folder, lineSep="\n")
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def write_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``(file_name, line_no, line)`` rows as UTF-8 files, and return their listing.

    Lines are streamed to disk in order, so no file has to fit in memory. An existing file with
    the same name is overwritten atomically; other files in the folder are unaffected.
    """
    make_folder(lines.sparkSession, folder)
    write_partition = partial(
        file_tasks.write_lines, qualify_path(lines.sparkSession, folder)
    )
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    return materialize(
        sorted_lines.select("file_name", "line").mapInArrow(
            write_partition, FILE_LISTING_SCHEMA
        )
    )


def write_large_files(lines: DataFrame, folder: str) -> None:
    """Write files like :func:`write_files`, for skewed data where one file may hold most lines.

    Lines are evenly range-partitioned, sorted and written in parallel to part files in shared
    scratch space. The single task that writes each target file then only has to copy bytes.
    """
    spark = lines.sparkSession
    sort_cols = ("file_name", "line_no")
    make_folder(spark, folder)
    with temporary_scratch(spark):
        parts_uri = qualify_path(spark, new_scratch_path(spark, "parts"))
        make_folder(spark, parts_uri)
        sorted_lines = lines.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        write_partition = partial(file_tasks.write_parts, parts_uri)
        chunks = sorted_lines.select("file_name", "line").mapInArrow(
            write_partition, file_tasks.CHUNK_SCHEMA
        )
        chunks_by_file = chunks.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )
        sorted_chunks = chunks_by_file.sortWithinPartitions(
            "file_name", "part", "start"
        )
        concat_chunks = partial(
            file_tasks.join_parts, parts_uri, qualify_path(spark, folder)
        )
        sorted_chunks.mapInArrow(concat_chunks, FILE_LISTING_SCHEMA).count()
