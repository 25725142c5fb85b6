"""File system helpers built on Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as an absolute URI, using the default file system if it has no scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def paths_in(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths in the JVM: one Py4J call per path takes far longer than the listing itself.
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    array_to_string = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString
    listing = "," + array_to_string(to_paths(file_system.listStatus(hadoop_path)))[1:-1]
    parent = file_system.makeQualified(hadoop_path).toString()
    return [f"{parent}/{name}" for name in listing.split(f",{parent}/")[1:]]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary folder under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    make_folder(spark, path)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder so that all its files appear at the target path at once."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")
