"""Readers for input tables: Parquet files or folders with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.power import finite_or_null
from wattledger.sources.schemas import INPUT_TABLE_SCHEMAS


def with_finite_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, so comparisons and sums need not handle them."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, replacing non-finite doubles with null."""
    return with_finite_doubles(spark.read.schema(schema).parquet(path))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLE_SCHEMAS[name])


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of extracts for parsing.

    Spark sizes partitions by compressed bytes, which underestimates the cost of parsing extracts.
    The table is therefore repartitioned if it has fewer Parquet files than there are cores.
    """
    extracts = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        extracts.repartition(num_cores, "file_name")
        if len(extracts.inputFiles()) < num_cores
        else extracts
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_input(spark, data_dir, name) for name in names]
