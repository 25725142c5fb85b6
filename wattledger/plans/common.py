"""Defaults and scratch store helpers shared by the named queries."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs.steps import run_concurrently
from wattledger.jobs.storing import import_readings, import_units
from wattledger.operators.joins import join_dimension
from wattledger.sources.inputs import read_input
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.store import Store

# Default as-of timestamp and highlighted unit for the named queries.
AS_OF = datetime(2024, 11, 5, 12, 50, tzinfo=UTC)
HIGHLIGHTED_UNIT = "VELMORAC 1"

_TABLE_IMPORTERS = {"units": import_units, "production": import_readings}


def create_scratch_store(
    spark: SparkSession, data_dir: str | None = None, *tables: str
) -> Store:
    """Create a store in the shared scratch space with copies of the given input tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    import_tasks = (
        partial(_TABLE_IMPORTERS[name], store, read_input(spark, data_dir, name))
        for name in tables
    )
    run_concurrently(spark, *import_tasks)
    return store


def get_readings_from_files(store: Store) -> DataFrame:
    """Return the stored readings loaded from extract files, each with its unit's ``name``."""
    inserted = store.production.read().filter(F.col("file_name").isNotNull())
    with_names = join_dimension(
        inserted, store.units.read().select("unit_id", "name"), "unit_id"
    )
    return with_names.select("name", "ts", "unit_id", "value", "file_name")
