"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A long-running stream would otherwise retain the checkpoints of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default 100, and a stream needs them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An isolated session requests every class that generated code may reference from the driver,
    # and recompiles that code for each stream. A single application needs no session isolation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # All tasks on a new executor would block for seconds loading ICU tables to lowercase a label.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session configured with ``SETTINGS`` and any overrides."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("wattledger").config(map=settings).getOrCreate()
