"""Data quality checks for stored readings that would distort a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.power import OVER_CAPACITY_RATIO
from wattledger.operators.joins import join_dimension
from wattledger.operators.sequences import filter_rows_in_long_runs

MIN_FLATLINE_READINGS = 6


def implausible_readings(production: DataFrame, units: DataFrame) -> DataFrame:
    """Return readings that fail a quality check, each with the first ``reason`` that applies.

    The reasons are ``unregistered``, ``null_value``, ``over_capacity`` and ``frozen`` (the same
    positive value in at least ``MIN_FLATLINE_READINGS`` consecutive readings).
    """
    nominal, value = F.col("nominal"), F.col("value")
    reason = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(value.isNull(), "null_value")
        .when(
            (nominal > 0) & (F.abs(value) > OVER_CAPACITY_RATIO * nominal),
            "over_capacity",
        )
    )
    registered_units = units.select(
        "unit_id", "nominal", F.lit(True).alias("registered")
    )
    checked_readings = join_dimension(
        production, registered_units, "unit_id", "left"
    ).select("reading_id", "unit_id", "ts", "value", reason.alias("reason"))
    flatline_readings = (
        filter_rows_in_long_runs(
            checked_readings, ["unit_id"], "value", MIN_FLATLINE_READINGS
        )
        .filter(F.col("reason").isNull() & (value > 0))
        .withColumn("reason", F.lit("frozen"))
    )
    return checked_readings.filter(F.col("reason").isNotNull()).unionByName(
        flatline_readings
    )
