"""Aggregate the reading history into one status row per unit for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.power import is_low, pct_of_nominal
from wattledger.operators.joins import join_dimension
from wattledger.rules import DEFAULT_RULES, Rules


def get_latest_readings(production: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``readings``, ``first_ts``, ``last_ts`` and ``last_value`` (even if null) per unit.

    Runs in a single pass with a map-side combine, so high-volume units do not cause skew.
    ``extra_aggs`` are computed in the same pass.
    """
    return production.groupBy("unit_id").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        *extra_aggs,
    )


def unit_status(
    production: DataFrame,
    units: DataFrame,
    *extra_aggs: Column,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extend :func:`get_latest_readings` with ``last_above_ts``.

    This is the last time the unit's output was at or above the low-output threshold.
    """
    with_nominal = join_dimension(
        production, units.select("unit_id", "nominal"), "unit_id", "left"
    )
    above_ts = F.when(~is_low("value", "nominal", rules.low_ratio), F.col("ts"))
    return get_latest_readings(
        with_nominal, F.max(above_ts).alias("last_above_ts"), *extra_aggs
    )


def advance_status(
    status: DataFrame,
    readings: DataFrame,
    units: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge newly stored readings, including late-arriving ones, into a store's status table.

    Besides the :func:`unit_status` columns, the table tracks the number of readings ``added`` from
    arrivals, the ``last_reading_id``, so a load can allocate ids without scanning the history, and
    the ``nominal`` used for the low-output threshold.
    """
    nominal = F.max("nominal").alias("nominal")
    last_id = F.max("reading_id").alias("last_reading_id")
    metadata_aggs = (F.count("seq").alias("added"), last_id, nominal)
    return (
        status.unionByName(unit_status(readings, units, *metadata_aggs, rules=rules))
        .groupBy("unit_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("added").alias("added"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("last_value", "last_ts").alias("last_value"),
            F.max("last_above_ts").alias("last_above_ts"),
            F.max("last_reading_id").alias("last_reading_id"),
            nominal,
        )
    )


def get_registered_unit_status(status: DataFrame, units: DataFrame) -> DataFrame:
    """Return each registered unit's status and latest load factor, even if it has no readings."""
    return units.join(status, "unit_id", "left").select(
        "unit_id",
        "name",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "first_ts",
        "last_ts",
        "last_value",
        pct_of_nominal("last_value", "nominal").alias("pct_of_nominal"),
    )


def get_latest_unit_value(
    production: DataFrame, units: DataFrame, unit_name: str
) -> DataFrame:
    """Return a unit's latest reading as one row, with nulls if it is unknown or has no readings."""
    unit_id = units.filter(F.col("name") == unit_name).agg(F.min("unit_id")).scalar()
    return production.filter(F.col("unit_id") == unit_id).agg(
        F.lit(unit_name).alias("name"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
    )
