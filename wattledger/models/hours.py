"""Hourly load and baseline load per unit, shared by the models.

A unit has at most 24 rows per day regardless of its reporting frequency, so windows over its full
history are safe. ``spread_by`` names columns that are functionally dependent on the unit and
already partition the rows, which lets these windows avoid a shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import FULL_POWER_RATIO, is_low, is_running
from wattledger.rules import Rules

HOURS_PER_DAY = 24


def _ordered_mean(values: Column, *keys: str) -> Column:
    """Return the mean per unit and ``keys``, summed in time order for a deterministic result."""
    by_time = Window.partitionBy("unit_id", *keys).orderBy("ts")
    full_window = by_time.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.avg(values).over(full_window)


def with_capacity(hours: DataFrame, *spread_by: str) -> DataFrame:
    """Add ``capacity``: ``nominal`` if positive, else the unit's mean positive value, else 1."""
    value, nominal = F.col("value"), F.col("nominal")
    rated = F.when(nominal > 0, nominal)
    observed = _ordered_mean(F.when(value > 0, value), *spread_by)
    return hours.withColumn("capacity", F.coalesce(rated, observed, F.lit(1.0)))


def with_usual_load(
    hours: DataFrame, capacity: str, rules: Rules, *spread_by: str
) -> DataFrame:
    """Add ``load`` (``value`` divided by the capacity column) and its baseline, ``usual``.

    The baseline is the unit's mean load while running at the same local hour of day.
    """
    running_load = F.when(is_running("value", capacity, rules.low_ratio), F.col("load"))
    load = F.col("value") / F.col(capacity)
    return (
        hours.withColumns({"load": load, "_clock": times.hour_of_day("ts", rules.zone)})
        .withColumn(
            "_level",
            F.coalesce(
                _ordered_mean(running_load, *spread_by), F.lit(FULL_POWER_RATIO)
            ),
        )
        .withColumn(
            "usual",
            F.coalesce(_ordered_mean(running_load, *spread_by, "_clock"), "_level"),
        )
        .drop("_clock", "_level")
    )


def get_hourly_readings_until(
    production: DataFrame, units: DataFrame, cutoff: datetime, rules: Rules
) -> DataFrame:
    """Return the latest reading per rated unit and ``hour`` up to the cutoff, with unit attributes.

    Hour 0 ends at the cutoff and earlier hours are negative. ``is_low`` flags whether the latest
    reading is low, and ``had_low`` whether any reading in the hour is.
    """
    end = times.timestamp_literal(cutoff)
    hour = F.ceil(times.seconds_between(end, "ts") / times.HOUR).alias("hour")
    return (
        production.filter(F.col("value").isNotNull() & (F.col("ts") <= end))
        .groupBy("unit_id", hour)
        .agg(
            F.max("ts").alias("ts"),
            F.max_by("value", "ts").alias("value"),
            F.min("value").alias("least"),
        )
        .join(units.filter(F.col("nominal") > 0), "unit_id")
        .withColumn("is_low", is_low("value", "nominal", rules.low_ratio))
        .withColumn("had_low", is_low("least", "nominal", rules.low_ratio))
    )


def day_number() -> Column:
    """Convert the ``hour`` index to a day index: day 0 ends at the cutoff and day 1 follows it."""
    return F.ceil(F.col("hour") / HOURS_PER_DAY)
