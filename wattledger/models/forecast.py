"""Forecast each unit's output for the next 24 hours.

The forecast is the unit's baseline output for the hour of day, multiplied by an availability
factor for its condition and the forecast horizon. The factors are estimated across the fleet,
using the cutoff time on each earlier day as a training example.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import OVER_CAPACITY_RATIO
from wattledger.models.hours import (
    HOURS_PER_DAY,
    day_number,
    get_hourly_readings_until,
    with_usual_load,
)
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.scratch import stage

# A running unit below this fraction of its baseline is "fading", which often precedes an outage.
_FADING_RATIO = 0.9
# Round for reproducibility: distributed floating-point sums vary slightly between runs.
_SHARE_DIGITS = 6


def _previous_day_condition() -> Column:
    """Classify the unit's condition at the end of the previous day, or null if it had no data."""
    previous_day = Window.partitionBy("unit_id").orderBy("day").rangeBetween(-1, -1)
    is_fading = F.col("load") < _FADING_RATIO * F.col("usual")
    ended_low = F.max_by("is_low", "hour").over(previous_day)
    ended_fading = F.max_by(is_fading, "hour").over(previous_day)
    return (
        F.when(F.bool_and("is_low").over(previous_day), "down")
        .when(ended_low, "stopped")
        .when(ended_fading & ~F.bool_or("is_low").over(previous_day), "fading")
        .when(~ended_low, "running")
    )


def _estimate_availability(hours: DataFrame) -> DataFrame:
    """Estimate the ``share`` of baseline output delivered for each of 4 conditions and 24 horizons.

    One pseudo-observation with an unchanged condition provides a default when there is no data.
    """
    is_valid = F.abs("load") <= OVER_CAPACITY_RATIO
    actual_sum, baseline_sum = (
        F.sum(F.when(is_valid, F.col(name)).otherwise(0.0))
        for name in ("load", "usual")
    )
    prior = F.col("condition").isin("fading", "running").cast("double")
    share = F.round((actual_sum + prior) / (baseline_sum + 1), _SHARE_DIGITS)
    return hours.groupBy("condition", "step").agg(share.alias("share"))


def forecast_output(
    production: DataFrame,
    units: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``forecast_mw`` for the 24 hours after the cutoff, using only data up to the cutoff.

    Only rated units with a value in the 24 hours up to the cutoff are included.
    """
    horizon = F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_DAY))).alias("hour")
    start = F.unix_seconds(times.timestamp_literal(cutoff))
    future = (
        units.filter(F.col("nominal") > 0)
        .select("unit_id", "nominal", horizon)
        .withColumn("ts", F.timestamp_seconds(start + F.col("hour") * times.HOUR))
    )
    step = F.pmod("hour", F.lit(HOURS_PER_DAY))
    hours = stage(
        get_hourly_readings_until(production, units, cutoff, rules)
        .unionByName(future, allowMissingColumns=True)
        .transform(with_usual_load, "nominal", rules)
        .withColumn("day", day_number())
        .withColumns({"condition": _previous_day_condition(), "step": step})
        .filter(F.col("condition").isNotNull())
        .select("unit_id", "nominal", "day", "ts", "load", "usual", "condition", "step")
    )
    forecast = F.col("share") * F.col("usual") * F.col("nominal")
    return (
        hours.filter(F.col("day") == 1)
        .join(F.broadcast(_estimate_availability(hours)), ["condition", "step"])
        .select("unit_id", "ts", forecast.alias("forecast_mw"))
    )


def backtest_forecast(
    production: DataFrame,
    units: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run :func:`forecast_output` at a past cutoff and join the observed ``actual_mw``."""
    start = times.timestamp_literal(cutoff)
    end = times.timestamp_literal(cutoff + timedelta(days=1))
    actuals = production.filter(F.col("ts").between(start, end))
    return (
        forecast_output(production, units, cutoff, rules)
        .join(actuals, ["unit_id", "ts"], "left")
        .select("unit_id", "ts", F.col("value").alias("actual_mw"), "forecast_mw")
    )
