"""Predict the probability that a running unit drops to low output within a day.

A logistic regression is trained on every earlier day that a unit started in the running state. The
features cover its output shortfall from the baseline, its past rate of low-output events and its age.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import clamp, is_low
from wattledger.models.hours import (
    HOURS_PER_DAY,
    day_number,
    get_hourly_readings_until,
    with_usual_load,
)
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.scratch import materialize

_FEATURES = ["sag", "fresh_sag", "had_low", "fall_rate", "age", "undated"]

_MAX_SAG = 0.2
_MAX_AGE_YEARS = 80.0
# Smooth each unit's low-output event rate with a prior of 0.5 events in 3 days.
_PRIOR_FALLS, _PRIOR_DAYS = 0.5, 3
# A day with mostly missing hours cannot be labelled reliably.
_MIN_OBSERVED_HOURS = HOURS_PER_DAY // 2
# Inverse variance of the prior on the weight of a standardized feature.
_PRIOR_PRECISION = 2.0
# Round for reproducibility: distributed floating-point sums vary slightly between runs.
_WEIGHT_DIGITS = 4


def _get_end_of_day_states(
    production: DataFrame, units: DataFrame, cutoff: datetime, rules: Rules
) -> DataFrame:
    """Summarize each unit and day up to the cutoff, with its final running state and shortfall."""
    day_end = F.timestamp_seconds(
        F.unix_seconds(times.timestamp_literal(cutoff)) + F.col("day") * times.DAY
    )
    is_recent = F.max("ts") >= times.shift_time(day_end, -rules.gap)
    shortfall = F.max_by(1 - F.col("load") / F.col("usual"), "ts")
    return (
        get_hourly_readings_until(production, units, cutoff, rules)
        .transform(with_usual_load, "nominal", rules)
        .withColumn("day", day_number())
        .groupBy("unit_id", "installation_date", "day")
        .agg(
            F.count("*").alias("hours"),
            F.bool_or("had_low").cast("double").alias("had_low"),
            (is_recent & ~F.max_by("is_low", "ts")).alias("is_running"),
            clamp(shortfall, 0.0, _MAX_SAG).alias("sag"),
        )
    )


def _build_examples(daily_states: DataFrame, cutoff: datetime) -> DataFrame:
    """Build the features and label for each day that a unit ended in the running state.

    The label, ``fell``, is whether the unit had low output the next day. It is null when the next
    day has too little data, which is always the case for the last day.
    """
    by_day = Window.partitionBy("unit_id").orderBy("day")
    previous_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    next_state = F.lead(F.struct("day", "hours", "had_low")).over(by_day)
    is_observed = (next_state.day == F.col("day") + 1) & (
        next_state.hours >= _MIN_OBSERVED_HOURS
    )
    event_count = F.coalesce(F.sum("fell").over(previous_days), F.lit(0.0))
    age = times.age_years("installation_date", times.timestamp_literal(cutoff))
    features = {
        "fresh_sag": F.col("sag") * (1 - F.col("had_low")),
        "fall_rate": (event_count + _PRIOR_FALLS)
        / (F.count("fell").over(previous_days) + _PRIOR_DAYS),
        "age": clamp(F.coalesce(age, F.lit(0.0)), 0.0, _MAX_AGE_YEARS) / _MAX_AGE_YEARS,
        "undated": age.isNull().cast("double"),
    }
    return (
        daily_states.withColumn("fell", F.when(is_observed, next_state.had_low))
        .filter("is_running")
        .withColumns(features)
        .select("unit_id", "day", "fell", *_FEATURES)
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return an expression for the log-odds of a low-output event.

    One weighted prior row per class keeps the fit defined with no examples or no positive labels.
    The L2 penalty corresponds to a fixed prior on the weights, so it shrinks with more examples.
    """
    labelled = examples.filter(F.col("fell").isNotNull()).select(
        "fell", F.lit(1.0), *_FEATURES
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("fell"),
        F.when(F.col("id") == 1, _PRIOR_FALLS)
        .otherwise(_PRIOR_DAYS - _PRIOR_FALLS)
        .alias("days"),
        *(F.lit(0.0).alias(name) for name in _FEATURES),
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    penalty = _PRIOR_PRECISION / (labelled.count() + _PRIOR_DAYS)
    regression = LogisticRegression(labelCol="fell", weightCol="days", regParam=penalty)
    model = regression.fit(assembler.transform(prior.union(labelled)))
    weights = zip(
        model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist(), _FEATURES
    )
    intercept = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    return sum((weight * F.col(name) for weight, name in weights), intercept)


def low_output_risk(
    production: DataFrame,
    units: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict ``risk`` for each rated unit running at the cutoff, using only data up to the cutoff.

    A unit is running if its latest value is not low and no older than the gap limit.
    """
    examples = materialize(
        _build_examples(
            _get_end_of_day_states(production, units, cutoff, rules), cutoff
        )
    )
    risk = 1 / (1 + F.exp(-_fit_log_odds(examples)))
    return examples.filter(F.col("day") == 0).select("unit_id", risk.alias("risk"))


def backtest_risk(
    production: DataFrame,
    units: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run :func:`low_output_risk` at a past cutoff and join the observed outcome, ``went_low``."""
    start = times.timestamp_literal(cutoff)
    end = times.timestamp_literal(cutoff + timedelta(days=1))
    actuals = production.filter((F.col("ts") > start) & (F.col("ts") <= end))
    min_output = actuals.groupBy("unit_id").agg(F.min("value").alias("least"))
    went_low = is_low("least", "nominal", rules.low_ratio).eqNullSafe(True)
    return (
        low_output_risk(production, units, cutoff, rules)
        .join(min_output.join(units, "unit_id"), "unit_id", "left")
        .select("unit_id", went_low.alias("went_low"), "risk")
    )
