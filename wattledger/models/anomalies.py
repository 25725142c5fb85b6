"""Daily anomaly detection for generating units.

The fixed low-output threshold misses derated units, load followers running flat, spikes and stuck
meters. This module computes four metrics per day and compares each with the same unit's median and
median absolute deviation (MAD), which are robust to outlier days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import is_low
from wattledger.models.hours import with_capacity, with_usual_load
from wattledger.rules import DEFAULT_RULES, Rules

# Minimum spread per metric, to avoid false positives on very steady units.
#   level: mean deviation from the baseline load, as a fraction of capacity
#   shape: standard deviation of the hourly residuals from the baseline
#   spike: how far the peak reading exceeds the baseline
#   frozen: fraction of hours that repeat a positive value exactly
_MIN_SPREAD = {"level": 0.02, "shape": 0.02, "spike": 0.05, "frozen": 0.04}
# Scale factor from MAD to standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 4.0


def _compute_daily_metrics(
    production: DataFrame, units: DataFrame, rules: Rules
) -> DataFrame:
    residual = F.col("load") - F.col("usual")
    prev_min = F.lag("least").over(Window.partitionBy("unit_id").orderBy("ts"))
    is_frozen = (
        (prev_min > 0) & (F.col("least") == prev_min) & (F.col("greatest") == prev_min)
    )
    peak_residual = F.greatest("greatest", -F.col("least")) / F.col("capacity") - F.col(
        "usual"
    )
    return (
        production.filter(F.col("value").isNotNull())
        .groupBy("unit_id", times.hour_start("ts").alias("ts"))
        .agg(
            F.avg("value").alias("value"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .join(units.select("unit_id", "nominal"), "unit_id")
        .withColumn("is_frozen", is_frozen)
        .transform(with_capacity)
        .transform(with_usual_load, "capacity", rules)
        .groupBy("unit_id", times.local_date("ts", rules.zone).alias("local_date"))
        .agg(
            F.count("*").cast("int").alias("hours"),
            F.count_if(is_low("least", "nominal", rules.low_ratio))
            .cast("int")
            .alias("low_hours"),
            F.avg("value").alias("mean_mw"),
            F.avg(F.col("usual") * F.col("capacity")).alias("usual_mw"),
            F.avg(residual).alias("level"),
            F.stddev_pop(residual).alias("shape"),
            F.greatest(F.max(peak_residual), F.lit(0.0)).alias("spike"),
            (F.count_if("is_frozen") / F.count("*")).alias("frozen"),
        )
    )


def score_daily_anomalies(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute an anomaly ``score`` for each registered unit and local day with non-null readings.

    The score is the day's largest absolute robust z-score across the metrics. At or above
    ``ANOMALY_THRESHOLD``, ``is_unusual`` is true and ``reason`` names the metric. The reason is
    ``outage`` instead for a level or shape anomaly on a day with ``low_hours``, which the fixed
    threshold also detects. ``usual_mw`` is the unit's baseline output for those hours when running.
    """

    def unit_median(metric: str) -> Column:
        return F.median(metric).over(Window.partitionBy("unit_id"))

    def score_metric(metric: str, min_spread: float) -> Column:
        spread = F.greatest(_MAD_TO_SIGMA * unit_median(metric), F.lit(min_spread))
        return F.struct(
            (F.col(metric) / spread).alias("score"), F.lit(metric).alias("reason")
        )

    is_anomaly = F.col("worst.score") >= ANOMALY_THRESHOLD
    is_outage = (F.col("low_hours") > 0) & F.col("worst.reason").isin("level", "shape")
    reason = F.when(is_outage, "outage").otherwise(F.col("worst.reason"))
    return (
        _compute_daily_metrics(production, units, rules)
        .withColumns(
            {name: F.abs(F.col(name) - unit_median(name)) for name in _MIN_SPREAD}
        )
        .withColumn(
            "worst",
            F.greatest(*(score_metric(*entry) for entry in _MIN_SPREAD.items())),
        )
        .select(
            "unit_id",
            "local_date",
            "hours",
            "low_hours",
            "mean_mw",
            "usual_mw",
            "worst.score",
            is_anomaly.alias("is_unusual"),
            F.when(is_anomaly, reason).alias("reason"),
        )
    )
