"""Resample irregular readings to hourly intervals and local calendar days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.rules import DEFAULT_RULES, Rules

# Must exceed the number of hours in the longest local day.
_HOUR_MASK_BITS = 32


def _filter_non_null_values(production: DataFrame) -> DataFrame:
    return production.filter(F.col("value").isNotNull())


def _midnight_epoch_seconds(day: Column | str, rules: Rules) -> Column:
    return F.unix_seconds(times.local_midnight(day, rules.zone))


def get_latest_by_hour(readings: DataFrame) -> DataFrame:
    """Return each unit's latest reading in the 60 minutes up to each ``hour`` slot.

    The result has at most 24 rows per unit per day, so a window over a unit's full history is safe.
    """
    by_hour = readings.groupBy("unit_id", times.next_hour_slot("ts").alias("hour"))
    return by_hour.agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def resample_hourly(production: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resample each unit's history hourly, with status ``observed``, ``carried`` or ``gap``.

    Values are forward-filled up to the gap threshold and are never backward-filled.
    """
    next_hour = F.lead("hour").over(Window.partitionBy("unit_id").orderBy("hour"))
    is_recent = F.col("hour_ts") <= times.shift_time("ts", rules.gap)
    status = (
        F.when(F.col("hour_ts") == F.col("ts"), "observed")
        .when(is_recent, "carried")
        .otherwise("gap")
    )
    return (
        get_latest_by_hour(_filter_non_null_values(production))
        .withColumn(
            "last_hour", F.coalesce(next_hour - 1, times.slot("ts", times.HOUR))
        )
        .filter(F.col("hour") <= F.col("last_hour"))
        .withColumn("hour", F.explode(F.sequence("hour", "last_hour")))
        .withColumn("hour_ts", times.hour_slot_to_timestamp("hour"))
        .select(
            "unit_id",
            "hour_ts",
            F.col("ts").alias("source_ts"),
            status.alias("status"),
            F.when(is_recent, F.col("value")).alias("value"),
        )
    )


def compute_daily_completeness(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the hours with a value for each registered unit and local day in the history."""
    day = times.local_date("ts", rules.zone)
    # A bitmask counts distinct hours in one aggregation, whereas count_distinct needs two.
    hour_bit = F.pmod(times.slot("ts", times.HOUR), F.lit(_HOUR_MASK_BITS)).cast("int")
    hour_mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), hour_bit))
    daily_coverage = (
        _filter_non_null_values(production)
        .groupBy("unit_id", day.alias("paris_date"))
        .agg(F.bit_count(hour_mask).alias("covered_hours"))
    )
    first_day, last_day = (
        F.unix_date(times.local_date(agg("ts"), rules.zone)) for agg in (F.min, F.max)
    )
    calendar = production.agg(F.sequence(first_day, last_day)).scalar()
    day_seconds = _midnight_epoch_seconds(
        F.date_add("paris_date", 1), rules
    ) - _midnight_epoch_seconds("paris_date", rules)
    return (
        units.select("unit_id", calendar.alias("days"))
        .select("unit_id", F.explode("days").alias("day"))
        .select("unit_id", F.date_from_unix_date("day").alias("paris_date"))
        .withColumn("expected_hours", (day_seconds / times.HOUR).cast("int"))
        .join(daily_coverage, ["unit_id", "paris_date"], "left")
        .fillna(0, ["covered_hours"])
        .withColumn("completeness", F.col("covered_hours") / F.col("expected_hours"))
    )


def compute_daily_energy(
    production: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the energy generated and consumed per unit and local day.

    A value applies until the unit's next value, for at most an hour. A reading whose hour crosses
    midnight is duplicated into the next day, so each unit and day is integrated independently.
    """
    epoch_seconds = F.unix_seconds("ts")
    start_day = times.local_date("ts", rules.zone)
    end_day = times.local_date(
        F.timestamp_seconds(epoch_seconds + times.HOUR - 1), rules.zone
    )
    days = F.when(start_day == end_day, F.array(start_day)).otherwise(
        F.array(start_day, end_day)
    )
    day_window = Window.partitionBy("unit_id", "paris_date").orderBy("ts")
    start = F.greatest(epoch_seconds, _midnight_epoch_seconds("paris_date", rules))
    end = F.least(
        F.unix_seconds(F.lead("ts").over(day_window)),
        epoch_seconds + times.HOUR,
        _midnight_epoch_seconds(F.date_add("paris_date", 1), rules),
    )

    def integrate_power(power: Column) -> Column:
        return F.sum(F.greatest(F.lit(0.0), power) * F.col("seconds")) / times.HOUR

    return (
        _filter_non_null_values(production)
        .withColumn("paris_date", F.explode(days))
        .withColumn("seconds", F.greatest(end - start, F.lit(0)))
        .groupBy("unit_id", "paris_date")
        .agg(
            (F.sum("seconds") / times.HOUR).alias("covered_hours"),
            integrate_power(F.col("value")).alias("generated_mwh"),
            integrate_power(-F.col("value")).alias("consumed_mwh"),
        )
    )


def hourly_output(readings: DataFrame) -> DataFrame:
    """Compute fleet output per UTC hour as the sum of each unit's mean value."""
    return (
        readings.groupBy(times.hour_start("ts").alias("hour_ts"), "unit_id")
        .agg(F.count("*").alias("readings"), F.avg("value").alias("mean_mw"))
        .groupBy("hour_ts")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("unit_count"),
            F.sum("mean_mw").alias("total_mw"),
        )
    )
