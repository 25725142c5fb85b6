"""Historical report metrics, aggregated by hour, by site and week, and by unit age.

Unpartitioned windows in this module run over one row per hour, regardless of fleet size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.json_text import get_json_field
from wattledger.functions.power import is_low, load_factor
from wattledger.operators.joins import join_dimension
from wattledger.operators.resampling import get_latest_by_hour
from wattledger.rules import DEFAULT_RULES, UNKNOWN, Rules

AGE_BAND_YEARS = 10


def get_rated_readings(
    production: DataFrame,
    units: DataFrame,
    attributes: list[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the non-null readings of units with a positive nominal capacity.

    Adds the unit's ``nominal``, any requested ``attributes`` and an ``is_low`` flag.
    """
    rated_units = units.filter(F.col("nominal") > 0).select(
        "unit_id", "nominal", *(attributes or [])
    )
    readings = join_dimension(
        production.filter(F.col("value").isNotNull()), rated_units, "unit_id"
    )
    return readings.withColumn("is_low", is_low("value", "nominal", rules.low_ratio))


def compute_load_factor_history(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute output, low-unit count, load factor and its 24-hour mean per stored whole hour."""
    capacity = units.agg(F.sum("nominal")).scalar()
    trailing_24h = Window.orderBy(F.unix_seconds("ts")).rangeBetween(1 - times.DAY, 0)
    hourly_readings = production.filter(times.is_whole_hour("ts"))
    return (
        join_dimension(
            hourly_readings, units.select("unit_id", "nominal"), "unit_id", "left"
        )
        .groupBy("ts")
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total_production"),
            F.count_if(is_low("value", "nominal", rules.low_ratio)).alias("low_count"),
        )
        .withColumn("capacity", capacity)
        .withColumn("load_factor", load_factor("total_production", "capacity"))
        .select("ts", "readings", "total_production", "load_factor", "low_count")
        .withColumn("load_factor_24h", F.avg("load_factor").over(trailing_24h))
    )


def compute_load_factor_rollup(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute load factor and low share of whole-hour readings by site and week, with subtotals."""
    unit_weeks = (
        get_rated_readings(
            production.filter(times.is_whole_hour("ts")), units, rules=rules
        )
        .groupBy("unit_id", times.week_start("ts").alias("week_start"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("output"),
            F.count_if("is_low").alias("low"),
        )
        .join(units, "unit_id")
        .fillna(UNKNOWN, ["location"])
    )
    levels = F.lit(["site_week", "site", "week", "fleet"])
    capacity = F.sum(F.col("readings") * F.col("nominal"))
    totals = unit_weeks.cube("location", "week_start").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("unit_id").alias("unit_count"),
        load_factor(F.sum("output"), capacity).alias("load_factor"),
        (F.sum("low") / F.sum("readings")).alias("low_share"),
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def compute_unit_low_shares(
    production: DataFrame,
    units: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``low_share`` and ``age_years`` to rated units with readings and an installation date."""
    dated_units = units.filter(F.col("installation_date").isNotNull())
    age = times.age_years(
        "installation_date", times.timestamp_literal(as_of), whole_days=True
    )
    return (
        get_rated_readings(production, dated_units, rules=rules)
        .groupBy("unit_id")
        .agg((F.count_if("is_low") / F.count("*")).alias("low_share"))
        .join(dated_units, "unit_id")
        .withColumn("age_years", age)
    )


def aggregate_low_share_by_age_and_series(low_shares: DataFrame) -> DataFrame:
    """Average the output of :func:`compute_unit_low_shares` by design series and age band."""
    series = F.coalesce(get_json_field("characteristics", "series"), F.lit("unknown"))
    age_band = F.floor(F.col("age_years") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    return low_shares.groupBy(
        series.alias("series"), age_band.cast("int").alias("age_band")
    ).agg(
        F.count("*").alias("unit_count"),
        F.sum("nominal").alias("nominal_mw"),
        F.avg("low_share").alias("mean_low_share"),
    )


def _compute_hourly_changes(
    production: DataFrame, units: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the latest timestamp, fresh-unit count and low-cohort deltas per hour with new data.

    A reading stays fresh in later hours until it exceeds the freshness threshold or the unit
    reports again. It is forward-filled only into the few hours in which it could still be fresh.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("hour")
    in_cohort = (F.col("nominal") > 0) & is_low("value", "nominal", rules.low_ratio)
    installation_day = F.when(in_cohort, F.unix_date("installation_date"))

    def delta(value: Column) -> Column:
        return value - F.lag(value, default=0).over(unit_window)

    last_hour = F.least(
        times.next_hour_slot(times.shift_time("ts", rules.freshness)),
        F.lead("hour").over(unit_window) - 1,
    )
    is_original_hour = F.col("hours_on") == 0
    totals_by_ts = (
        get_latest_by_hour(production)
        .join(units, "unit_id", "left")
        .select(
            "ts",
            F.sequence("hour", last_hour).alias("hours"),
            F.col("name").isNotNull().alias("registered"),
            delta(installation_day.isNotNull().cast("int")).alias("joined"),
            delta(F.coalesce(installation_day, F.lit(0))).alias("installed"),
        )
        .select("*", F.posexplode("hours").alias("hours_on", "hour"))
        .groupBy("hour", "ts")
        .agg(
            F.bool_or(is_original_hour).alias("is_new"),
            F.count_if("registered").alias("units"),
            F.sum(F.when(is_original_hour, F.col("joined"))).alias("joined"),
            F.sum(F.when(is_original_hour, F.col("installed"))).alias("installed"),
        )
    )
    is_fresh = F.col("ts") >= times.shift_time("latest_ts", -rules.freshness)
    latest_ts = F.max(F.when(F.col("is_new"), F.col("ts"))).over(
        Window.partitionBy("hour")
    )
    return (
        totals_by_ts.withColumn("latest_ts", latest_ts)
        .filter(F.col("latest_ts").isNotNull())
        .groupBy("hour", "latest_ts")
        .agg(
            F.sum(F.when(is_fresh, F.col("units"))).alias("fresh"),
            F.sum("joined").alias("joined"),
            F.sum("installed").alias("installed"),
        )
    )


def replay_hourly_reports(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct the report's low-cohort metrics and missing-unit count as of each hour.

    Avoids a cross join of units and hours: each unit contributes only deltas for entering and
    leaving the cohort, which are accumulated with a running sum over the hours.
    """
    hour_window = Window.orderBy("hour")
    last_hour = F.coalesce(
        F.lead("hour").over(hour_window) - 1, times.slot("latest_ts", times.HOUR)
    )
    registered_count = units.agg(F.count("*")).scalar()
    run_day = F.col("run") / (times.DAY / times.HOUR)
    mean_age_days = run_day - F.try_divide("installed", "low_cohort_size")
    return (
        _compute_hourly_changes(production, units, rules)
        .withColumns(
            {
                "last_hour": last_hour,
                "low_cohort_size": F.sum("joined").over(hour_window),
                "installed": F.sum("installed").over(hour_window),
            }
        )
        .filter(F.col("hour") <= F.col("last_hour"))
        .withColumn("run", F.explode(F.sequence("hour", "last_hour")))
        .select(
            times.hour_slot_to_timestamp("run").alias("run_ts"),
            "latest_ts",
            "low_cohort_size",
            (mean_age_days / times.DAYS_PER_YEAR).alias("low_cohort_age"),
            (registered_count - F.col("fresh")).alias("missing_count"),
        )
    )
