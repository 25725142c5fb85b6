"""Fleet state: current production, low-output units and units with stale or missing data.

Low output has two definitions. A unit is *currently low* if it has a low reading at the fleet's
latest timestamp. It is *last known low* if its own latest reading is low, regardless of age, so
that missing data is not mistaken for recovery. Most operators take a ``status`` DataFrame from
:mod:`wattledger.operators.status`.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import is_low, pct_of_nominal
from wattledger.rules import DEFAULT_RULES, Rules


def latest_timestamp(df: DataFrame, column: str = "ts") -> Column:
    """Return the maximum timestamp as a scalar subquery; null if the DataFrame is empty."""
    return df.agg(F.max(column)).scalar()


def is_last_known_low(rules: Rules) -> Column:
    """Check whether a unit has a positive ``nominal`` and a low ``last_value``; never null."""
    has_low_output = (F.col("nominal") > 0) & is_low(
        "last_value", "nominal", rules.low_ratio
    )
    return has_low_output.eqNullSafe(True)


def is_stale(rules: Rules) -> Column:
    """Check whether ``last_ts`` is null or lags the fleet's ``latest_ts`` beyond ``freshness``."""
    last_seen = F.col("last_ts")
    cutoff = times.shift_time("latest_ts", -rules.freshness)
    if rules.fresh_all_day:
        last_seen = times.local_date(last_seen, rules.zone)
        cutoff = times.local_date(cutoff, rules.zone)
    return F.coalesce(last_seen < cutoff, F.lit(True))


def build_fleet_state(
    status: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unit that is registered or has readings, as of the latest timestamp.

    Adds the fleet's ``latest_ts``, the ``current_value`` at that time, ``is_low_now`` and
    ``is_missing``. ``status`` is read twice, so it should be materialized or checkpointed.
    """
    is_current = F.col("last_ts") == F.col("latest_ts")
    return (
        units.join(status, "unit_id", "full")
        .withColumn("latest_ts", latest_timestamp(status, "last_ts"))
        .withColumn("current_value", F.when(is_current, F.col("last_value")))
        .withColumns(
            {
                "is_low_now": is_low(
                    "current_value", "nominal", rules.low_ratio
                ).eqNullSafe(True),
                "is_missing": F.col("name").isNotNull() & is_stale(rules),
            }
        )
    )


def down_since() -> Column:
    """Return when a unit was last at or above the low threshold, falling back to ``first_ts``."""
    return F.coalesce("last_above_ts", "first_ts")


def days_down() -> Column:
    """Return the fractional days from :func:`down_since` to the unit's latest reading."""
    return times.days_between(down_since(), "last_ts")


def fleet_snapshot(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare readings at the latest timestamp with nominal power, keeping unregistered units."""
    snapshot = production.filter(F.col("ts") == latest_timestamp(production))
    return snapshot.join(units, "unit_id", "left").select(
        "unit_id",
        "name",
        "ts",
        "value",
        "nominal",
        pct_of_nominal("value", "nominal").alias("pct_of_nominal"),
        is_low("value", "nominal", rules.low_ratio).eqNullSafe(True).alias("is_low"),
    )


def get_last_known_low_units(
    status: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the units whose latest reading is low, along with that reading."""
    return (
        units.join(status, "unit_id")
        .filter(is_last_known_low(rules))
        .select(
            "unit_id", "name", "last_ts", F.col("last_value").alias("value"), "nominal"
        )
    )


def compute_days_down(fleet_state: DataFrame) -> DataFrame:
    """Compute the days at low output for each currently low unit in :func:`build_fleet_state`."""
    return fleet_state.filter("is_low_now").select(
        "unit_id",
        "name",
        F.col("current_value").alias("value"),
        "nominal",
        down_since().alias("since_ts"),
        F.col("last_above_ts").isNull().alias("never_above"),
        days_down().alias("days_since_above_20"),
        F.floor(days_down()).cast("int").alias("whole_days"),
    )


def find_missing_units(
    fleet_state: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the registered units in :func:`build_fleet_state` with stale or missing data.

    ``missing_by_day`` flags units that are stale even under the lenient ``fresh_all_day`` rule.
    """
    missing_by_day = is_stale(replace(rules, fresh_all_day=True)).alias(
        "missing_by_day"
    )
    return fleet_state.filter("is_missing").select(
        "unit_id", "name", "last_ts", missing_by_day
    )


def cohort_conditions(rules: Rules) -> dict[str, Column]:
    """Return predicates that split units with an installation date into last known low or other."""
    has_installation_date = F.col("installation_date").isNotNull()
    has_low_output = is_last_known_low(rules)
    return {
        "low": has_installation_date & has_low_output,
        "other": has_installation_date & ~has_low_output,
    }


def mean_age(condition: Column, as_of: datetime, whole_days: bool = False) -> Column:
    """Build an aggregate expression for the mean age in years of units matching ``condition``."""
    age = times.age_years(
        "installation_date", times.timestamp_literal(as_of), whole_days
    )
    return F.avg(F.when(condition, age))


def get_other_cohort_units(
    status: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the units that have an installation date and are not in the low cohort.

    Includes units with no readings or no nominal power.
    """
    cohort_units = units.join(status, "unit_id", "left").filter(
        cohort_conditions(rules)["other"]
    )
    return cohort_units.select(
        "unit_id", "name", "installation_date", "last_value", "nominal"
    )


def compute_cohort_ages(
    status: DataFrame, units: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the unit count and mean age of each cohort, including empty cohorts."""
    cohort_stats = [
        F.struct(
            F.lit(name).alias("cohort"),
            F.count_if(is_member).alias("unit_count"),
            mean_age(is_member, as_of).alias("avg_age_years"),
            mean_age(is_member, as_of, whole_days=True).alias("avg_age_whole_days"),
        )
        for name, is_member in cohort_conditions(rules).items()
    ]
    totals = units.join(status, "unit_id", "left").agg(
        F.array(*cohort_stats).alias("cohorts")
    )
    return totals.select(F.inline("cohorts"))


def diff_low_units(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label names only in ``current`` as ``entered`` and only in ``previous`` as ``recovered``."""
    current_names = current.select("name", F.lit(1).alias("side"))
    previous_names = previous.select("name", F.lit(-1).alias("side"))
    return (
        current_names.unionByName(previous_names)
        .groupBy("name")
        .agg((F.min("side") + F.max("side")).alias("side"))
        .filter(F.col("side") != 0)
        .select(
            "name",
            F.when(F.col("side") > 0, "entered").otherwise("recovered").alias("change"),
        )
    )
