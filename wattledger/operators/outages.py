"""Outage analysis: low-output episodes, lost energy, durations and concurrent outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import FULL_POWER_RATIO, is_low
from wattledger.operators.history import get_rated_readings
from wattledger.operators.register import site
from wattledger.operators.sequences import (
    find_runs,
    with_previous,
    with_running_aggregate,
)
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.scratch import materialize

TRIP_WINDOW = timedelta(hours=1)


def _find_low_runs(production: DataFrame, units: DataFrame, rules: Rules) -> DataFrame:
    readings = get_rated_readings(production, units, rules=rules)
    duration_seconds = times.seconds_between(
        "start_ts", F.coalesce("next_ts", "last_ts")
    )
    low_runs = find_runs(readings, ["unit_id"], "is_low", "value").filter("is_low")
    return low_runs.withColumn("hours", duration_seconds / times.HOUR)


def find_low_output_episodes(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find maximal runs of low readings. Only a reading at or above the threshold ends a run."""
    return _find_low_runs(production, units, rules).select(
        "unit_id",
        "start_ts",
        F.col("last_ts").alias("last_low_ts"),
        F.col("next_ts").alias("recovered_ts"),
        "hours",
        F.col("length").alias("readings"),
        F.col("least").alias("min_value"),
    )


def estimate_recovery_curve(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for outage duration in hours.

    Ongoing outages are right-censored. Outages in progress at a unit's first reading have no known
    start and are excluded. The windows run over one row per distinct duration.
    """
    durations = (
        _find_low_runs(production, units, rules)
        .filter(~F.col("is_first"))
        .groupBy(F.ceil("hours").alias("hours"))
        .agg(F.count("*").alias("outages"), F.count("next_ts").alias("recovered"))
        .withColumn("at_risk", F.sum("outages").over(Window.orderBy(F.desc("hours"))))
    )
    conditional_survival = 1 - F.col("recovered") / F.col("at_risk")
    return durations.select(
        "hours",
        "at_risk",
        "recovered",
        (F.col("outages") - F.col("recovered")).alias("still_open"),
        F.product(conditional_survival).over(Window.orderBy("hours")).alias("survival"),
    )


def rank_units_by_lost_energy(
    production: DataFrame,
    units: DataFrame,
    top_n: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each week's ``top_n`` units by shortfall from nominal in hours that started low."""
    losses = (
        production.filter(F.col("value").isNotNull())
        .groupBy("unit_id", times.hour_start("ts").alias("hour_ts"))
        .agg(F.min_by("value", "ts").alias("value"))
        .join(units.filter(F.col("nominal") > 0), "unit_id")
        .filter(is_low("value", "nominal", rules.low_ratio))
        .groupBy(times.week_start("hour_ts").alias("week_start"), "unit_id", "name")
        .agg(
            F.count("*").alias("low_hours"),
            F.round(F.sum(F.col("nominal") - F.col("value")), 3).alias("lost_mwh"),
        )
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows per week.
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("lost_mwh"), "unit_id"
    )
    return (
        losses.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("week_start", "place", "unit_id", "name", "low_hours", "lost_mwh")
    )


def find_state_changes(readings: DataFrame) -> DataFrame:
    """Return the readings at which a unit's ``is_low`` changes. The initial state is not low."""
    changed = F.col("is_low") != F.col("previous.is_low").eqNullSafe(True)
    return with_previous(readings, ["unit_id"], ["is_low"], changed).drop("previous")


def _count_units_by_site(deltas: DataFrame) -> DataFrame:
    """Accumulate ``(location, ts, step)`` deltas into a running count of ``units`` per site."""
    net_deltas = deltas.groupBy("location", "ts").agg(F.sum("step").alias("step"))
    return with_running_aggregate(net_deltas, ["location"], "step", "units")


def find_site_outages(
    production: DataFrame,
    units: DataFrame,
    min_units: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the maximal periods in which at least ``min_units`` units at one site were down.

    Avoids a self-join by keeping a running count per site: +1 when a unit goes down and -1 when
    it recovers.
    """
    readings = get_rated_readings(
        production, units.filter(site().isNotNull()), ["location"], rules
    )
    deltas = find_state_changes(readings).withColumn(
        "step", F.when(F.col("is_low"), 1).otherwise(-1)
    )
    counts = _count_units_by_site(deltas).withColumn(
        "together", F.col("units") >= min_units
    )
    return (
        find_runs(counts, ["location"], "together", "units")
        .filter("together")
        .select(
            "location",
            "start_ts",
            F.col("next_ts").alias("end_ts"),
            F.col("greatest").cast("int").alias("peak_units"),
        )
    )


def _count_tripping_units(trips: DataFrame) -> DataFrame:
    """Count the distinct ``units`` that trip at the same site within ``TRIP_WINDOW`` of each trip.

    Each trip covers an interval of ``TRIP_WINDOW`` on either side. The interval is clipped where
    it overlaps the same unit's previous one, so the running sum never counts a unit twice.
    """
    exclusive_end_offset = TRIP_WINDOW + timedelta(seconds=1)
    end, previous_end = (
        times.shift_time(ts, exclusive_end_offset) for ts in ("ts", "previous.ts")
    )
    start = F.greatest(times.shift_time("ts", -TRIP_WINDOW), previous_end)

    def build_delta(ts: Column, amount: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(amount).alias("step"))

    deltas = F.array(
        build_delta(start, 1), build_delta(F.col("ts"), 0), build_delta(end, -1)
    )
    site_trips = with_previous(trips.filter(site().isNotNull()), ["unit_id"], [])
    return _count_units_by_site(site_trips.select("location", F.inline(deltas)))


def find_sudden_trips(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find drops from near full power to low output within an hour.

    ``sister_units`` counts the other units at the site that tripped within ``TRIP_WINDOW``.
    """
    is_trip = (
        F.col("is_low")
        & (F.col("previous.value") >= FULL_POWER_RATIO * F.col("nominal"))
        & (F.col("ts") <= times.shift_time("previous.ts", TRIP_WINDOW))
    )
    readings = get_rated_readings(
        production.drop("reading_id"), units, ["location"], rules
    )
    trips = materialize(with_previous(readings, ["unit_id"], ["value"], is_trip))
    return trips.join(_count_tripping_units(trips), ["location", "ts"], "left").select(
        "unit_id",
        "ts",
        "value",
        F.col("previous.ts").alias("previous_ts"),
        F.col("previous.value").alias("previous_value"),
        F.coalesce(F.col("units") - 1, F.lit(0)).alias("sister_units"),
    )
