"""Compute live alerts and state updates from a micro-batch of readings and the current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.fleet import is_stale, latest_timestamp
from wattledger.operators.history import get_rated_readings
from wattledger.operators.loading import READING_KEY, get_first_arrivals
from wattledger.operators.outages import find_state_changes
from wattledger.operators.sequences import with_running_aggregate
from wattledger.rules import DEFAULT_RULES, Rules


def get_new_readings(
    arrivals: DataFrame,
    state: DataFrame,
    units: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rated unit's readings that are newer than its ``ts`` in ``state``.

    Readings are deduplicated by unit and timestamp, keeping the first arrival.
    """
    unit_state = units.join(
        state.select("unit_id", F.col("ts").alias("known_ts")), "unit_id", "left"
    )
    readings = get_rated_readings(
        get_first_arrivals(arrivals), unit_state, ["known_ts"], rules
    )
    is_newer = F.coalesce(F.col("ts") > F.col("known_ts"), F.lit(True))
    return readings.filter(is_newer).select(*READING_KEY, "value", "seq", "is_low")


def low_alerts(readings: DataFrame, state: DataFrame, units: DataFrame) -> DataFrame:
    """Return the readings at which a unit ``entered`` the low state or ``recovered``.

    Takes the output of :func:`get_new_readings`. A reading is ignored if one with a later timestamp
    arrived first for the same unit, so out-of-order rows never trigger alerts.
    """
    with_first_seq = with_running_aggregate(
        readings, ["unit_id"], "seq", "first_seq", F.min, backwards=True
    )
    accepted = with_first_seq.filter(F.col("seq") == F.col("first_seq"))
    change = F.when(F.col("is_low"), "entered").otherwise("recovered")
    return (
        find_state_changes(accepted.unionByName(state, allowMissingColumns=True))
        .filter(F.col("seq").isNotNull())
        .join(units, "unit_id")
        .select(*READING_KEY, "name", change.alias("change"), "value", "seq")
    )


def next_low_state(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Update each unit's latest ``ts`` and ``is_low`` from :func:`get_new_readings` output."""
    by_unit = state.unionByName(readings.select(*state.columns)).groupBy("unit_id")
    return by_unit.agg(
        F.max("ts").alias("ts"), F.max_by("is_low", "ts").alias("is_low")
    )


def silent_units(
    last_seen: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return registered units with a stale ``last_ts`` and their lag behind the fleet in seconds."""
    lag = F.unix_seconds("latest_ts") - F.unix_seconds("last_ts")
    return (
        units.join(last_seen, "unit_id", "left")
        .withColumn("latest_ts", latest_timestamp(last_seen, "last_ts"))
        .filter(is_stale(rules))
        .select("unit_id", "name", "last_ts", lag.alias("silent_seconds"))
    )
