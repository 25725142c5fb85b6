"""Named queries on the current state of the fleet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.report import (
    ReportSubscription,
    publish_low_changes,
    publish_status,
)
from wattledger.operators import fleet, report, status
from wattledger.plans.common import AS_OF, HIGHLIGHTED_UNIT, create_scratch_store
from wattledger.sources.inputs import read_input, read_inputs
from wattledger.sources.low_state import read_distinct_names
from wattledger.sources.scratch import materialize


def _load_latest_readings_and_units(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    production, units = read_inputs(spark, data_dir, "production", "units")
    return status.get_latest_readings(production), units


def _load_status_and_units(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    production, units = read_inputs(spark, data_dir, "production", "units")
    return materialize(status.unit_status(production, units)), units


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.build_fleet_state(*_load_status_and_units(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fleet produces now, which units are down and for how long, and which are silent."""
    return report.build_fleet_summary(_state(spark, data_dir))


def summary_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the summary's JSON lists of low-output and missing units into rows."""
    return report.explode_summary_lists(fleet_summary(spark, data_dir))


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp, total output, capacity and load factor, without unit lists."""
    latest_readings, units = _load_latest_readings_and_units(spark, data_dir)
    return report.compute_fleet_totals(
        fleet.build_fleet_state(materialize(latest_readings), units)
    )


def fleet_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Build the fleet report and publish it once to an outbox."""
    tables = _load_status_and_units(spark, data_dir)
    return publish_status(
        create_scratch_store(spark), *tables, ReportSubscription(spotlight), as_of
    ).select(
        "report_ts",
        "load_factor",
        "spotlight_mw",
        "low_count",
        "missing_count",
        "low_cohort_size",
        "low_cohort_age",
        "other_cohort_size",
        "other_cohort_age",
        "message",
    )


def fleet_report_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    spotlight: str = HIGHLIGHTED_UNIT,
) -> DataFrame:
    """Render the report as one row per line, for fleets too large for a single message."""
    return report.render_report_lines(_state(spark, data_dir), spotlight, as_of)


def unit_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered unit's first and last reading timestamps and its latest value."""
    return status.get_registered_unit_status(
        *_load_latest_readings_and_units(spark, data_dir)
    )


def latest_unit_value(
    spark: SparkSession, data_dir: str, name: str = HIGHLIGHTED_UNIT
) -> DataFrame:
    """Return the latest reading for a unit, by default the one highlighted in the report."""
    return status.get_latest_unit_value(
        *read_inputs(spark, data_dir, "production", "units"), name
    )


def low_units_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose last known reading is low, even if they have stopped reporting."""
    return fleet.get_last_known_low_units(
        *_load_latest_readings_and_units(spark, data_dir)
    )


def other_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units outside the low-output cohort that have an installation date."""
    return fleet.get_other_cohort_units(
        *_load_latest_readings_and_units(spark, data_dir)
    )


def cohort_ages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the count and mean age of low-output units and of all other units."""
    return fleet.compute_cohort_ages(
        *_load_latest_readings_and_units(spark, data_dir), as_of
    )


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings at the latest timestamp, with their percentage of nominal capacity."""
    return fleet.fleet_snapshot(*read_inputs(spark, data_dir, "production", "units"))


def low_units_days_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with low output at the latest timestamp, with their downtime in days."""
    return fleet.compute_days_down(_state(spark, data_dir))


def missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units with no recent reading by timestamp, flagging those missing by calendar day."""
    latest_readings, units = _load_latest_readings_and_units(spark, data_dir)
    return fleet.find_missing_units(
        fleet.build_fleet_state(materialize(latest_readings), units)
    )


def saved_low_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unit names in the saved state files."""
    return read_distinct_names(read_input(spark, data_dir, "low_state_files"))


def low_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units that entered or left the saved low-output set, then save the new set."""
    current = low_units_latest(spark, data_dir)
    previous = saved_low_units(spark, data_dir)
    return publish_low_changes(create_scratch_store(spark), current, previous)
