"""Named queries on the stored history: completeness, energy, load factor and outages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import history, outages, quality, resampling, sketches
from wattledger.plans.common import AS_OF, create_scratch_store
from wattledger.sources.inputs import read_input, read_inputs


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "production", "units")


def unit_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with data for each unit and local day."""
    return resampling.compute_daily_completeness(*_read_tables(spark, data_dir))


def hourly_grid_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each unit's readings to an hourly grid, forward-filling short gaps."""
    return resampling.resample_hourly(read_input(spark, data_dir, "production"))


def unit_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy generated and consumed per unit and local day."""
    return resampling.compute_daily_energy(read_input(spark, data_dir, "production"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record stored readings with unregistered units or null, over-capacity or stuck values."""
    findings = quality.implausible_readings(*_read_tables(spark, data_dir))
    return create_scratch_store(spark).implausible_readings.replace(findings)


def load_factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet output, load factor and low-output unit count for each stored hour."""
    return history.compute_load_factor_history(*_read_tables(spark, data_dir))


def load_factor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load factor and low-output share by site and week, with subtotals and a total."""
    return history.compute_load_factor_rollup(*_read_tables(spark, data_dir))


def load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's approximate load-duration curve."""
    return sketches.load_quantiles(*_read_tables(spark, data_dir))


def report_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the report's low-output cohort and missing-unit metrics as of each past hour."""
    return history.replay_hourly_reports(*_read_tables(spark, data_dir))


def low_share_by_age_and_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the share of time at low output by design series and ten-year age band."""
    shares = history.compute_unit_low_shares(*_read_tables(spark, data_dir), as_of)
    return history.aggregate_low_share_by_age_and_series(shares)


def low_output_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unit's low-output episodes, with their start and recovery timestamps."""
    return outages.find_low_output_episodes(*_read_tables(spark, data_dir))


def lost_energy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten units per week by energy lost to low output."""
    return outages.rank_units_by_lost_energy(*_read_tables(spark, data_dir))


def site_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when two or more units at the same site were down simultaneously."""
    return outages.find_site_outages(*_read_tables(spark, data_dir))


def sudden_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips from near full power and count other same-site units tripping around that time."""
    return outages.find_sudden_trips(*_read_tables(spark, data_dir))


def outage_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of outage hours, treating ongoing outages as right-censored."""
    return outages.estimate_recovery_curve(*_read_tables(spark, data_dir))
