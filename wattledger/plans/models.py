"""Named queries for estimation, prediction and clustering."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models import (
    anomalies,
    capacity,
    forecast,
    imputation,
    profiles,
    regression,
    risk,
)
from wattledger.operators.history import compute_unit_low_shares
from wattledger.plans.common import AS_OF
from wattledger.sources.inputs import read_inputs


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "production", "units")


def _get_holdout_cutoff(production: DataFrame) -> datetime:
    """Return the cutoff that holds out the last 24 hours of readings for testing."""
    max_epoch = production.agg(F.unix_seconds(F.max("ts"))).first()[0]
    return (
        AS_OF if max_epoch is None else datetime.fromtimestamp(max_epoch, UTC)
    ) - timedelta(days=1)


def estimate_unit_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit capacity from readings, to fill in or check manually entered nominal power."""
    return capacity.estimate_capacity(*_read_tables(spark, data_dir))


def forecast_unit_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a day-ahead forecast of each unit's hourly output on the last stored day."""
    production, units = _read_tables(spark, data_dir)
    cutoff = _get_holdout_cutoff(production).replace(minute=0, second=0)
    return forecast.backtest_forecast(production, units, cutoff)


def low_output_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each running unit's day-ahead probability of low output on the last stored day."""
    production, units = _read_tables(spark, data_dir)
    return risk.backtest_risk(production, units, _get_holdout_cutoff(production))


def operating_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units into four clusters by their daily output profile."""
    return profiles.cluster_profiles(
        profiles.compute_daily_profiles(*_read_tables(spark, data_dir))
    )


def age_effect_regression(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Regress the share of low output on unit age, controlling for unit size."""
    return regression.fit_age_effect(
        compute_unit_low_shares(*_read_tables(spark, data_dir), as_of)
    )


def impute_unpublished_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute output for gaps that cannot be backfilled."""
    return imputation.impute_hours(
        *read_inputs(spark, data_dir, "production", "units", "feed")
    )


def unusual_unit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far, and in what way, each unit-day deviates from the unit's baseline."""
    return anomalies.score_daily_anomalies(*_read_tables(spark, data_dir))
