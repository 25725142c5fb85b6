"""Validate models on held-out days or against NumPy reference implementations."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    parse_ts,
    feed_row,
    check_concurrently,
    create_df,
    rows,
    run_sql,
    make_unit_row,
)
from wattledger.models import (
    anomalies,
    capacity,
    forecast,
    imputation,
    profiles,
    regression,
    risk,
)
from wattledger.plans import models, models_sql
from wattledger.plans.common_sql import TABLE_CTES
from wattledger.sources import schemas
from wattledger.sources.inputs import read_inputs

START = parse_ts("2024-01-01 00:00+01:00")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def parametrize_datasets(query, *datasets):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, name) for name in datasets]
    )


@pytest.fixture
def result(results, query, dataset) -> pd.DataFrame:
    return results[query, dataset].result().to_pandas()


@pytest.fixture
def rated(datasets, dataset) -> pd.DataFrame:
    """Return non-null readings for units with positive nominal capacity, ordered by timestamp."""
    statement = f"""WITH {TABLE_CTES}
        SELECT unit_id, ts, value, nominal, installation_date, is_low FROM rated ORDER BY ts"""
    return run_sql(datasets[dataset], statement).to_pandas()


def create_production_df(spark, values: dict):
    """Create a readings DataFrame from a mapping of ``(unit_id, hours since START)`` to value."""
    readings = [
        (reading_id, unit_id, START + hour * HOUR, value)
        for reading_id, ((unit_id, hour), value) in enumerate(values.items())
    ]
    return create_df(spark, schemas.PRODUCTION_SCHEMA, readings)


@parametrize_datasets(models.forecast_unit_output, "sf0.01")
def test_forecast_beats_last_value_and_mean_baselines(result, rated):
    cutoff = rated.ts.max().floor("h") - DAY
    history_by_unit = rated[rated.ts <= cutoff].groupby("unit_id")
    recent_unit_ids = history_by_unit.ts.max()[
        lambda last_ts: last_ts > cutoff - DAY
    ].index
    assert result.groupby("unit_id").ts.nunique().to_dict() == dict.fromkeys(
        recent_unit_ids, 24
    )

    nominal = result.unit_id.map(history_by_unit.nominal.first())

    def normalized_rmse(predicted):
        return math.sqrt(
            (((predicted - result.actual_mw) / nominal)[is_plausible] ** 2).mean()
        )

    is_plausible = result.actual_mw <= 1.2 * nominal
    assert is_plausible.sum() >= 2000
    for baseline in (history_by_unit.value.last(), history_by_unit.value.mean()):
        assert normalized_rmse(result.forecast_mw) <= 0.95 * normalized_rmse(
            result.unit_id.map(baseline)
        )


@parametrize_datasets(models.low_output_risk, "sf0.1")
def test_risk_meets_auc_and_calibration_thresholds(result):
    labels = result.went_low
    assert min(labels.sum(), (~labels).sum()) >= 100
    roc_auc = (result.risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.65
    assert result.risk.mean() == pytest.approx(labels.mean(), abs=0.06)


@parametrize_datasets(models.low_output_risk, "sf0.01", "awkward")
def test_risk_covers_exactly_the_running_units(result, rated):
    cutoff = rated.ts.max() - DAY
    latest_readings = rated[rated.ts <= cutoff].groupby("unit_id").last()
    running_unit_ids = latest_readings[
        (latest_readings.ts >= cutoff - 3 * HOUR) & ~latest_readings.is_low
    ].index
    low_unit_ids = set(rated[(rated.ts > cutoff) & rated.is_low].unit_id)
    assert dict(zip(result.unit_id, result.went_low)) == {
        unit_id: unit_id in low_unit_ids for unit_id in running_unit_ids
    }
    assert result.risk.between(0, 1).all()


def test_risk_handles_empty_single_class_and_small_training_sets(spark):
    units_df = create_df(
        spark,
        schemas.UNITS_SCHEMA,
        [make_unit_row(1, "STEADY 1"), make_unit_row(2, "SHAKY 1")],
    )

    def predict_risks(case):
        days, low_days = case
        values = {
            (unit_id, hour): 900.0
            for unit_id in (1, 2)
            for hour in range(1, 24 * days + 1)
        }
        values |= {(2, 24 * day + 5): 0.0 for day in range(days - low_days, days)}
        risk_df = risk.low_output_risk(
            create_production_df(spark, values), units_df, START + days * DAY
        )
        return [probability for _, probability in rows(risk_df)]

    no_examples, no_positives, nine_positives = check_concurrently(
        [(1, 0), (12, 0), (12, 9)], predict_risks
    )
    assert no_examples == pytest.approx([1 / 6] * 2, abs=1e-3)
    assert 0 < no_positives[0] == no_positives[1] < 0.05
    assert nine_positives[0] < 0.25 and nine_positives[1] > 0.6


@parametrize_datasets(models.operating_profile_clusters, "sf0.01")
def test_clusters_converge_with_low_inertia(result, rated):
    running = rated[rated.value.between(0.2 * rated.nominal, 1.2 * rated.nominal)]
    load_factors = (running.value / running.nominal).groupby(
        [running.unit_id, running.ts.dt.hour]
    )
    load_profiles = load_factors.mean().unstack().dropna()
    result = result.set_index("unit_id").sort_index()
    assert list(result.index) == list(load_profiles.index) and set(result.cluster) == {
        0,
        1,
        2,
        3,
    }
    assert np.allclose(result.mean_load, load_profiles.mean(axis=1))
    assert np.allclose(result.swing, np.ptp(load_profiles, axis=1))

    def compute_distances(centroids):
        return np.linalg.norm(
            load_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )

    def compute_reference_inertia(seed):
        centroids = load_profiles.sample(4, random_state=seed)
        for _ in range(15):
            centroids = load_profiles.groupby(
                compute_distances(centroids).argmin(axis=1)
            ).mean()
        return (compute_distances(centroids).min(axis=1) ** 2).sum()

    centroid_distances = compute_distances(load_profiles.groupby(result.cluster).mean())
    assert np.allclose(result.distance, centroid_distances.min(axis=1))
    assert (result.distance**2).sum() <= 1.5 * min(
        map(compute_reference_inertia, range(40))
    )


@parametrize_datasets(models.age_effect_regression, "sf0.01", "awkward")
def test_regression_matches_ordinary_least_squares(result, rated):
    by_unit = rated.dropna().groupby("unit_id")
    age_days = (
        pd.Timestamp("2024-11-05") - pd.to_datetime(by_unit.installation_date.first())
    ).dt.days
    design = np.column_stack(
        [np.ones(len(age_days)), age_days / 365.25, by_unit.nominal.first() / 1000]
    )
    coefficients, [rss], *_ = np.linalg.lstsq(design, by_unit.is_low.mean())
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(age_days) - 3)
    )
    assert list(result.term) == ["intercept", "age_years", "nominal_gw"]
    assert np.allclose(result.coefficient, coefficients) and np.allclose(
        result.std_error, std_errors
    )
    assert set(result.observations) == {len(age_days)}


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (models.forecast_unit_output, "forecast_mw"),
        (models.low_output_risk, "risk"),
        (models.operating_profile_clusters, "distance"),
        (models.impute_unpublished_hours, "estimate_mw"),
        (models.unusual_unit_days, "score"),
    ],
)
def test_model_outputs_are_finite_on_edge_cases(result, figure):
    assert np.isfinite(result[figure]).all()


def test_future_values_do_not_leak_into_predictions(spark, datasets):
    production_df, units_df = read_inputs(
        spark, datasets["sf0.01"], "production", "units"
    )
    cutoff = parse_ts("2024-11-02 12:00")
    masked_df = production_df.withColumn(
        "value", F.when(F.col("ts") <= cutoff, F.col("value"))
    )
    predictors = (forecast.forecast_output, risk.low_output_risk)
    cases = [
        (predict, history_df)
        for predict in predictors
        for history_df in (production_df, masked_df)
    ]
    predictions = check_concurrently(
        cases, lambda case: rows(case[0](case[1], units_df, cutoff))
    )
    assert predictions[0] and predictions[0] == predictions[1]
    assert predictions[2] and predictions[2] == predictions[3]


def test_capacity_estimates_match_reference_for_high_volume_units(spark, datasets):
    production_df, units_df = read_inputs(
        spark, datasets["awkward"], "production", "units"
    )
    estimates_df = capacity.estimate_capacity(
        production_df, units_df, values_per_row=30
    )
    assert_same_table(
        estimates_df.toArrow(), run_sql(datasets["awkward"], models_sql.UNIT_CAPACITIES)
    )


@pytest.mark.parametrize("values_per_row", [1, 100])
def test_empty_band_preserves_capacity_estimate(spark, values_per_row):
    production_df = create_production_df(
        spark, {(1, 0): 1.0, (1, 1): 99.0, (1, 2): 0.0, (1, 3): None}
    )
    units_df = create_df(
        spark, schemas.UNITS_SCHEMA, [make_unit_row(1, "A 1"), make_unit_row(2, "B 1")]
    )
    estimates_df = capacity.estimate_capacity(production_df, units_df, values_per_row)
    assert rows(estimates_df) == [(1, 1000.0, 50.0, 0), (2, 1000.0, None, 0)]


@pytest.mark.parametrize(
    "ages_and_sizes",
    [
        [],
        [(1, 5), (2, 3), (4, 9)],
        [(n, 900.1) for n in range(9)],
        [(n, n / 3) for n in range(9)],
    ],
    ids=["no units", "three units", "one size", "collinear"],
)
def test_regression_returns_nulls_for_degenerate_inputs(spark, ages_and_sizes):
    observations = [(age, nominal, age % 2) for age, nominal in ages_and_sizes]
    low_shares_df = create_df(
        spark, "age_years double, nominal double, low_share double", observations
    )
    assert (
        rows(regression.fit_age_effect(low_shares_df).drop("term"))
        == [(None, None, len(observations))] * 3
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = spark.range(5).selectExpr(
        "id AS unit_id", "array_repeat(id % 2 / 2, 24) AS profile"
    )
    assignments = rows(
        profiles.cluster_profiles(profiles_df), "unit_id", "cluster", "distance"
    )
    assert assignments == [(unit_id, unit_id % 2, 0.0) for unit_id in range(5)]


def daily_profile(hour: int) -> float:
    return 500.0 if hour % 24 < 6 else 900.0


def test_imputation_uses_daily_profile_and_same_site_units(spark):
    site_outage_hours = {20, 21, 57, 82, 83, 84, 130, 156, 157}
    ground_truth = {
        (unit_id, hour): (
            0.0 if unit_id < 4 and hour in site_outage_hours else daily_profile(hour)
        )
        for unit_id in range(1, 5)
        for hour in range(240)
    }
    missing_keys = [(1, hour) for hour in range(154, 160)] + [
        (4, hour) for hour in range(94, 104)
    ]
    production_df = create_production_df(
        spark, {key: ground_truth[key] for key in ground_truth.keys() - missing_keys}
    )
    unit_rows = [
        make_unit_row(n, f"A {n}", location="A" if n < 4 else "Unknown")
        for n in range(1, 5)
    ]
    feed_rows = [feed_row("A 4", str(START + missing_keys.pop()[1] * HOUR), 900.0)]
    tables = create_df(spark, schemas.UNITS_SCHEMA, unit_rows), create_df(
        spark, schemas.FEED_SCHEMA, feed_rows
    )
    assert rows(imputation.impute_hours(production_df, *tables)) == [
        (
            unit_id,
            START + hour * HOUR,
            pytest.approx(ground_truth[unit_id, hour], abs=1),
            *quality_indicators,
        )
        for unit_id, hour in missing_keys
        for quality_indicators in [(6, 2) if unit_id == 1 else (9, 0)]
    ]


def test_imputation_ignores_superseded_and_duplicate_feed_rows(spark):
    constant_output_df = create_production_df(
        spark, {(1, hour): 900.0 for hour in range(72) if not 30 <= hour <= 34}
    )
    stale_rows = [feed_row("A 1", str(START + hour * HOUR), 0.0) for hour in (30, 34)]
    revised_rows = [(*row[:-2], 900.0, row[-1] + HOUR) for row in stale_rows]
    feed_df = create_df(spark, schemas.FEED_SCHEMA, stale_rows * 3 + revised_rows)
    imputed_df = imputation.impute_hours(
        constant_output_df,
        create_df(spark, schemas.UNITS_SCHEMA, [make_unit_row(1, "A 1")]),
        feed_df,
    )
    assert rows(imputed_df, "estimate_mw") == [(pytest.approx(900),)] * 3


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_imputation_beats_linear_interpolation_on_held_out_hours(
    spark, datasets, dataset, rated
):
    production_df, units_df, feed_df = read_inputs(
        spark, datasets[dataset], "production", "units", "feed"
    )
    holdout_predicate = "(floor(unix_seconds(ts) / 3600) + 7 * unit_id) % 50 < 6"
    imputed_df = imputation.impute_hours(
        production_df.where(f"NOT {holdout_predicate}"), units_df, feed_df.limit(0)
    )
    estimates = (
        imputed_df.where(holdout_predicate)
        .where("hole_hours = 6")
        .toArrow()
        .to_pandas()
    )
    estimates = estimates.set_index(
        ["unit_id", estimates.ts.dt.tz_localize(None)]
    ).estimate_mw

    plausible = rated[rated.value.abs() <= 1.2 * rated.nominal]
    ground_truth = plausible.groupby(
        ["unit_id", plausible.ts.dt.floor("h")]
    ).value.mean()
    is_held_out = ground_truth.index.isin(estimates.index)
    interpolated = ground_truth.mask(is_held_out).interpolate()
    assert is_held_out.sum() > 2000
    assert ((estimates - ground_truth[is_held_out]) ** 2).mean() < (
        (interpolated - ground_truth)[is_held_out] ** 2
    ).mean()


def test_detects_anomalous_days_above_low_output_threshold(spark):
    rng = random.Random(3)
    anomaly_injectors = {
        5: lambda hour, value: value - 200,
        10: lambda hour, value: rng.gauss(800, 5),
        15: lambda hour, value: 10 * value if hour == 12 else value,
        20: lambda hour, value: 900.0 if hour > 10 else value,
        25: lambda hour, value: 0.0 if hour > 10 else value,
    }
    values = {}
    for day in range(30):
        for hour in range(24):
            value = rng.gauss(daily_profile(hour), 5)
            observed = (
                anomaly_injectors[day](hour, value)
                if day in anomaly_injectors
                else value
            )
            values[1, 24 * day + hour] = values[2, 24 * day + hour] = observed
    units_df = create_df(
        spark,
        schemas.UNITS_SCHEMA,
        [make_unit_row(1, "RATED 1"), make_unit_row(2, "UNRATED 1", None)],
    )
    scores_df = anomalies.score_daily_anomalies(
        create_production_df(spark, values), units_df
    )
    detected = [
        (row[0], row[1].day - 1, row[-1]) for row in rows(scores_df.where("is_unusual"))
    ]
    # Without a nominal capacity there is no low-output threshold, so an outage is a level shift.
    assert detected == [
        (unit_id, *day_and_reason)
        for unit_id, outage_reason in ((1, "outage"), (2, "level"))
        for day_and_reason in zip(
            anomaly_injectors, ["level", "shape", "spike", "frozen", outage_reason]
        )
    ]


@parametrize_datasets(models.unusual_unit_days, "sf0.01")
def test_flags_all_spike_days_and_few_days_without_low_output(result, rated):
    spikes = rated[rated.value.abs() > 1.2 * rated.nominal]
    local_dates = spikes.ts.dt.tz_localize("UTC").dt.tz_convert("Europe/Paris").dt.date
    daily_scores = result.set_index(["unit_id", "local_date"])
    assert (
        len(spikes) > 10
        and daily_scores.is_unusual[list(zip(spikes.unit_id, local_dates))].all()
    )
    assert daily_scores.is_unusual[daily_scores.low_hours == 0].mean() < 0.15
