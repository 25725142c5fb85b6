"""Tests for the volume of intermediate data staged by imputation, using synthetic readings."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_table,
    parse_ts,
    feed_row,
    create_df,
    rows,
    make_unit_row,
)
from wattledger.models import imputation
from wattledger.sources import schemas
from wattledger.sources.scratch import stage

START = parse_ts("2024-01-01")
HOUR = timedelta(hours=1)
SISTERS, HOURS = range(1, 9), range(72)


@pytest.fixture
def tables(spark):
    rng = random.Random(1)
    site_baseline = [rng.uniform(600, 900) for _ in HOURS]
    readings = [
        (
            100 * unit_id + hour,
            unit_id,
            START + hour * HOUR,
            rng.gauss(site_baseline[hour], 9),
        )
        for unit_id in SISTERS
        for hour in HOURS
        if hour != 5 * unit_id
    ]
    units = [
        make_unit_row(unit_id, f"A {unit_id}", location="A") for unit_id in SISTERS
    ]
    feed_df = create_df(
        spark, schemas.FEED_SCHEMA, [feed_row("A 1", "2024-01-01 05:30", 800.0)]
    )
    return (
        create_df(spark, schemas.PRODUCTION_SCHEMA, readings),
        create_df(spark, schemas.UNITS_SCHEMA, units),
        feed_df,
    )


def test_site_is_staged_as_one_row_per_hour(tables, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        imputation, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    imputed_df = imputation.impute_hours(*tables)
    assert rows(imputed_df, "unit_id", "sister_units") == [
        (unit_id, 7) for unit_id in SISTERS[1:]
    ]
    assert sum(df.count() for df in staged_dfs) == len(HOURS)


def test_splitting_site_into_unit_buckets_preserves_estimates(tables, monkeypatch):
    expected = imputation.impute_hours(*tables).toArrow()
    monkeypatch.setattr(imputation, "_UNITS_PER_LANE", 2)
    assert_same_table(imputation.impute_hours(*tables).toArrow(), expected)
