"""Edge-case tests for named queries, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.support import parse_ts, rows, make_unit_row, write_input_tables
from wattledger.plans import downloads, extracts, fleet, history

UNNORMALIZED_CONSUMPTION_METRIC = " actual CONSUMPTION "


def hour(offset: float):
    """Return the timestamp ``offset`` hours after 00:00 UTC on Monday, 1 January 2024."""
    return parse_ts("2024-01-01") + timedelta(hours=offset)


def make_feed_row(
    name,
    event_hour,
    value,
    publish_offset=0,
    metric=None,
    production_type="Nuclear",
    country="FR",
):
    return (
        name,
        country,
        production_type,
        metric,
        hour(event_hour),
        value,
        hour(100 + publish_offset),
    )


def readings(*series: dict) -> list[tuple]:
    """Build production rows from one hour-to-value mapping per unit, with unit IDs from 1."""
    records = [
        (unit_id, hour(h), value)
        for unit_id, unit_series in enumerate(series, 1)
        for h, value in unit_series.items()
    ]
    return [(reading_id, *row) for reading_id, row in enumerate(records)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(
        query(spark, write_input_tables(tmp_path, tables))
    )


def raw_extract(name: str, modified_hour: int, data_rows: list[tuple]) -> tuple:
    """Build one unit's generation and consumption extract, with a line per ``(hour, cells)``."""
    header = ",A,A\n,Nuclear,Nuclear\n,,Actual Consumption\n"
    lines = "".join(f"{hour(offset)},{cells}\n" for offset, cells in data_rows)
    return (f"{name}_output.csv", hour(modified_hour), header + lines)


def test_load_audit_compares_each_slot_to_first_write_in_file_order(run):
    archive = [
        raw_extract("z", 0, [(0, "1,"), (0, "2,"), (1, ",3"), (2, ",-3"), (3, "nan,")]),
        raw_extract(
            "a", 1, [(0, "1.0,9"), (0, "2,"), (1, "-3,"), (2, "4,"), (3, "n/e,5")]
        ),
        raw_extract("m", 2, []),
        ("broken_output.csv", hour(0), ",A\n"),
    ]
    assert run(extracts.extract_load_audit, raw_extracts=archive) == [
        ("a_output.csv", 5, 0, 1, 1, 2, 1),
        ("m_output.csv", 0, 0, 0, 0, 0, 0),
        ("z_output.csv", 5, 1, 1, 2, 0, 1),
    ]


def test_first_gap_returns_earliest_uncovered_gap_over_three_hours(run):
    production_rows = readings(dict.fromkeys((0, 3, 9, 12.5, 99), 1.0))
    archive = [raw_extract("a", 0, [(6, ",")])]
    [gap] = run(downloads.first_gap, production=production_rows, raw_extracts=archive)
    assert gap[:2] == (hour(9), hour(12.5))


def test_hourly_grid_forward_fills_three_hours_and_never_backfills(run):
    production_rows = readings({0.5: 1.0, 2: 2.0, 4: None, 6.5: 3.0})
    assert [
        row[1:] for row in run(history.hourly_grid_filled, production=production_rows)
    ] == [
        (hour(1), hour(0.5), "carried", 1.0),
        (hour(2), hour(2), "observed", 2.0),
        *((hour(offset), hour(2), "carried", 2.0) for offset in (3, 4, 5)),
        (hour(6), hour(2), "gap", None),
    ]


def test_rollup_aggregates_on_the_hour_readings_of_rated_units_by_utc_week(run):
    units = [
        make_unit_row(1, "A", 100.0),
        make_unit_row(2, "B", 300.0, location="Unknown"),
        make_unit_row(3, "C", 0.0),
    ]
    production_rows = readings(
        {-1: 10.0, 0: 20.0, 0.5: 0.0, 1: None}, {167: 420.0}, {0: 1.0}
    )
    first_week = (date(2023, 12, 25), 1, 1, 10.0, 1.0)
    second_week = (date(2024, 1, 1), 2, 2, pytest.approx(110.0), 0.0)
    total = (None, 3, 2, 90.0, 1 / 3)
    assert run(history.load_factor_rollup, units=units, production=production_rows) == [
        ("fleet", None, *total),
        ("site", "Unknown", *total),
        *(("site_week", "Unknown", *week) for week in (first_week, second_week)),
        *(("week", None, *week) for week in (first_week, second_week)),
    ]


def test_site_outage_continues_when_one_unit_recovers_as_another_goes_low(run):
    units = [
        make_unit_row(n, f"U {n}", location="S" if n < 4 else "Unknown")
        for n in range(1, 6)
    ]
    site_series = [
        {0: 0.0, 2: 200.0, 50: 199.0},
        {1: 0.0, 3: None},
        {2: 0.0, 4: 900.0, 51: 0.0},
    ]
    production_rows = readings(*site_series, {0: 0.0}, {0: 0.0})
    actual = run(history.site_outage_events, units=units, production=production_rows)
    assert actual == [("S", hour(1), hour(4), 2), ("S", hour(50), None, 3)]


def test_recovery_curve_rounds_durations_up_and_censors_open_outages(run):
    production_rows = readings(
        {0: 0.0, 1: 900.0, 2: 0.0, 3.25: 200.0},
        {0: 900.0, 1: 0.0, 3: 0.0},
        {0: 900.0, 1: 0.0, 2: None, 6: 900.0, 7: 0.0},
    )
    units = [make_unit_row(n, f"U {n}") for n in (1, 2, 3)]
    assert run(
        history.outage_recovery_curve, units=units, production=production_rows
    ) == [
        (0, 4, 0, 1, 1.0),
        (2, 3, 1, 1, pytest.approx(2 / 3)),
        (5, 1, 1, 0, 0.0),
    ]


def test_other_units_excludes_only_undated_units_and_low_latest_readings(run):
    nominals = [1000.0, 1000.0, 1000.0, None, 0.0, 1000.0]
    units = [
        make_unit_row(n, f"U {n}", nominal, date(2000, 1, 1))
        for n, nominal in enumerate(nominals, 1)
    ]
    production_rows = readings(
        {0: 199.0}, {9: 200.0}, {0: 0.0, 1: None}, {0: 0.0}, {0: -1.0}
    )
    actual = run(
        fleet.other_units,
        units=[*units, make_unit_row(7, "undated")],
        production=production_rows,
    )
    assert [row[0] for row in actual] == [2, 3, 4, 5, 6]
