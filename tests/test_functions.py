"""Edge case tests for column expressions."""

import math
from calendar import monthrange
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import parse_ts, create_df, rows
from wattledger.functions import json_text, power, text, times
from wattledger.operators.extracts import (
    FILTERED,
    parse_line_timestamps,
    parse_extracts,
)
from wattledger.sources import schemas

PARIS = "Europe/Paris"


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, "-7.5": -7.5, "+.5": 0.5, "6.": 6.0, "1E3": 1000.0}
    invalid_inputs = [
        "",
        "inf",
        "NaN",
        "5d",
        "1_000",
        "812,5",
        "--7.0",
        "1e999",
        "0x10",
        "1\n",
        "٣",
        None,
    ]
    assert_evaluates_to(
        spark,
        text.parse_number("x"),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_non_finite_doubles_become_null_and_negative_zero_is_normalized(spark):
    values = [math.nan, math.inf, -math.inf, None, -0.0, -3.0]
    results = evaluate(spark, power.finite_or_null("x"), "double", values)
    assert [str(result) for result in results] == ["None"] * 4 + ["0.0", "-3.0"]


def test_missing_cells_become_null_and_only_spaces_are_trimmed(spark):
    cases = {
        "": None,
        " ": None,
        "NaN": None,
        " -nan ": None,
        "+nan": "+nan",
        " 1\t ": "1\t",
    }
    assert_evaluates_to(spark, text.missing_to_null("x"), "string", cases)


def test_is_consumption_matches_only_actual_consumption(spark):
    cases = {" ACTUAL consumption ": True, "consumption": False, None: False}
    assert_evaluates_to(spark, text.is_consumption("x"), "string", cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"\\ aé$'), min_size=1, max_size=5), min_size=30, max_size=30
    )
)
def test_quoted_fields_round_trip(spark, records):
    line = text.join_fields(F.split("x", ";"))
    assert (
        evaluate(spark, text.split_fields(line), "string", map(";".join, records))
        == records
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    field = 'a,"' * 100_000
    line = '"' + field.replace('"', '""') + '",b'
    assert evaluate(spark, text.split_fields("x"), "string", [line]) == [[field, "b"]]


def test_timestamps_use_explicit_offset_or_fall_back_to_time_zone(spark):
    cases = {
        "2024-10-27 02:00:00+02:00": parse_ts("2024-10-27 00:00"),
        "2024-10-27T02:00:00+01:00": parse_ts("2024-10-27 01:00"),
        "2024-10-27T02:00:00.999Z": parse_ts("2024-10-27 02:00"),
        "2024-02-29 23:00:00-03:30": parse_ts("2024-03-01 02:30"),
        "2024-10-27 02:00:00": parse_ts("2024-10-27 00:00"),
        "2024-03-31 02:30:00": parse_ts("2024-03-31 01:30"),
        "2023-02-29 00:00:00Z": None,
        "2024-10-27 24:00:00Z": None,
        "2024-10-27 02:00:00+0100": None,
    }
    files_df = create_df(
        spark,
        schemas.FILES_SCHEMA,
        [(t + FILTERED.suffix, None, f"TIME\n{t}") for t in cases],
    )
    parsed = dict(
        rows(
            parse_line_timestamps(parse_extracts(files_df, FILTERED)), "time_text", "ts"
        )
    )
    assert {time_text: parsed.get(time_text) for time_text in cases} == cases


def test_time_pattern_matches_only_valid_calendar_dates(spark):
    dates = [(year, 2, 29) for year in range(10_000)]
    dates += product((0, 2023, 2024), range(14), range(33))
    cases = {
        f"{year:04}-{month:02}-{day:02} 00:00:00": (
            year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        )
        for year, month, day in dates
    }
    assert_evaluates_to(
        spark, F.col("x").rlike(f"^{times.TIME_PATTERN}$"), "string", cases
    )


def test_ambiguous_dst_times_are_formatted_with_distinct_offsets(spark):
    cases = {
        parse_ts("2024-10-27 00:30"): "2024-10-27T02:30:00+02:00",
        parse_ts("2024-10-27 01:30"): "2024-10-27T02:30:00+01:00",
    }
    assert_evaluates_to(
        spark, times.format_iso_time_with_offset("x", PARIS), "timestamp", cases
    )
    negative_offset_cases = {parse_ts("2024-01-01 00:00"): "2023-12-31T20:30:00-03:30"}
    assert_evaluates_to(
        spark,
        times.format_iso_time_with_offset("x", "America/St_Johns"),
        "timestamp",
        negative_offset_cases,
    )


def test_extract_label_uses_local_time_bounds_without_seconds(spark):
    label = times.format_extract_label(
        F.lit("HIST"), "x", times.shift_time("x", timedelta(days=1)), PARIS
    )
    cases = {
        parse_ts("2024-10-26 10:00:59"): "HIST_202410261200_to_202410271100",
        None: None,
    }
    assert_evaluates_to(spark, label, "timestamp", cases)


def test_age_years_counts_fractional_or_whole_days(spark):
    as_of = times.timestamp_literal(parse_ts("2024-01-11 12:00"))
    start_date = date(2024, 1, 1)
    assert_evaluates_to(
        spark, times.age_years("x", as_of), "date", {start_date: 10.5 / 365.25}
    )
    assert_evaluates_to(
        spark,
        times.age_years("x", as_of, whole_days=True),
        "date",
        {start_date: 10 / 365.25},
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2024, 1, 1))


def test_load_factor_is_zero_without_positive_nominal_power(spark):
    cases = {200.0: 150.0, 0.0: 0.0, -5.0: 0.0, None: 0.0}
    assert_evaluates_to(spark, power.load_factor(F.lit(300.0), "x"), "double", cases)


def test_format_fixed_omits_thousands_separator_and_null_defaults_to_na(spark):
    cases = {20.25: "20.2", 12345.0: "12345.0", None: "N/A"}
    assert_evaluates_to(
        spark, text.or_default(text.format_fixed("x", 1)), "double", cases
    )


def test_get_json_field_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        '{"series": "K9", "cool',
        '{"series": "K9"} x',
        "{'series': 'K9'}",
        "[]",
        "",
        None,
    ]
    cases = {'{"series": "k\\u00e9"}': "ké", '{"series": null}': None} | dict.fromkeys(
        invalid_inputs
    )
    assert_evaluates_to(spark, json_text.get_json_field("x", "series"), "string", cases)


def test_parse_json_strict_rejects_input_that_escapes_wrapper_array(spark):
    cases = dict.fromkeys(
        ['["A"],["B"]]', '["A"],[]] junk', '["A"],null]', '["A"],["B"]']
    )
    parsed = json_text.parse_json_strict("x", "array<string>")
    assert_evaluates_to(
        spark, parsed, "string", cases | {' ["A",\n null] ': ["A", None]}
    )


def test_get_json_field_preserves_original_value_formatting(spark):
    cases = {
        '{"series":"K"},{}]': None,
        '{"series": 01}': None,
        '{"note": "a \\" 1.0 -", "n": -2e3, "series": 1.50}': "1.50",
        '{"series": "P\\u0034 1.50", "n": 4}': "P4 1.50",
        '{"series": true}': "true",
        '{"series": [1]}': "[1]",
    }
    assert_evaluates_to(spark, json_text.get_json_field("x", "series"), "string", cases)
