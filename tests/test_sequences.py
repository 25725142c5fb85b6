"""Compare day-partitioned operators with sequential Python references over each full series."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.awkward_fleet import PARIS
from tests.support import parse_ts, create_df, rows
from wattledger.operators import sequences
from wattledger.operators.coverage import merge_coverage_intervals, find_gaps
from wattledger.operators.resampling import compute_daily_energy
from wattledger.sources.schemas import READING_SESSIONS_SCHEMA

GAP = timedelta(hours=3)


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """Generate a time-ordered ``(ts, value)`` series for each unit.

    Sampling rates range from dozens of rows per day to one row every few days.
    """
    rng = random.Random(7)

    def generate_series() -> list[tuple]:
        ts = parse_ts("2024-10-25 21:00")
        value = 1.0
        points = []
        step_minutes = rng.choice(
            [[1, 15, 60], [60, 180, 181], [180, 720], [1440, 3000]]
        )
        repeat_probability = rng.choice([0.3, 0.8, 0.95])
        for _ in range(rng.randint(1, 60)):
            ts += timedelta(minutes=rng.choice(step_minutes))
            value = (
                value
                if rng.random() < repeat_probability
                else rng.choice([1.0, 2.0, -3.0, None])
            )
            points.append((ts, value))
        return points

    return {unit_id: generate_series() for unit_id in range(150)}


@pytest.fixture(scope="module")
def readings(spark, series):
    reading_rows = [
        (unit_id, *point) for unit_id, points in series.items() for point in points
    ]
    return create_df(spark, "unit_id bigint, ts timestamp, value double", reading_rows)


def split_into_runs(points: list[tuple]) -> list[list[tuple]]:
    return [list(run) for _, run in groupby(points, key=itemgetter(1))]


def test_with_previous_lags_across_days_before_filtering(readings, series):
    is_increase = F.col("value") > F.col("previous.value")
    result_df = sequences.with_previous(readings, ["unit_id"], ["value"], is_increase)
    assert rows(result_df, "unit_id", "previous.ts", "value") == [
        (unit_id, previous_ts, value)
        for unit_id, points in series.items()
        for (previous_ts, previous_value), (_, value) in pairwise(points)
        if previous_value and value and value > previous_value
    ]


def test_runs_are_merged_across_days(readings, series):
    expected = []
    for unit_id, points in series.items():
        for run, next_run in pairwise([*split_into_runs(points), [(None, None)]]):
            is_first = run[0] == points[0]
            expected.append(
                (unit_id, run[0][0], run[-1][0], next_run[0][0], len(run), is_first)
            )
    result_df = sequences.find_runs(readings, ["unit_id"], "value", "value")
    columns = ("unit_id", "start_ts", "last_ts", "next_ts", "length", "is_first")
    assert rows(result_df, *columns) == expected


@pytest.mark.parametrize("length", [2, 3, 6])
def test_filters_rows_by_minimum_run_length(readings, series, length):
    assert rows(
        sequences.filter_rows_in_long_runs(readings, ["unit_id"], "value", length)
    ) == [
        (unit_id, *point)
        for unit_id, points in series.items()
        for run in split_into_runs(points)
        for point in run
        if len(run) >= length
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_sums(readings, series, backwards):
    expected = []
    for unit_id, points in series.items():
        sorted_points = sorted(points, reverse=backwards)
        totals = accumulate(value or 0.0 for _, value in sorted_points)
        expected += [
            (unit_id, ts, total) for (ts, _), total in zip(sorted_points, totals)
        ]
    filled_df = readings.fillna(0.0)
    result_df = sequences.with_running_aggregate(
        filled_df, ["unit_id"], "value", "total", backwards=backwards
    )
    assert rows(result_df, "unit_id", "ts", "total") == sorted(expected)


def test_gaps_are_strictly_longer_than_threshold(readings, series):
    assert rows(
        find_gaps(readings, ["unit_id"]), "unit_id", "gap_start", "gap_end"
    ) == [
        (unit_id, start, end)
        for unit_id, points in series.items()
        for (start, _), (end, _) in pairwise(points)
        if end - start > GAP
    ]


def test_coverage_intervals_are_independent_of_arrival_order(spark, readings, series):
    expected = []
    for unit_id, points in series.items():
        timestamps = [ts for ts, _ in points]
        split_indices = [
            index
            for index in range(1, len(timestamps))
            if timestamps[index] - timestamps[index - 1] > GAP
        ]
        for start, end in pairwise([0, *split_indices, len(timestamps)]):
            expected.append(
                (unit_id, timestamps[start], timestamps[end - 1], end - start)
            )
    intervals_df = create_df(spark, READING_SESSIONS_SCHEMA, [])
    for batch_index in range(3):
        intervals_df = merge_coverage_intervals(
            intervals_df, readings.filter(F.pmod(F.hash("ts"), 3) == batch_index)
        )
    assert rows(intervals_df) == expected


def test_daily_energy_matches_per_minute_sum(readings, series):
    covered_minutes, energy = Counter(), Counter()
    for unit_id, points in series.items():
        forward_filled = {
            ts + timedelta(minutes=n): value
            for ts, value in points
            if value
            for n in range(60)
        }
        for minute, value in forward_filled.items():
            unit_day = unit_id, minute.astimezone(PARIS).date()
            covered_minutes[unit_day] += 1
            energy[unit_day] += value / 60
    result = rows(compute_daily_energy(readings))
    assert {row[:2]: round(row[2] * 60) for row in result} == covered_minutes
    assert {row[:2]: row[3] - row[4] for row in result} == pytest.approx(
        dict(energy), abs=1e-9
    )
