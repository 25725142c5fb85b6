"""Tests for planning fetch windows and saving the downloaded extracts."""

from datetime import timedelta
from itertools import pairwise

import pytest

from tests.support import (
    Stopped,
    parse_ts,
    feed_row,
    create_df,
    rows,
    run_sql,
    inject_write_failure,
)
from wattledger.jobs import backfill, fetch
from wattledger.operators.coverage import plan_next_window
from wattledger.plans import downloads
from wattledger.plans.common_sql import TABLE_CTES
from wattledger.sources import schemas

NOW = parse_ts("2024-01-21 10:00")
SECOND = timedelta(seconds=1)


def january_timestamps(*times):
    return [parse_ts(f"2024-01-{time}") for time in times]


@pytest.mark.parametrize(
    ("mode", "known", "window"),
    [
        (
            "HIST",
            ["01 01:00", "01 04:00", "01 08:00", "02 00:00"],
            ["01 04:00:01", "01 07:59:59"],
        ),
        ("HIST", ["01 00:00", "21 00:00"], ["01 00:00:01", "11 00:00:01"]),
        ("HIST", ["01 00:00"], []),
        ("HIST", [], ["11 10:00", "21 10:00"]),
        ("NORM", ["21 08:00"], ["21 08:01", "21 10:00"]),
        ("NORM", ["21 09:59"], []),
        ("NORM", [], ["21 08:00", "21 10:00"]),
    ],
)
def test_plans_next_fetch_window(spark, mode, known, window):
    timeline_df = create_df(spark, "ts timestamp", zip(january_timestamps(*known)))
    expected = [tuple(january_timestamps(*window))] if window else []
    assert (
        rows(plan_next_window(timeline_df, mode, NOW), "start_ts", "end_ts") == expected
    )


def test_rerun_overwrites_extract_and_empty_fetch_writes_nothing(
    spark, store, tmp_path
):
    def download(*values):
        feed_df = create_df(
            spark,
            schemas.FEED_SCHEMA,
            [feed_row("A 1", "2024-01-21 09:00", v) for v in values],
        )
        fetch.fetch_next(
            store, create_df(spark, schemas.FILES_SCHEMA, []), feed_df, "NORM", NOW
        )
        return rows(store.extracts.read(), "label", "value")

    assert download() == []
    assert not list(tmp_path.rglob("*.parquet"))
    download(1.0, 2.0)
    assert download(3.0) == [("NORM_202401210900_to_202401211100", 3.0)]


def test_request_rerun_does_not_affect_other_requests(spark, store):
    def run_requests(value, *request_ids):
        requests = [
            (request_id, "FR", "HIST", parse_ts("2024-01-01"), NOW)
            for request_id in request_ids
        ]
        feed_df = create_df(
            spark, schemas.FEED_SCHEMA, [feed_row("A 1", "2024-01-01", value)]
        )
        fetch.fetch_requests(
            store, create_df(spark, schemas.FETCH_REQUESTS_SCHEMA, requests), feed_df
        )

    run_requests(1.0, 1, 2)
    run_requests(2.0, 2)
    assert rows(store.requested_extracts.read(), "request_id", "value") == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_request_rerun_with_empty_result_keeps_previous_extract(spark, store):
    requests_df = create_df(
        spark,
        schemas.FETCH_REQUESTS_SCHEMA,
        [(1, "FR", "HIST", parse_ts("2024-01-01"), NOW)],
    )
    feed_df = create_df(
        spark, schemas.FEED_SCHEMA, [feed_row("A 1", "2024-01-01", 1.0)]
    )
    fetch.fetch_requests(store, requests_df, feed_df)
    assert rows(
        fetch.fetch_requests(store, requests_df, feed_df.limit(0)), "status"
    ) == [("empty",)]
    assert rows(store.requested_extracts.read(), "value") == [(1.0,)]


def sequential_backfill_attempts(timeline: set, published: list) -> list[tuple]:
    """Simulate a backfill that always fetches the earliest open gap, and return its attempts."""
    attempts, unfillable = [], set()
    while True:
        gaps = {
            gap
            for gap in pairwise(sorted(timeline))
            if gap[1] - gap[0] > timedelta(hours=3)
        }
        if gaps <= unfillable:
            return attempts
        gap = min(gaps - unfillable)
        start = gap[0] + SECOND
        end = min(gap[1] - SECOND, start + timedelta(hours=240))
        fetched = [ts for ts in published if start <= ts <= end]
        fetch_stats = (len(fetched), len(set(fetched)), not fetched)
        attempts.append((len(attempts) + 1, start, end, *fetch_stats))
        timeline.update(fetched)
        if not fetched:
            unfillable.add(gap)


@pytest.mark.parametrize("query", [downloads.backfill_until_complete])
@pytest.mark.parametrize("dataset", ["sf0.001", "awkward", "empty"])
def test_batched_backfill_matches_sequential_backfill(
    query, dataset, datasets, results
):
    stored, published = (
        run_sql(datasets[dataset], f"WITH {TABLE_CTES} SELECT ts FROM {table}")[
            "ts"
        ].to_pylist()
        for table in ("stored", "monitored WHERE value IS NOT NULL")
    )
    attempts = [
        tuple(row.values()) for row in results[query, dataset].result().to_pylist()
    ]
    assert sorted(attempts) == [
        (attempt_no, parse_ts(str(start)), parse_ts(str(end)), *fetch_stats)
        for attempt_no, start, end, *fetch_stats in sequential_backfill_attempts(
            set(stored), published
        )
    ]


def test_resumed_backfill_does_not_refetch_windows(spark, store):
    def run_backfill(store, value):
        feed_df = create_df(
            spark, schemas.FEED_SCHEMA, [feed_row("A 1", "2024-01-01 12:00", value)]
        )
        timeline_df = create_df(
            spark,
            "ts timestamp",
            zip(january_timestamps("01 00:00", "01 10:00", "01 14:00")),
        )
        return backfill.backfill_until_complete(store, timeline_df, feed_df)

    with pytest.raises(Stopped):
        run_backfill(inject_write_failure(store, "backfill_attempts"), 1.0)
    for value in (2.0, 3.0):
        assert rows(run_backfill(store, value), "round_no", "unfillable") == [
            (1, True),
            (2, False),
        ]
    assert rows(store.extracts.read(), "value") == [(1.0,)]
