"""Tests for the cost of deduplicating micro-batches against the store, using synthetic data."""

import re
from datetime import timedelta

from tests.support import (
    parse_ts,
    create_df,
    get_physical_plan,
    rows,
    make_unit_row,
    write_input_tables,
)
from wattledger.operators import hour_runs, loading
from wattledger.operators.hour_runs import not_among
from wattledger.plans.streams import ingest_stream
from wattledger.sources.table import Table


def test_batch_is_shuffled_once_for_deduplication_and_anti_join(
    unbroadcast, tmp_path, monkeypatch
):
    plans, original_append = [], Table.append

    def spy_append(table, df, *args, **kwargs):
        if table.path.endswith("/production"):
            plans.append(get_physical_plan(df))
        return original_append(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "append", spy_append)
    lines = "".join(
        f"2024-01-01 {hour}:00:00Z,{n}\n" for n, hour in enumerate((11, 12, 12))
    )
    tables = {
        "units": [make_unit_row(1, "A 1")],
        "production": [(1, 1, parse_ts("2024-01-01 11:00"), None)],
        "raw_extracts": [
            ("a_output.csv", parse_ts("2024-01-02"), f",A 1\n,Nuclear\n,\n{lines}")
        ],
    }
    inserted_df = ingest_stream(unbroadcast, write_input_tables(tmp_path, tables))
    assert rows(inserted_df, "ts", "value") == [(parse_ts("2024-01-01 12:00"), 1.0)]
    assert re.findall(r"hashpartitioning\(unit_id#\w+, (\w+)", plans[-1]) == [
        "_run",
        "_run",
    ]


def test_anti_join_distinguishes_timestamps_within_and_across_buckets(spark):
    timestamps = [
        parse_ts("1970-01-01") + timedelta(hours=hours, microseconds=micros)
        for hours in (-65, -64, -1, 0, 1, 31, 32, 63, 64, 500_000)
        for micros in (-1, 0, 1, 1_800_000_000)
    ]
    keys = [(unit_id, ts) for unit_id in (1, 2) for ts in timestamps]
    existing_keys = keys[::3]
    schema = "unit_id bigint, ts timestamp"
    unmatched_df = not_among(
        create_df(spark, schema, keys), create_df(spark, schema, existing_keys * 2)
    )
    assert rows(unmatched_df, "unit_id", "ts") == sorted(set(keys) - set(existing_keys))


def test_only_readings_missing_from_store_are_sorted(
    unbroadcast, tmp_path, monkeypatch
):
    input_rows = []
    plans = []
    original_drop_later_writes = loading.drop_later_writes

    def spy_drop_later_writes(cells_df, unit_col):
        input_rows.extend(rows(cells_df, "value"))
        plans.append(get_physical_plan(cells_df))
        return original_drop_later_writes(cells_df, unit_col)

    monkeypatch.setattr(loading, "drop_later_writes", spy_drop_later_writes)
    lines = "".join(
        f"2024-01-01 {hour}:00:00Z,{n}\n" for n, hour in enumerate((10, 11, 12) * 2)
    )
    tables = {
        "units": [make_unit_row(1, "A 1")],
        "production": [
            (1, 1, parse_ts("2024-01-01 10:00"), 9.0),
            (2, 1, parse_ts("2024-01-01 11:00"), None),
        ],
        "raw_extracts": [
            ("a_output.csv", parse_ts("2024-01-02"), f",A 1\n,Nuclear\n,\n{lines}")
        ],
    }
    inserted_df = ingest_stream(unbroadcast, write_input_tables(tmp_path, tables))
    assert rows(inserted_df, "ts", "value") == [(parse_ts("2024-01-01 12:00"), 2.0)]
    assert input_rows == [(2.0,), (5.0,)]
    assert not re.search(r"_run#\w+ ASC", plans[-1])


def test_anti_join_partition_count_scales_with_store_size(spark, monkeypatch):
    monkeypatch.setattr(hour_runs, "_TAKEN_PER_TASK", 5)
    keys = [
        (n % 3, parse_ts("1969-12-30") + timedelta(minutes=30 * n)) for n in range(200)
    ]
    existing_df = create_df(spark, "unit_id bigint, ts timestamp", keys[::2])
    schema = (
        "unit_id bigint, ts timestamp, modified_at timestamp, file_name string, line_no int, "
        "value double"
    )
    incoming_rows = [
        (*key, parse_ts("2024-01-02"), "a", line_no, 9.0 - line_no)
        for key in keys
        for line_no in (2, 1)
    ]
    unmatched_df = not_among(
        create_df(spark, schema, incoming_rows), existing_df, most_taken=100
    )
    deduplicated_df = loading.drop_later_writes(unmatched_df, "unit_id")
    assert re.findall(
        r"_run#\w+, (\d+)\), REPARTITION", get_physical_plan(deduplicated_df)
    ) == ["20", "20"]
    assert deduplicated_df.rdd.getNumPartitions() == 20
    assert rows(deduplicated_df, "unit_id", "ts", "value") == sorted(
        (*key, 8.0) for key in keys[1::2]
    )
