"""Check physical plans for performance regressions that timing small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import parse_ts, create_df, get_physical_plan
from wattledger.jobs.storing import import_readings
from wattledger.operators import cleaning, extracts, loading
from wattledger.operators.fetching import fetch_generation, fetch_window
from wattledger.operators.partitions import BatchExtent
from wattledger.plans import downloads, history, loads
from wattledger.plans.extracts import export_wide_extracts
from wattledger.sources.inputs import read_input


@pytest.fixture
def data_dir(datasets):
    return datasets["awkward"]


@pytest.mark.parametrize(
    "use",
    [
        extracts.extract_cells,
        lambda parsed: cleaning.rejected_cells(cleaning.clean_cells(parsed)),
        lambda parsed: loading.drop_later_writes(cleaning.clean_cells(parsed)),
        lambda parsed: loading.deduplicate_by_wall_clock(cleaning.clean_cells(parsed)),
        cleaning.merged_lines,
    ],
    ids=["cells", "rejects", "first writes", "wall clock", "cleaned lines"],
)
def test_each_file_and_each_line_is_split_once(spark, data_dir, use):
    archive_df = read_input(spark, data_dir, "raw_extracts")
    plan = get_physical_plan(use(extracts.parse_extracts(archive_df, extracts.RAW)))
    assert plan.count("split(replace(content#") == 1
    assert plan.count("split(line#") == plan.count(" AS fields#") == 1
    assert plan.count("lambdafunction(coalesce(concat(") == plan.count(" AS signed#")


def test_block_arrays_are_not_copied_per_line(spark, data_dir):
    archive_df = read_input(spark, data_dir, "raw_extracts")
    plan = get_physical_plan(
        cleaning.clean_cells(extracts.parse_extracts(archive_df, extracts.RAW))
    )
    [per_line_node] = [node for node in plan.split("\n\n") if " AS signed#" in node]
    assert "local_clocks#" not in per_line_node and " lines#" not in per_line_node


def test_timeline_gaps_reads_only_timestamp_column(spark, data_dir):
    assert "ReadSchema: struct<ts:timestamp>" in get_physical_plan(
        downloads.timeline_gaps(spark, data_dir)
    )


@pytest.mark.parametrize("fetch", [fetch_window, fetch_generation])
def test_fetch_pushes_down_country_and_time_range_filters(spark, data_dir, fetch):
    window_rows = [("NORM", parse_ts("2024-11-01"), parse_ts("2024-11-02"))]
    windows_df = create_df(
        spark, "fetch_mode string, start_ts timestamp, end_ts timestamp", window_rows
    )
    plan = get_physical_plan(fetch(read_input(spark, data_dir, "feed"), windows_df))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(country,FR)",
        "GreaterThanOrEqual(ts,",
        "LessThanOrEqual(ts,",
    ):
        assert predicate in pushed_filters


def test_batch_lookup_prunes_date_partitions(spark, store, data_dir, tmp_path):
    production_df = read_input(spark, data_dir, "production")
    import_readings(store, production_df)
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "ts_date=2024-10-26":
            file.write_text(
                "Damaged on purpose: opening this file would fail the test."
            )
    batch_df = production_df.filter(
        F.col("ts").between(parse_ts("2024-10-26 05:00"), parse_ts("2024-10-26 15:00"))
    )
    assert (
        BatchExtent.of(batch_df).same_period(store.production).count()
        == batch_df.count()
        > 0
    )


def test_weekly_ranking_applies_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        history.lost_energy_ranking(spark, data_dir)
    )
