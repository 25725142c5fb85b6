"""Streaming results are independent of batch boundaries and of where a failure occurs."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.examples import RAW_TEXT
from tests.support import (
    assert_same_table,
    parse_ts,
    check_concurrently,
    create_df,
    rows,
    run_sql,
    inject_write_failure,
    make_unit_row,
)
from wattledger.jobs.report import ReportSubscription
from wattledger.jobs.steps import run_concurrently
from wattledger.jobs.storing import import_units
from wattledger.plans import streams_sql
from wattledger.plans.common import create_scratch_store
from wattledger.sources import schemas
from wattledger.sources.inputs import read_input
from wattledger.sources.paths import exists
from wattledger.sources.scratch import stage
from wattledger.streaming import ingest, monitors
from wattledger.streaming.batches import (
    StreamConfig,
    for_each_batch,
    replay_log,
    read_parquet_stream,
)

# Each case: (job, table whose write fails in the first batch, result table, expected-result SQL).
FAILURE_CASES = [
    (
        monitors.low_state_stream,
        "low_alert_state",
        "low_alerts",
        streams_sql.LOW_ALERTS,
    ),
    (
        monitors.silent_units_stream,
        "silent_units",
        "silent_units",
        streams_sql.SILENT_UNITS,
    ),
    (
        monitors.hourly_output_stream,
        "hourly_output",
        "hourly_output",
        streams_sql.HOURLY_OUTPUT,
    ),
    (
        monitors.coverage_stream,
        "stretches",
        "stretches",
        streams_sql.COVERAGE_INTERVALS,
    ),
    (
        monitors.feed_lateness_stream,
        "feed_lateness",
        "feed_lateness",
        streams_sql.FEED_LATENESS,
    ),
]


def delete_last_commit(config: StreamConfig) -> None:
    """Force Spark to replay a fully processed batch, simulating a crash just before its commit."""
    commits_dir = f"{config.checkpoint.removeprefix('file:')}/commits"
    last_batch_id = max(filter(str.isdigit, os.listdir(commits_dir)), key=int)
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        os.unlink(f"{commits_dir}/{name}")


def test_failed_and_replayed_batches_are_applied_exactly_once(spark, datasets):
    data_dir = datasets["awkward"]

    def check_recovery(case):
        job, failing_table, result_table, expected_sql = case
        store = create_scratch_store(spark, data_dir, "units")
        started = []

        def start_query(stream_df, config):
            if not started:
                started.append(config)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job(
                        inject_write_failure(store, failing_table), stream_df, config
                    ).awaitTermination()
                job(store, stream_df, config).awaitTermination()
                delete_last_commit(config)
            return job(store, stream_df, config)

        input_table, order_col = (
            ("feed", "published_at") if "feed" in result_table else ("arrivals", "seq")
        )
        replay_log(
            read_input(spark, data_dir, input_table), order_col, start_query, batches=2
        )
        assert_same_table(
            getattr(store, result_table).read().toArrow(),
            run_sql(data_dir, expected_sql),
        )

    check_concurrently(FAILURE_CASES, check_recovery)


@pytest.fixture
def arrivals(spark, store):
    """Register two units and return arrivals in which they report in turn, one per batch."""
    import_units(
        store,
        create_df(
            spark,
            schemas.UNITS_SCHEMA,
            [make_unit_row(1, "A 1"), make_unit_row(2, "B 1")],
        ),
    )
    ten_am = parse_ts("2024-01-01 10:00")
    eleven_am = parse_ts("2024-01-01 11:00")
    arrival_rows = [
        (1, 1, ten_am, 900.0, ten_am),
        (2, 2, eleven_am, 0.0, eleven_am),
        (3, 2, eleven_am, 5.0, eleven_am),
    ]
    return create_df(spark, schemas.ARRIVALS_SCHEMA, arrival_rows)


def test_unit_is_removed_from_silent_units_when_it_reports(store, arrivals):
    snapshots = []

    def start_query(stream_df, config):
        query = monitors.silent_units_stream(store, stream_df, config)
        query.awaitTermination()
        snapshots.append(rows(store.silent_units.read(), "name", "silent_seconds"))
        return query

    replay_log(arrivals.filter("seq < 3"), "seq", start_query, batches=4)
    assert snapshots == [[("B 1", None)], [("A 1", 3600)]]


def test_report_stream_reports_each_batch_unless_unchanged(store, arrivals):
    def start_query(stream_df, config):
        return ingest.report_stream(
            store, stream_df, config, ReportSubscription("A 1"), parse_ts("2024-01-02")
        )

    replay_log(arrivals, "seq", start_query, batches=6)
    assert len(store.outbox.writes()) == 2
    assert [
        report_ts.hour for report_ts, in rows(store.outbox.read(), "report_ts")
    ] == [10, 11]


def test_coverage_stream_rewrites_only_affected_date_partitions(spark, store):
    times = ["01 12:00", "02 22:00", "03 02:00", "09 00:00", "03 00:00"]
    arrival_rows = [
        (seq, 1, parse_ts(f"2024-01-{time}"), 1.0, parse_ts("2024-02-01"))
        for seq, time in enumerate(times)
    ]
    arrivals_df = create_df(spark, schemas.ARRIVALS_SCHEMA, arrival_rows).selectExpr(
        "*", "int(seq = 4) AS is_late"
    )
    replay_log(
        arrivals_df, "is_late", partial(monitors.coverage_stream, store), batches=10
    )
    assert [count for *_, count in rows(store.stretches.read())] == [1, 3, 1]
    _, late_write = store.stretches.writes()
    assert (late_write.first_date, late_write.last_date) == ("2024-01-02", "2024-01-03")
    assert store.stretches.read_writes([late_write]).count() == 1


def test_ingest_folder_loads_late_and_hidden_files_across_restarts(store, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()

    def run_ingest():
        ingest.ingest_folder(
            store, str(landing_dir), StreamConfig(f"{tmp_path}/saved")
        ).awaitTermination()
        return dict(rows(store.production.read().groupBy("file_name").count()))

    assert run_ingest() == {}
    (landing_dir / "a_output.csv").write_text(RAW_TEXT)
    assert run_ingest() == {"a_output.csv": 8}
    (landing_dir / "_late_output.csv").write_text(
        f"{RAW_TEXT}2020-01-01 00:00:00Z,1.0\n"
    )
    os.utime(landing_dir / "_late_output.csv", (0, 0))
    assert run_ingest() == {"a_output.csv": 8, "_late_output.csv": 1}


def test_ingest_folder_processes_full_backlog_in_batches_in_file_order(store, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for index, name in enumerate("cab"):
        lines = (f"2024-01-01 0{hour}:00:00Z,{index}\n" for hour in range(index + 1))
        (landing_dir / f"{name}_output.csv").write_text(
            ",X 1\n,Nuclear\n,\n" + "".join(lines)
        )
        os.utime(landing_dir / f"{name}_output.csv", (index, index))
    ingest.ingest_folder(
        store, str(landing_dir), StreamConfig(f"{tmp_path}/saved"), 1
    ).awaitTermination()
    first_writes = [(0.0, "c_output.csv"), (1.0, "a_output.csv"), (2.0, "b_output.csv")]
    assert rows(store.production.read(), "value", "file_name") == first_writes
    assert len(store.production.writes()) == 3


def test_parquet_stream_limits_batch_size_and_cleans_up_staged_files(spark, tmp_path):
    spark.range(300, numPartitions=3).write.parquet(f"{tmp_path}/landing")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/landing", "id bigint", batch_bytes=1
    )
    batch_sizes, staged_files = [], []

    def process_batch(batch_df, _):
        [staged_df] = run_concurrently(spark, lambda: stage(batch_df))
        batch_sizes.append(staged_df.count())
        staged_files.extend(staged_df.inputFiles())

    for_each_batch(
        stream_df, StreamConfig(f"{tmp_path}/saved"), process_batch
    ).awaitTermination()
    assert batch_sizes == [100] * 3
    assert staged_files and not any(exists(spark, file) for file in staged_files)
