"""A running stream compacts and cleans up its own writes without affecting results."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_table,
    parse_ts,
    check_concurrently,
    create_df,
    rows,
    run_sql,
    inject_write_failure,
)
from tests.test_archive import write_file_with_mtime, raw_text
from tests.test_streams import FAILURE_CASES, delete_last_commit
from wattledger import Store
from wattledger.jobs import maintenance
from wattledger.jobs.maintenance import PeriodicMaintenance
from wattledger.jobs.status import current_status
from wattledger.jobs.storing import import_readings, append_if_absent
from wattledger.plans.common import create_scratch_store
from wattledger.sources import schemas
from wattledger.sources.inputs import read_input
from wattledger.streaming.batches import StreamConfig, replay_log
from wattledger.streaming.ingest import ingest_folder

AT_ONCE = timedelta(0)
NOON = parse_ts("2024-01-01 12:00")


def enqueue_message(store: Store, message: str) -> None:
    message_df = create_df(
        store.spark, schemas.OUTBOX_SCHEMA, [(NOON, "fleet", message)]
    )
    append_if_absent(store.outbox, message_df, "report_ts")


def test_ingest_bounds_write_count_and_preserves_files_from_previous_runs(
    spark, store, tmp_path
):
    import_readings(
        store, create_df(spark, schemas.PRODUCTION_SCHEMA, [(1, 7, NOON, 9.0)])
    )
    existing_files = set(Path(store.root).rglob("*.parquet"))
    stream_store = Store(spark, store.root)
    write_counts = []
    config = StreamConfig(
        f"{tmp_path}/saved", upkeep=PeriodicMaintenance(stream_store, AT_ONCE)
    )
    for hour in range(5):
        write_file_with_mtime(
            tmp_path / f"landing/{hour}_output.csv", raw_text(0, hour, value=hour), hour
        )
        ingest_folder(stream_store, f"{tmp_path}/landing", config).awaitTermination()
        write_counts.append([len(table.writes()) for table in stream_store.tables()])

    assert write_counts[-1] == write_counts[-2] and all(
        file.exists() for file in existing_files
    )
    assert (
        len(stream_store.production.folder.own)
        == len(stream_store.production.writes()) - 1
    )
    assert rows(store.production.read(), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]
    assert rows(current_status(store), "unit_id", "readings") == [(7, 1), (8, 5)]
    assert store.file_statuses.read().count() == 5


def test_maintenance_runs_on_schedule_and_defers_deletion_by_one_interval(
    store, monkeypatch
):
    def run_maintenance_at(hour: int) -> list[int]:
        monkeypatch.setattr(maintenance, "monotonic", lambda: 3600.0 * hour)
        run_maintenance()
        return [write.number for write in store.outbox.writes()]

    monkeypatch.setattr(maintenance, "monotonic", lambda: 0.0)
    run_maintenance = PeriodicMaintenance(store, timedelta(hours=2))
    enqueue_message(store, "first")
    enqueue_message(store, "second")
    snapshot_df = store.outbox.read()
    assert [run_maintenance_at(1), run_maintenance_at(2), run_maintenance_at(3)] == [
        [1, 2],
        [1, 2, 3],
        [1, 2, 3],
    ]
    assert rows(snapshot_df, "message") == [("first",), ("second",)]
    assert run_maintenance_at(4) == [3] and rows(store.outbox.read(), "message") == [
        ("first",),
        ("second",),
    ]


def test_maintenance_skips_tables_written_by_other_jobs(spark, store):
    import_readings(
        store, create_df(spark, schemas.PRODUCTION_SCHEMA, [(1, 7, NOON, 9.0)])
    )
    enqueue_message(store, "first")
    enqueue_message(store, "second")
    paths_before = set(Path(store.root).rglob("*"))
    run_maintenance = PeriodicMaintenance(Store(spark, store.root), AT_ONCE)
    run_maintenance()
    run_maintenance()
    assert set(Path(store.root).rglob("*")) == paths_before


def test_monitors_count_replayed_batches_exactly_once(spark, datasets):
    data_dir = datasets["awkward"]

    def check_recovery(case):
        job, failing_table, result_table, reference_sql = case
        store = create_scratch_store(spark, data_dir, "units")
        started_configs = []
        run_maintenance = PeriodicMaintenance(store, AT_ONCE)

        def start_query(stream_df, config):
            started_configs.append(config := replace(config, upkeep=run_maintenance))
            if len(started_configs) == 2:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job(
                        inject_write_failure(store, failing_table), stream_df, config
                    ).awaitTermination()
                job(store, stream_df, config).awaitTermination()
                delete_last_commit(config)
            return job(store, stream_df, config)

        input_name, order_column = (
            ("feed", "published_at") if "feed" in result_table else ("arrivals", "seq")
        )
        replay_log(read_input(spark, data_dir, input_name), order_column, start_query)
        run_maintenance()
        run_maintenance()
        assert [
            folder for table in store.tables() for folder in table.superseded()
        ] == []
        assert_same_table(
            getattr(store, result_table).read().toArrow(),
            run_sql(data_dir, reference_sql),
        )

    check_concurrently(FAILURE_CASES, check_recovery)
