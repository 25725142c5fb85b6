"""Tests that the streaming source lists only folders modified since its checkpointed offset."""

import json
import os
import sys
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows, inject_write_failure
from tests.test_archive import write_file_with_mtime, raw_text
from wattledger.sources import landing_source
from wattledger.streaming.batches import StreamConfig
from wattledger.streaming.ingest import ingest_folder


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def reader(landing, tmp_path):
    (tmp_path / "notes").mkdir()
    path_options = {"folder": f"file:{landing}", "notes": f"file:{tmp_path}/notes"}
    source = landing_source.LandingSource(
        {**path_options, "suffix": ".csv", "sweep_seconds": "1e12"}
    )
    return source.streamReader(None)


def backdate_folders(landing: Path, mtime: int) -> None:
    """Backdate recently modified folders to ``mtime``, given in epoch seconds."""
    for folder in landing.glob("**/"):
        if folder.stat().st_mtime > 1000:
            os.utime(folder, (mtime, mtime))


def read_next_batch(reader, start_offset: dict) -> tuple[list[list[str]], dict]:
    """Return the file names in each partition of the next batch, and the batch's end offset."""
    called_functions = set()
    sys.setprofile(lambda frame, *_: called_functions.add(frame.f_code.co_name))
    try:
        end_offset = json.loads(json.dumps(reader.latestOffset()))
        partitions = reader.partitions(start_offset, end_offset)
    finally:
        sys.setprofile(None)
    assert (
        "latestOffset" in called_functions and "list_subfolder" not in called_functions
    )
    partition_files = (
        [batch["file_name"].to_pylist() for batch in reader.read(partition)]
        for partition in partitions
    )
    return [sorted(sum(names, [])) for names in partition_files], end_offset


def test_files_are_listed_only_by_tasks_and_only_in_modified_folders(reader, landing):
    partition_files, offset = read_next_batch(reader, reader.initialOffset())
    assert partition_files == []
    for name in (
        "a.csv",
        "2024/01/b.csv",
        "2024/02/c.csv",
        "2024/02/c.txt",
        "old/d.csv",
    ):
        write_file_with_mtime(landing / name, "", 5)
    backdate_folders(landing, 1)
    partition_files, offset = read_next_batch(reader, offset)
    assert partition_files == [["2024/01/b.csv", "2024/02/c.csv", "a.csv"]]
    _, offset = read_next_batch(reader, offset)
    assert read_next_batch(reader, offset) == ([], offset) and ".csv" not in str(offset)

    write_file_with_mtime(landing / "2024/01/_late.csv", "", 0)
    write_file_with_mtime(landing / "2024/03/e.csv", "", 0)
    backdate_folders(landing, 2)
    assert read_next_batch(reader, offset)[0] == [
        ["2024/03/e.csv"],
        ["2024/01/_late.csv", "2024/01/b.csv"],
    ]


def test_folder_is_relisted_while_recently_modified_and_on_each_full_scan(
    reader, landing
):
    write_file_with_mtime(landing / "a.csv", "", 5)
    _, offset = read_next_batch(reader, reader.initialOffset())
    assert read_next_batch(reader, offset)[0] == [["a.csv"]]
    backdate_folders(landing, 1)
    _, offset = read_next_batch(reader, offset)
    assert read_next_batch(reader, offset)[0] == []
    assert read_next_batch(reader, {**offset, "sweep": offset["sweep"] - 1})[0] == [
        ["a.csv"]
    ]


def test_restarted_stream_replays_failed_batch_then_ingests_new_files(store, landing):
    stream_config = StreamConfig(f"{landing.parent}/saved")
    write_file_with_mtime(landing / "2024-01-01/a_output.csv", raw_text(0), 5)
    write_file_with_mtime(landing / "2024-01-02/_empty_output.csv", "", 5)
    backdate_folders(landing, 1)
    ingest_folder(store, str(landing), stream_config).awaitTermination()

    write_file_with_mtime(
        landing / "2024-01-01/b_output.csv", raw_text(0, 1, value=2.0), 0
    )
    backdate_folders(landing, 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_folder(
            inject_write_failure(store, "production"), str(landing), stream_config
        ).awaitTermination()
    write_file_with_mtime(
        landing / "2024-01-02/c_output.csv", raw_text(24, value=3.0), 0
    )
    backdate_folders(landing, 3)
    for _ in range(2):
        ingest_folder(store, str(landing), stream_config).awaitTermination()

    assert rows(store.production.read(), "value") == [(1.0,), (2.0,), (3.0,)]
    assert rows(store.file_statuses.read(), "status") == [("empty",), *[("ok",)] * 3]
    assert len(list(Path(stream_config.checkpoint).glob("commits/[0-9]*"))) == 3


def test_running_stream_detects_folder_created_after_start(store, landing):
    query = ingest_folder(
        store, str(landing), StreamConfig(f"{landing.parent}/saved", "1 second")
    )
    try:
        for hour in range(2):
            write_file_with_mtime(landing / f"2024/01/{hour}.part", raw_text(hour), 0)
            (landing / f"2024/01/{hour}.part").rename(
                landing / f"2024/01/{hour}_output.csv"
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.production.read().count() == hour + 1
    finally:
        query.stop()
