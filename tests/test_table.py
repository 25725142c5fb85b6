"""Table writes are atomic, applied exactly once, and never delete files."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import (
    Stopped,
    parse_ts,
    delete_folders,
    create_df,
    rows,
    inject_write_failure,
)
from wattledger.operators.partitions import with_partition_date
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.table import Table

SCHEMA = "part string, number int"


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.fixture
def partitioned(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, ("part",))


@pytest.fixture
def given(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def test_missing_table_reads_as_empty_with_schema(plain):
    assert plain.read().dtypes == [("part", "string"), ("number", "int")]
    assert rows(plain.read()) == []


def test_interrupted_write_commits_no_rows(spark, store):
    message_df = create_df(
        spark, store.outbox.schema, [(parse_ts("2024-01-01"), "fleet", "All is well")]
    )
    with pytest.raises(Stopped):
        inject_write_failure(store, "outbox").outbox.append(
            with_partition_date(message_df, "report_ts"), "run-1"
        )
    assert rows(store.outbox.read()) == []
    store.outbox.append(with_partition_date(message_df, "report_ts"), "run-1")
    assert rows(store.outbox.read()) == rows(message_df)


def test_tagged_write_is_idempotent(plain, given):
    plain.append(given(("a", 1)), "batch-1")
    assert (
        rows(plain.append(given(("b", 2)), "batch-1"))
        == rows(plain.read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="tag"):
        plain.append(given(), "../elsewhere")


def test_replace_overwrites_only_written_partitions_with_snapshot_isolation(
    partitioned, given
):
    partitioned.append(given(("a/*", 1), ("b", 2)))
    snapshot_df = partitioned.read()
    partitioned.replace(given(("a/*", 3)))
    partitioned.replace(given())
    partitioned.append(given(("a/*", 4)))
    assert rows(partitioned.read()) == [("a/*", 3), ("a/*", 4), ("b", 2)]
    assert rows(partitioned.read_writes(partitioned.writes(after=3))) == [("a/*", 4)]
    assert rows(snapshot_df) == [("a/*", 1), ("b", 2)]


def test_append_missing_uses_null_safe_equality(plain, given):
    plain.append(given((None, 1)))
    assert rows(plain.append_missing(given((None, 1), (None, 2)))) == [(None, 2)]
    assert (
        rows(plain.append_missing(given((None, 2)))) == [] and len(plain.writes()) == 2
    )


def test_upsert_preserves_unmatched_rows(plain, given):
    plain.append(given(("a", 1), ("b", 2)))
    plain.upsert(given(("b", None), ("c", 3)), ["part"])
    assert rows(plain.read()) == [("a", 1), ("b", None), ("c", 3)]


@pytest.mark.parametrize(
    ("kind", "superseded"),
    [
        ("plain", ["write=00000001-append", "write=00000002-append"]),
        ("partitioned", ["write=00000001-append/part=b", "write=00000002-append"]),
    ],
)
def test_superseded_folders_are_safe_to_delete_after_compaction(
    request, given, kind, superseded
):
    table = request.getfixturevalue(kind)
    table.append(given(("a", 1), ("b", 2)))
    table.append(given(("b", 3)))
    table.compact()
    assert [
        folder.partition("a table/")[2] for folder in table.superseded()
    ] == superseded
    delete_folders(table.superseded())
    assert rows(table.read()) == [("a", 1), ("b", 2), ("b", 3)]


def test_compacting_recent_partitions_includes_their_older_rows(partitioned, given):
    input_rows = [("a", 1), ("b", 2), ("c", 3), ("a", 4)]
    for pair in (input_rows[:2], input_rows[2:]):
        for row in pair:
            partitioned.append(given(row))
        partitioned.gather_recent()
    delete_folders(partitioned.superseded())
    assert (
        rows(partitioned.read()) == sorted(input_rows)
        and len(partitioned.writes()) == 2
    )


def test_replace_dates_can_empty_a_partition(spark, store):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    messages_df = create_df(
        spark,
        store.outbox.schema,
        [(parse_ts(str(day)), "fleet", "old") for day in days],
    )
    store.outbox.append(with_partition_date(messages_df, "report_ts"), dates=days)
    replacement_df = create_df(
        spark, store.outbox.schema, [(parse_ts("2024-01-02"), "fleet", "new")]
    )
    with pytest.raises(Stopped):
        inject_write_failure(store, "outbox").outbox.replace_dates(
            with_partition_date(replacement_df, "report_ts"), days[:2]
        )
    assert store.outbox.read().count() == 3
    store.outbox.replace_dates(
        with_partition_date(replacement_df, "report_ts"), days[:2]
    )
    messages_by_day = [rows(store.outbox.read([day]), "message") for day in days]
    assert messages_by_day == [[], [("new",)], [("old",)]]
    assert store.outbox.read().count() == 2 and store.outbox.dates(days[1]) == days[1:]


def test_cached_listing_includes_own_writes_and_refreshes_on_next_run(
    spark, plain, given
):
    with plain.folder.listed_once():
        assert rows(plain.read()) == []
        plain.append(given(("a", 1)), "own")
        assert rows(plain.read()) == rows(plain.append(given(), "own")) == [("a", 1)]
    Table(spark, plain.path, SCHEMA).append(given(("b", 2)))
    with plain.folder.listed_once():
        assert rows(plain.read()) == [("a", 1), ("b", 2)]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
