"""Test helpers for building small tables, comparing results and injecting job failures."""

import copy
import io
import math
import re
import shutil
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger import Store
from wattledger.sources.schemas import INPUT_TABLE_SCHEMAS
from wattledger.sources.table import Table
from wattledger.sources.writes import SUCCESS_MARKER

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DECIMAL = re.compile(r"(-?\d+\.\d+(?:[eE][+-]?\d+)?)")
_FLEXIBLE_FORMAT_COLUMNS = {"low_production_list", "message", "line"}


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    ts = datetime.fromisoformat(text)
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def make_unit_row(
    unit_id: int,
    name: str,
    nominal: float | None = 1000.0,
    installed: date | None = None,
    location: str | None = None,
) -> tuple:
    """Build a row for the units table."""
    return (unit_id, name, location, "Nuclear", installed, "{}", nominal)


def feed_row(
    name: str,
    ts: str,
    value: float | None,
    metric: str = "Actual Aggregated",
    country: str = "FR",
) -> tuple:
    """Build a feed row for a monitored unit, with publication time equal to event time."""
    return (name, country, "Nuclear", metric, parse_ts(ts), value, parse_ts(ts))


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a flat Spark DDL schema."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_input_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement on a folder of input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    return _to_sorted_tuples(df.select(*columns or "*").toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows, with double columns last so rounding rarely affects order."""
    naive_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    names = sorted(
        table.column_names, key=lambda name: table[name].type == pa.float64()
    )
    return (
        table.cast(naive_schema)
        .select(names)
        .sort_by([(name, "ascending") for name in names])
    )


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if column in _FLEXIBLE_FORMAT_COLUMNS and actual and expected:
        actual, expected = (
            _DECIMAL.sub(lambda match: repr(float(match[0])), text)
            for text in (actual, expected)
        )
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(name, *pair), (
                    name,
                    pair,
                    expected.slice(index, 1).to_pylist(),
                )


def check_concurrently(cases: Iterable, check: Callable) -> list:
    """Run a check on each case in a thread pool and return the results."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(check, cases))


class Stopped(Exception):
    """Raised to simulate a job crash."""


class _FailingTable(Table):
    def __init__(self, table: Table):
        vars(self).update(vars(table))

    def _write(self, *args) -> DataFrame:
        super()._write(*args)
        Path(self.writes()[-1].path.removeprefix("file:"), SUCCESS_MARKER).unlink()
        raise Stopped(self.path)


def inject_write_failure(store: Store, table: str) -> Store:
    """Return a copy of the store whose writes to the table fail, leaving uncommitted files."""
    failing_store = copy.copy(store)
    setattr(failing_store, table, _FailingTable(getattr(store, table)))
    return failing_store


def contents(store: Store, *tables: str) -> dict[str, list[tuple]]:
    """Return the rows of the given store tables, keyed by table name."""
    return {table: rows(getattr(store, table).read()) for table in tables}


def delete_folders(folders: Iterable[str]) -> None:
    """Delete folders from a test store to simulate an operator's retention job."""
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))
