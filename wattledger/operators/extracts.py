"""Parsing of extracts: wide CSV files with a timestamp column and one column per series.

Each file has its own schema, so its header must stay attached to its data lines. The task that
reads a file only splits it into lines and checks that each starts with a timestamp. The lines are
then repartitioned in blocks of bounded size, so a large file does not skew timestamp and cell
parsing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.columns import built_once
from wattledger.functions.text import split_fields, split_lines
from wattledger.operators.joins import get_shuffle_partitions
from wattledger.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Layout:
    """An extract file format, defined by its file name suffix and header structure."""

    name: str
    suffix: str
    header_lines: int
    time_header: str | None = None


# Raw headers hold the unit name, production type and metric; filtered headers only the unit name.
RAW = Layout("raw", "_output.csv", header_lines=3)
FILTERED = Layout("filtered", "_filtered.csv", header_lines=1, time_header="TIME")

FILE_ORDER = ["modified_at", "file_name"]
LINE_ORDER = [*FILE_ORDER, "line_no"]

_CELLS_PER_BLOCK = 8192
_MIN_LINES_PER_BLOCK = 8


def is_valid() -> Column:
    """Check whether a parsed file has a valid header and a timestamp on every data line."""
    return F.col("status") == "ok"


def _starts_with_time(line: Column) -> Column:
    """Check whether a line's first field is a timestamp, optionally quoted."""
    return line.rlike(rf'\A("?){times.TIME_PATTERN}\1(?:,|\z)')


def _time_text(line: Column | str) -> Column:
    """Extract the leading timestamp string from a valid line, without quotes."""
    return F.btrim(F.substring_index(line, ",", 1), F.lit('"'))


def _local_clock(line: Column) -> Column:
    """Return a valid line's wall-clock time as a sortable string; empty if it has a UTC offset."""
    return times.normalize_iso_separator(
        F.regexp_extract(line, r'\A"?(.{19})[.\d]*+"?(?:,|\z)', 1)
    )


@built_once
def _header_columns() -> Column:
    """Build a struct for each column of the parsed ``header`` that has a unit name."""
    names, types, metrics = (
        F.coalesce(F.get("header", line_index), F.array()).alias(field)
        for line_index, field in enumerate(("unit_name", "production_type", "metric"))
    )
    columns = F.transform(
        F.arrays_zip(names, types, metrics),
        lambda column, position: column.withField("col_pos", position),
    )
    return F.filter(
        columns, lambda column: (column.col_pos > 0) & (column.unit_name != "")
    )


@built_once
def _file_parts(layout: Layout) -> list[Column]:
    """Split ``text`` into ``header`` and data ``lines``; ``timed`` flags timestamped lines."""
    lines = F.slice("text", layout.header_lines + 1, F.array_size("text"))
    return [
        F.transform(F.slice("text", 1, layout.header_lines), split_fields).alias(
            "header"
        ),
        lines.alias("lines"),
        F.transform(lines, _starts_with_time).alias("timed"),
    ]


@built_once
def _file_status(layout: Layout) -> Column:
    has_header = F.size("header") == layout.header_lines
    if layout.time_header:
        has_header &= F.get(F.get("header", 0), 0) == layout.time_header
    return (
        F.when(~F.col("file_name").endswith(layout.suffix), "ignored")
        .when(F.get("header", 0).isNull(), "empty")
        .when(~has_header, "bad_header")
        .when(F.array_contains("timed", False), "bad_time")
        .otherwise("ok")
    )


def parse_extracts(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse each file into header ``columns``, data ``lines`` and a validation ``status``.

    The status is the first match among ``ignored`` (wrong suffix), ``empty``, ``bad_header``,
    ``bad_time`` (a data line has no valid timestamp) and ``ok``. Only ``ok`` files have columns.
    """
    text = F.when(F.col("file_name").endswith(layout.suffix), split_lines("content"))
    return (
        files.select(*FILE_ORDER, text.alias("text"))
        .select(*FILE_ORDER, F.lit(layout.name).alias("layout"), *_file_parts(layout))
        .withColumn("status", _file_status(layout))
        .withColumn("columns", F.when(is_valid(), _header_columns()))
        .drop("header")
    )


def file_statuses(extracts: DataFrame, job: str | None = None) -> DataFrame:
    """Return each parsed file's status, with line counts if it passed header validation.

    ``consumed_by`` is set to ``job`` unless the file could not be opened.
    """
    timestamp_flags = F.when(F.col("status").isin("ok", "bad_time"), F.col("timed"))
    return extracts.select(
        "layout",
        "file_name",
        "status",
        F.array_size(timestamp_flags).cast("long").alias("data_lines"),
        F.array_size(F.array_remove(timestamp_flags, True))
        .cast("long")
        .alias("bad_times"),
        F.nullifzero(F.array_position(timestamp_flags, False))
        .cast("int")
        .alias("first_bad_line"),
        "modified_at",
        F.when(F.isnotnull("timed"), F.lit(job).cast("string")).alias("consumed_by"),
    )


@built_once
def _running_max(values: str) -> Column:
    """Compute an array's running maximum with a prefix scan that doubles its stride each pass."""
    last_pass = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
    strides = F.transform(
        F.sequence(F.lit(0), last_pass), lambda n: F.pow(2, n).cast("int")
    )

    def update_maxima(acc: Column, stride: Column) -> Column:
        return F.transform(acc, lambda x, i: F.greatest(x, F.get(acc, i - stride)))

    return F.aggregate(strides, values, update_maxima)


@built_once
def _previous_block_maxima() -> Column:
    def get_previous_block_max(start: Column) -> Column:
        previous_block = F.slice("lines", start - F.col("step"), "step")
        return F.when(start > 1, F.array_max(F.transform(previous_block, _local_clock)))

    return F.transform("starts", get_previous_block_max)


def _split_into_blocks(extracts: DataFrame) -> DataFrame:
    """Split valid files into blocks of lines that can be parsed independently.

    Resolving the ambiguous hour at the end of DST requires the maximum naive timestamp of all
    earlier lines, so each block includes the maximum over the preceding blocks.
    """
    lines_per_block = (_CELLS_PER_BLOCK / (F.array_size("columns") + 1)).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size("lines"), F.lit(1)), "step")

    def build_block(start: Column, previous_max: Column) -> Column:
        return F.struct(
            start.alias("first_line"),
            F.slice("lines", start, "step").alias("lines"),
            previous_max.alias("peak_before"),
        )

    return (
        extracts.withColumn(
            "step", F.greatest(lines_per_block, F.lit(_MIN_LINES_PER_BLOCK))
        )
        .withColumn("starts", F.when(is_valid(), starts))
        .withColumn("peaks", _previous_block_maxima())
        .withColumn("peaks", _running_max("peaks"))
        .select(
            "layout",
            *FILE_ORDER,
            "columns",
            F.inline(F.zip_with("starts", "peaks", build_block)),
        )
    )


def repartition_blocks(extracts: DataFrame) -> DataFrame:
    """Split valid files into blocks of lines with their ``columns`` and repartition by block."""
    num_partitions = get_shuffle_partitions(extracts.sparkSession)
    return _split_into_blocks(extracts).repartition(
        num_partitions, "file_name", "first_line"
    )


@built_once
def _line_time_steps(zone: str) -> list[dict[str, Column]]:
    """Return the projections that derive ``ts`` from ``line``; they must be applied in order."""
    index = F.col("index")
    previous_max = F.greatest(
        "peak_before", F.array_max(F.slice("local_clocks", 1, index))
    )
    already_reached = previous_max >= F.get("local_clocks", index)
    resolution = F.when(
        F.isnull("offset"), times.resolve_dst("clock", already_reached, zone)
    )
    ts_from_offset = F.when(
        F.isnull("resolution"), times.apply_offset("clock", "offset")
    )
    return [
        {"line_no": F.col("first_line") + index, "time_text": _time_text("line")},
        {
            "clock": times.wall_clock("time_text"),
            "offset": times.parse_utc_offset("time_text"),
        },
        {"resolution": resolution},
        {"ts": ts_from_offset.otherwise(times.localize("clock", "resolution", zone))},
    ]


def explode_data_lines(blocks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode blocks into one row per ``line``, adding ``line_no``, ``time_text`` and ``ts``.

    ``resolution`` records how a naive timestamp was localized, and is null if it has a UTC offset.
    """
    with_local_times = blocks.withColumn(
        "local_clocks", F.transform("lines", _local_clock)
    )
    lines = with_local_times.select("*", F.posexplode("lines").alias("index", "line"))
    for columns in _line_time_steps(rules.zone):
        lines = lines.withColumns(columns)
    return lines


def drop_cells(extracts: DataFrame) -> DataFrame:
    """Clear each parsed file's ``columns`` and keep only the timestamp of each line."""
    return extracts.withColumns(
        {"lines": F.transform("lines", _time_text), "columns": F.array()}
    )


def parse_line_timestamps(
    extracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the valid files' timestamps with :func:`explode_data_lines`; cells are not shuffled."""
    lines = explode_data_lines(repartition_blocks(drop_cells(extracts)), rules)
    return lines.select("layout", *LINE_ORDER, "time_text", "resolution", "ts")


def per_unit_entry(lines: DataFrame, entries: str) -> DataFrame:
    """Explode ``entries``, an array of structs with a ``unit_name``, into one row per element."""
    # With an inner explode, Spark would parse every file again just to test for an empty array.
    return lines.select("*", F.inline_outer(entries)).filter(
        F.col("unit_name").isNotNull()
    )


def extract_cells(extracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unpivot valid files into one row per cell, with its raw value and column header fields."""
    string_columns = {
        "production_type": F.col("production_type"),
        "metric": F.col("metric"),
        "raw": F.get("fields", F.col("col_pos")),
    }
    return (
        explode_data_lines(repartition_blocks(extracts), rules)
        .withColumn("fields", split_fields("line"))
        .transform(per_unit_entry, "columns")
        .withColumns(
            {
                name: F.when(column != "", column)
                for name, column in string_columns.items()
            }
        )
        .select(
            "file_name",
            "line_no",
            "col_pos",
            "time_text",
            "ts",
            "unit_name",
            *string_columns,
        )
    )


def find_naive_timestamps(
    extracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the data lines that have no UTC offset, with their ``ts`` and DST ``resolution``."""
    return (
        parse_line_timestamps(extracts, rules)
        .filter(times.parse_utc_offset("time_text").isNull())
        .withColumn("wall_time", times.format_wall_clock("time_text"))
        .select("layout", "file_name", "line_no", "wall_time", "resolution", "ts")
    )


def get_latest_file(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the latest of the layout's files by ``FILE_ORDER``, and their count."""
    return (
        files.filter(F.col("file_name").endswith(layout.suffix))
        .agg(
            F.count("*").alias("candidates"),
            F.max(F.struct(*FILE_ORDER)).alias("newest"),
        )
        .select(
            F.lit(layout.name).alias("layout"),
            "candidates",
            "newest.file_name",
            "newest.modified_at",
        )
    )
