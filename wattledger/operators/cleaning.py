"""Clean parsed extracts into one signed cell per unit and line, then parse the numeric values.

The header determines which columns are kept, their signs and the unit they belong to. Duplicate
columns for a unit are then coalesced within each line, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import built_once
from wattledger.functions.text import (
    missing_to_null,
    is_consumption,
    contains_ignore_case,
    parse_number,
    negate_consumption,
    split_fields,
)
from wattledger.functions.times import normalize_iso_separator
from wattledger.operators.extracts import (
    FILE_ORDER,
    FILTERED,
    LINE_ORDER,
    explode_data_lines,
    per_unit_entry,
    repartition_blocks,
)
from wattledger.rules import DEFAULT_RULES, Rules

_TIME_OF_DAY_OFFSET = len('"yyyy-MM-dd H')


def filter_production_type(
    extracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the columns of the monitored production type. Pre-filtered extracts pass through."""

    def is_monitored(column: Column) -> Column:
        is_prefiltered = F.col("layout") == FILTERED.name
        return is_prefiltered | contains_ignore_case(
            column.production_type, rules.production_type
        )

    return extracts.withColumn("columns", F.filter("columns", is_monitored))


@built_once
def _series_steps() -> dict[str, Column]:
    def build_column_metadata(column: Column) -> Column:
        return F.struct(
            column.unit_name.alias("unit_name"),
            column.col_pos.alias("col_pos"),
            is_consumption(column.metric).alias("consumed"),
        )

    def get_unit_start(column: Column, index: Column) -> Column:
        same_unit = F.get("ordered", index - 1).unit_name.eqNullSafe(column.unit_name)
        return F.when(~same_unit, index)

    def build_unit_series(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("unit_starts", index + 1), F.size("ordered"))
        name = F.get("ordered", start).unit_name
        return F.struct(
            name.alias("unit_name"), start.alias("start"), (end - start).alias("twins")
        )

    return {
        "ordered": F.sort_array(F.transform("columns", build_column_metadata)),
        "unit_starts": F.array_compact(F.transform("ordered", get_unit_start)),
        "series": F.transform("unit_starts", build_unit_series),
    }


def with_unit_series(extracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group the monitored ``columns`` of each file or block by unit.

    Adds ``ordered``, the columns sorted by unit name and position, and ``series``, which holds each
    ``unit_name`` with its ``start`` index in ``ordered`` and its column count (``twins``).
    """
    grouped = filter_production_type(extracts, rules)
    for name, column in _series_steps().items():
        grouped = grouped.withColumn(name, column)
    return grouped


def extract_unit_names(extracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return monitored unit names from the headers of valid files, including empty columns."""
    names = F.array_distinct(F.col("columns").unit_name)
    monitored = filter_production_type(extracts, rules)
    return monitored.select(F.explode(names).alias("name"), *FILE_ORDER)


@built_once
def _is_in_order() -> Column:
    """Check whether a file's leading data columns match ``ordered`` and none needs negating."""

    def is_passthrough(column: Column, index: Column) -> Column:
        return (column.col_pos == index + 1) & ~column.consumed

    return ~F.array_contains(F.transform("ordered", is_passthrough), False)


@built_once
def _signed_cells() -> Column:
    """Return a line's cells with consumption values negated.

    Most lines contain no spaces or NaNs, so one check per line avoids cleaning every cell.
    """

    def get_cleaned_signed_cell(column: Column) -> Column:
        cell = missing_to_null(F.get("fields", column.col_pos))
        return F.coalesce(negate_consumption(cell, column.consumed), F.lit(""))

    def get_raw_signed_cell(column: Column) -> Column:
        cell = F.get("fields", column.col_pos)
        negated = F.when(
            column.consumed & (cell != ""), negate_consumption(cell, column.consumed)
        )
        return F.coalesce(negated, cell, F.lit(""))

    line_tail = F.substr("line", F.lit(_TIME_OF_DAY_OFFSET))
    n_columns = F.size("ordered")
    needs_cleaning = (
        line_tail.contains(" ")
        | F.col("line").contains("n")
        | F.col("line").contains("N")
    )
    return (
        F.when(needs_cleaning, F.transform("ordered", get_cleaned_signed_cell))
        .when(
            F.col("in_order") & (F.size("fields") > n_columns),
            F.slice("fields", 2, n_columns),
        )
        .otherwise(F.transform("ordered", get_raw_signed_cell))
        .alias("signed")
    )


def explode_signed_lines(
    extracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per data line, with its file's ``series`` and its trimmed ``signed`` cells.

    Missing cells are empty strings.
    """
    blocks = with_unit_series(repartition_blocks(extracts), rules)
    lines = explode_data_lines(blocks.withColumn("in_order", _is_in_order()), rules)
    return lines.withColumn("fields", split_fields("line")).select(
        "layout",
        *LINE_ORDER,
        normalize_iso_separator("time_text").alias("time_text"),
        "ts",
        "series",
        _signed_cells(),
    )


def coalesce_unit_cell(start: Column, n_columns: Column) -> Column:
    """Return a unit's first non-missing cell in a row from :func:`explode_signed_lines`.

    Values are not summed: a generation of zero takes precedence over a later consumption column.
    """
    # The first branch is a fast path and also stops Spark from recomputing ``signed`` per cell.
    first = F.get("signed", start)
    second = F.get("signed", start + 1)
    # Inside a lambda, slice copies the whole line, so use it only in the rare case of 3+ columns.
    remaining = F.array_remove(F.slice("signed", start + 3, n_columns - 2), "")
    return (
        F.when(first != "", first)
        .when(n_columns == 1, None)
        .when(second != "", second)
        .when(n_columns > 2, F.get(remaining, 0))
    )


def merge_unit_series(lines: DataFrame) -> DataFrame:
    """Unpivot :func:`explode_signed_lines` output to a row per line and unit, keeping null cells."""
    cell = coalesce_unit_cell(F.col("start"), F.col("twins")).alias("cell")
    rows = per_unit_entry(lines, "series")
    return rows.select("layout", *LINE_ORDER, "time_text", "ts", "unit_name", cell)


def merged_lines(extracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per data line, with its file's unit ``names`` and their coalesced ``cells``.

    Missing cells are null or empty strings.
    """
    merged = F.transform(
        "series", lambda unit: coalesce_unit_cell(unit.start, unit.twins)
    )
    has_duplicates = F.size("series") < F.size("signed")
    cells = F.when(has_duplicates, merged).otherwise(F.col("signed")).alias("cells")
    names = F.col("series.unit_name").alias("names")
    return explode_signed_lines(extracts, rules).select(
        "file_name", "line_no", "time_text", names, cells
    )


def explode_line_cells(lines: DataFrame) -> DataFrame:
    """Explode :func:`merged_lines` output into one row per line and unit."""
    pairs = F.arrays_zip(
        F.col("names").alias("unit_name"), F.col("cells").alias("cell")
    )
    cells = lines.select("*", F.inline(pairs)).withColumn(
        "cell", F.nullif("cell", F.lit(""))
    )
    return cells.select("file_name", "line_no", "unit_name", "time_text", "cell")


def parse_values(cells: DataFrame) -> DataFrame:
    """Add each cell's numeric ``value``, which is null for missing or malformed cells."""
    return cells.withColumn("value", parse_number("cell"))


def clean_cells(extracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run all cleaning steps, returning ``cell`` and ``value`` per valid file, line and unit."""
    return parse_values(merge_unit_series(explode_signed_lines(extracts, rules)))


def is_rejected() -> Column:
    """Check whether a cleaned cell contains non-numeric text."""
    return F.col("cell").isNotNull() & F.col("value").isNull()


def rejected_cells(cells: DataFrame) -> DataFrame:
    """Return the cleaned cells that are rejected on load, with their source locations."""
    columns = ("layout", "file_name", "line_no", "unit_name", "ts", "cell")
    return cells.filter(is_rejected()).select(*columns)
