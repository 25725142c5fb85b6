"""Parsing and formatting of CSV fields, series labels and cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.functions.power import finite_or_null

# The metric that identifies a consumption series, and the cell values treated as missing.
CONSUMPTION_METRIC = "actual consumption"
MISSING_CELLS = ("", "nan", "-nan")

NOT_AVAILABLE = "N/A"

# Possessive quantifiers prevent backtracking, so these patterns match in linear time.
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"?)*+)'
_NEEDS_QUOTES_PATTERN = '[,"\r\n]'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_lines(content: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",{_FIELD_PATTERN}"), 1
    )
    # Lines never contain LF, so it is a safe delimiter for unquoting all fields in one pass.
    unquoted_text = F.regexp_replace(
        F.array_join(raw_fields, "\n"), _QUOTED_PATTERN, "$1"
    )
    unquoted_fields = F.split(F.replace(unquoted_text, F.lit('""'), F.lit('"')), "\n")
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _quote_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)


def join_fields(fields: ColumnOrName) -> Column:
    """Join a string array into a CSV line, quoting as needed and writing nulls as empty fields."""
    needs_quotes = F.array_join(fields, "").rlike(_NEEDS_QUOTES_PATTERN)
    escaped_fields = F.when(needs_quotes, F.transform(fields, _quote_field)).otherwise(
        as_column(fields)
    )
    return F.array_join(escaped_fields, ",", null_replacement="")


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label for matching."""
    return F.lower(F.trim(text))


def contains_ignore_case(label: ColumnOrName, substring: str) -> Column:
    """Check whether a label contains a substring, ignoring case; null for a null label."""
    return F.lower(label).contains(substring.lower())


def is_consumption(metric: ColumnOrName) -> Column:
    """Check whether a metric is consumption. Any other value, including null, is generation."""
    return normalize_label(metric).eqNullSafe(CONSUMPTION_METRIC)


def missing_to_null(cell: ColumnOrName) -> Column:
    """Return a cell's trimmed text, or null if it is empty or a NaN marker."""
    return F.when(~normalize_label(cell).isin(*MISSING_CELLS), F.trim(cell))


def negate_consumption(cell: ColumnOrName, consumption_flag: ColumnOrName) -> Column:
    """Prefix the text of a consumption cell with a minus sign.

    An already negative value such as ``-7.0`` becomes ``--7.0`` and is rejected downstream,
    instead of being mistaken for generation.
    """
    return F.concat(F.when(as_column(consumption_flag), "-").otherwise(""), cell)


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a cell as a double; null unless it is a plain, finite decimal number."""
    cell = as_column(cell)
    return F.when(cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double")))


def or_default(value: ColumnOrName, fallback: str = NOT_AVAILABLE) -> Column:
    """Cast a value to string, replacing null with ``fallback``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(fallback))


def format_fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with fixed decimal places, half-even rounding and no thousands separator."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", as_column(value), F.lit(pattern))
