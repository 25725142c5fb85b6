"""Parsing and serialization of JSON string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# From the end of the previous match, capture complete strings and punctuation, then a number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string holding exactly one JSON value of ``data_type``; return null otherwise.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array with its own hash as a sentinel, since it cannot contain that hash. The input is a
    single complete value if the sentinel is parsed as the second element.
    """
    digest = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    is_complete = (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == digest
    )
    return F.when(is_complete, F.from_json(text, data_type, _STRICT_JSON_OPTIONS))


def get_json_field(text: ColumnOrName, field_name: str) -> Column:
    """Extract a JSON object's field as a string; null if it is missing or the JSON is malformed.

    Numbers are quoted first to preserve their original formatting, which the parser would change.
    """

    def extract_field(json_text: ColumnOrName) -> Column:
        return F.try_element_at(
            parse_json_strict(json_text, "map<string, string>"), F.lit(field_name)
        )

    is_scalar = ~extract_field(text).rlike(r"\A[\[{]")
    raw_value = extract_field(F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'))
    return F.when(is_scalar, raw_value).otherwise(extract_field(text))


def json_object(*columns: ColumnOrName) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def parse_unit_list(text: ColumnOrName, element_schema: str) -> Column:
    """Parse a JSON array of unit objects with a schema such as ``id: bigint, name: string``."""
    return parse_json_strict(text, f"array<struct<{element_schema}>>")
