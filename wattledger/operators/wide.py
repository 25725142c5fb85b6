"""Render readings as wide CSV files in the two layouts that the loader reads.

File contents are represented as ``(file_name, line_no, line)`` rows, where ``line_no`` is only a
sort key and is null for the header.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import text, times
from wattledger.operators.cleaning import with_unit_series
from wattledger.operators.extracts import FILTERED, RAW, is_valid
from wattledger.operators.joins import join_dimension
from wattledger.operators.register import site
from wattledger.operators.sequences import with_running_aggregate
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.file_tasks import DATED_FOLDER
from wattledger.sources.scratch import materialize

_LABELS = ("production_type", "metric")
_DATE_END = len("yyyy-MM-ddT")
_UNITS_PER_RAW_FILE = 64
_SLUG_LENGTH = 80
_DIGEST_LENGTH = 24


def _csv_line(first_field: Column, other_fields: Column) -> Column:
    return text.join_fields(F.concat(F.array(first_field), other_fields)).alias("line")


def _filtered_header(unit_names: Column) -> Column:
    return _csv_line(F.lit(FILTERED.time_header), unit_names)


def build_filtered_file_name(raw_name: Column) -> Column:
    """The name of a raw extract's cleaned file: ``<stem>_filtered.csv``, in its dated subfolder.

    Any other path becomes part of the name, so that no file is written outside the folder.
    """
    is_safe = raw_name.rlike(rf"\A(?:{DATED_FOLDER})*+[^/]+\z")
    name = F.when(is_safe, raw_name).otherwise(
        F.replace(raw_name, F.lit("/"), F.lit("%2F"))
    )
    return F.regexp_replace(name, r"\.csv\z", FILTERED.suffix)


def build_site_file_name(location: Column) -> Column:
    """Build a site's export file name from a readable slug and a digest to avoid collisions."""
    slug = F.substring(
        F.regexp_replace(location, "[^A-Za-z0-9]+", "-"), 1, _SLUG_LENGTH
    )
    digest = F.substring(F.sha2(location, 256), 1, _DIGEST_LENGTH)
    return F.concat(F.lit("site_"), slug, F.lit("_"), digest, F.lit(FILTERED.suffix))


def render_filtered_extract_lines(
    extracts: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Render the cleaned file for each valid raw extract from its merged ``lines``."""
    file_name = build_filtered_file_name(F.col("file_name")).alias("file_name")
    headers = with_unit_series(extracts.filter(is_valid()), rules).select(
        file_name, _filtered_header(F.col("series.unit_name"))
    )
    data = lines.select(
        file_name, "line_no", _csv_line(F.col("time_text"), F.col("cells"))
    )
    return data.unionByName(headers, allowMissingColumns=True)


def _explode_column_positions(headers: DataFrame) -> DataFrame:
    """Explode each file's ``columns`` into rows with their ``col_pos`` and the file's ``width``."""
    width = F.size("columns").alias("width")
    exploded = headers.select("file_name", width, F.posexplode("columns"))
    return exploded.select(
        "file_name", "width", (F.col("pos") + 1).alias("col_pos"), "col.*"
    )


def pivot_units(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot ``(file_name, width, col_pos, ts, value)`` rows into one line per file and timestamp.

    Files have different columns, which rules out ``DataFrame.pivot``. Only existing cells are
    shuffled; delimiters for empty cells are derived from the positions. Each group holds one line.
    """
    cell = F.struct("col_pos", text.or_default("value", "").alias("text"))

    def repeat_commas(start: Column, end: Column) -> Column:
        return F.repeat(F.lit(","), end - F.coalesce(start, F.lit(0)))

    def format_field(current: Column, index: Column) -> Column:
        return F.concat(
            repeat_commas(F.get("cells", index - 1).col_pos, current.col_pos),
            current.text,
        )

    line = F.concat(
        times.format_iso_time_with_offset("ts", rules.zone),
        F.array_join(F.transform("cells", format_field), ""),
        repeat_commas(F.element_at("cells", -1).col_pos, F.col("width")),
    )
    return (
        cells.groupBy("ts", "file_name", "width")
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
        .select("file_name", F.unix_seconds("ts").alias("line_no"), line.alias("line"))
    )


def _is_monitored(rules: Rules) -> Column:
    matches_type = text.contains_ignore_case("production_type", rules.production_type)
    return matches_type.eqNullSafe(True).alias("monitored")


def _build_raw_file_name(extract: DataFrame, rules: Rules) -> Column:
    """Build each row's file name from its UTC day and a hash bucket of a few dozen units.

    Buckets are numbered so that the file whose name sorts last contains the latest timestamp.
    """
    unit_hash = F.hash("unit_name").cast("long")
    latest_hash_agg = F.max(F.struct("ts", unit_hash.alias("position"))).position
    latest_per_unit = extract.groupBy("unit_name").agg(F.max("ts").alias("ts"))
    unit_count, latest_hash = latest_per_unit.agg(
        F.count("unit_name"), latest_hash_agg
    ).first()
    num_buckets = max(1, math.ceil(unit_count / _UNITS_PER_RAW_FILE))
    bucket = F.pmod(unit_hash - (latest_hash or 0) - 1, F.lit(num_buckets))
    padded_bucket = F.lpad(bucket.cast("string"), len(str(num_buckets - 1)), "0")
    day = times.utc_date("ts").cast("string")
    name = F.concat(F.concat_ws("_", "label", day, padded_bucket), F.lit(RAW.suffix))
    return F.concat_ws("/", day, name) if rules.dated_folders else name


def render_raw_extract_lines(
    extract: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Render a saved download as raw extracts, keeping the latest version of each reading.

    File size does not grow with the fleet or the time range. Each unit has generation columns
    followed by consumption columns, one of each for the monitored type and for all other types.
    A revision therefore applies within its series regardless of its exact labels. Empty or
    multiline unit names cannot appear in a header and get no column, but their timestamps still
    get lines.

    Rows are shuffled once, by file. Sorting by series serves both to deduplicate versions and to
    assign column positions.
    """
    is_valid_name = F.col("unit_name").rlike(r"\A[^\r\n]+\z")
    series_exprs = {
        "unit_name": F.col("unit_name"),
        "consumed": text.is_consumption("metric"),
        "monitored": _is_monitored(rules),
    }
    series_keys = list(series_exprs)
    has_name = F.isnotnull("unit_name")
    file_name = _build_raw_file_name(extract, rules)

    def with_file_and_series(df: DataFrame) -> DataFrame:
        name_cols = {
            "file_name": file_name,
            "unit_name": F.when(is_valid_name, F.col("unit_name")),
        }
        return df.withColumns(name_cols).withColumns(
            {x: F.when(has_name, series_exprs[x]) for x in series_keys}
        )

    midnight = F.timestamp_seconds(times.slot("ts", times.DAY) * times.DAY).alias("ts")
    unit_days = with_file_and_series(
        extract.select("label", "unit_name", *_LABELS, midnight).distinct()
    )
    label_aggs = (
        F.translate(F.min(name), "\r\n", "??").alias(name) for name in _LABELS
    )
    column = F.when(
        has_name, F.struct(F.struct(*series_keys).alias("series"), *_LABELS)
    )
    by_series = unit_days.repartition("file_name").groupBy("file_name", *series_keys)
    labels_by_file = by_series.agg(*label_aggs).groupBy("file_name")
    headers = materialize(
        labels_by_file.agg(F.sort_array(F.collect_list(column)).alias("columns"))
    )

    file_window = Window.partitionBy("file_name")
    header_order = list(map(F.asc_nulls_last, series_keys))
    version_window = file_window.orderBy(*header_order, "ts", "published_at", "value")
    reading_key = F.struct(*series_keys, "ts")
    has_value = has_name & F.isnotnull("value")
    position = F.when(
        has_name, F.dense_rank().over(file_window.orderBy(*header_order))
    ).otherwise(0)
    cells = (
        with_file_and_series(extract)
        .withColumns(
            {name: F.when(has_value, F.col(name)) for name in ("published_at", "value")}
        )
        .withColumn("following", F.lead(reading_key).over(version_window))
        .filter(~reading_key.eqNullSafe(F.col("following")))
        .withColumn("col_pos", position)
        .join(
            headers.select("file_name", F.size("columns").alias("width")), "file_name"
        )
    )

    fields = {
        "unit_name": "columns.series.unit_name",
        **{x: f"columns.{x}" for x in _LABELS},
    }
    header = F.concat_ws(
        "\n", *(_csv_line(F.lit(name), F.col(fields[name])) for name in fields)
    )
    data = pivot_units(cells, rules).withColumn(
        "line", F.overlay("line", F.lit(" "), _DATE_END)
    )
    return data.unionByName(headers.select("file_name", header.alias("line")), True)


def get_raw_series_values(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the non-null cells of raw extracts with their series keys."""
    return cells.filter(F.col("raw").isNotNull()).select(
        "unit_name",
        _is_monitored(rules),
        F.when(text.is_consumption("metric"), "consumption")
        .otherwise("generation")
        .alias("kind"),
        "ts",
        "time_text",
        text.parse_number("raw").alias("value"),
        "file_name",
    )


def build_site_headers(production: DataFrame, units: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``columns`` (all units, sorted by name) per site with readings."""
    units_with_readings = production.select(
        "unit_id", F.lit(True).alias("seen")
    ).distinct()
    columns = F.sort_array(F.collect_list(F.struct("name", "unit_id"))).alias("columns")
    return (
        units.filter(site().isNotNull())
        .join(units_with_readings, "unit_id", "left")
        .groupBy("location")
        .agg(columns, F.bool_or("seen").alias("seen"))
        .filter("seen")
        .select(
            "location",
            build_site_file_name(F.col("location")).alias("file_name"),
            "columns",
        )
    )


def render_site_extract_lines(
    production: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Render one filtered extract for each site returned by :func:`build_site_headers`."""
    readings = production.select("unit_id", "ts", "value")
    cells = join_dimension(
        readings, _explode_column_positions(headers).drop("name"), "unit_id"
    )
    header_lines = headers.select("file_name", _filtered_header(F.col("columns.name")))
    return pivot_units(cells, rules).unionByName(header_lines, allowMissingColumns=True)


def parse_site_cells(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Parse the ``(file_name, line)`` rows of site files into one row per cell.

    Exported lines are sorted by timestamp, so they can be numbered without whole-file reads.
    Lines from files not listed in ``sites`` are dropped.
    """
    is_header = F.col("line").startswith(f"{FILTERED.time_header},")
    headers = materialize(
        lines.filter(is_header)
        .join(sites, "file_name")
        .select("file_name", "location", text.split_fields("line").alias("names"))
    )
    data_lines = (
        lines.filter(~is_header)
        .withColumn("time_text", F.substring_index("line", ",", 1))
        .withColumns({"ts": F.col("time_text").try_cast("timestamp"), "one": F.lit(1)})
    )
    return (
        join_dimension(
            with_running_aggregate(data_lines, ["file_name"], "one", "line_no"),
            headers,
            "file_name",
        )
        .withColumn("fields", F.split("line", ","))
        .select("*", F.posexplode_outer("names").alias("col_pos", "unit_name"))
        .filter(F.col("col_pos") > 0)
        .select(
            "location",
            F.col("line_no").cast("int"),
            "col_pos",
            "time_text",
            "unit_name",
            text.parse_number(F.get("fields", F.col("col_pos"))).alias("value"),
        )
    )
