"""The fleet report, built from :func:`wattledger.operators.fleet.build_fleet_state` output.

The summary and the message list all low and missing units in a single value. If that value would
be too large, :func:`render_report_lines` returns the same text as one row per line.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import built_once
from wattledger.functions.json_text import json_object, parse_unit_list
from wattledger.functions.power import load_factor
from wattledger.functions.text import format_fixed, or_default
from wattledger.functions.times import format_iso_time, wall_clock
from wattledger.operators.fleet import (
    cohort_conditions,
    days_down,
    diff_low_units,
    get_last_known_low_units,
    mean_age,
)
from wattledger.rules import DEFAULT_RULES, Rules

_LISTED_UNIT_FIELDS = (
    "id: bigint, name: string, value: double, nominal: double, days_since_above_20: double, "
    "last_record_date: string"
)


@built_once
def _totals() -> list[Column]:
    return [
        F.max("last_ts").alias("report_ts"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("stored_readings"),
        F.sum("current_value").alias("total_production"),
        F.sum("nominal").alias("total_nominal"),
        load_factor(F.sum("current_value"), F.sum("nominal")).alias("load_factor"),
        F.count_if("is_low_now").alias("low_count"),
        F.count_if("is_missing").alias("missing_count"),
    ]


def _report_metrics(spotlight: str, as_of: datetime, rules: Rules) -> list[Column]:
    spotlight_value = F.when(F.col("name") == spotlight, F.col("last_value"))
    metrics = [*_totals(), F.max(spotlight_value).alias("spotlight_mw")]
    for name, is_member in cohort_conditions(rules).items():
        metrics.append(F.count_if(is_member).alias(f"{name}_cohort_size"))
        metrics.append(mean_age(is_member, as_of).alias(f"{name}_cohort_age"))
    return metrics


def _collect_flagged_entries(flag_col: str, entry: Column) -> Column:
    """Return an aggregate expression that collects flagged units' entries, sorted by unit id."""
    keyed_entry = F.struct("unit_id", entry.alias("entry"))
    return F.sort_array(F.collect_list(F.when(F.col(flag_col), keyed_entry))).entry


def compute_fleet_totals(state: DataFrame) -> DataFrame:
    """Return one fixed-size row: latest timestamp, output, capacity, load factor and counts."""
    return state.agg(*_totals())


def build_fleet_summary(state: DataFrame) -> DataFrame:
    """Return one row of fleet totals, with the low and missing units as JSON arrays."""
    id_fields = (F.col("unit_id").alias("id"), "name")
    low_entry = json_object(
        *id_fields,
        F.col("current_value").alias("value"),
        "nominal",
        days_down().alias("days_since_above_20"),
    )
    missing_entry = json_object(
        *id_fields, format_iso_time("last_ts").alias("last_record_date")
    )

    def collect_json_array(flag_col: str, entry: Column) -> Column:
        return F.concat(
            F.lit("["),
            F.array_join(_collect_flagged_entries(flag_col, entry), ","),
            F.lit("]"),
        )

    return state.agg(
        *_totals(),
        collect_json_array("is_low_now", low_entry).alias("low_production_list"),
        collect_json_array("is_missing", missing_entry).alias("missing_units_list"),
    ).select(
        F.col("report_ts").alias("latest_date"),
        "total_production",
        "total_nominal",
        F.col("low_count").alias("low_production_count"),
        "low_production_list",
        F.col("missing_count").alias("missing_units_count"),
        "missing_units_list",
    )


def explode_summary_lists(summaries: DataFrame) -> DataFrame:
    """Parse the ``low`` and ``missing`` lists from :func:`build_fleet_summary` into typed rows."""

    def parse_entries(column: str, list_name: str) -> Column:
        def tag_entry(unit: Column, index: Column) -> Column:
            return unit.withField("list_name", F.lit(list_name)).withField(
                "position", index + 1
            )

        return F.transform(parse_unit_list(column, _LISTED_UNIT_FIELDS), tag_entry)

    unit_lists = F.array(
        parse_entries("low_production_list", "low"),
        parse_entries("missing_units_list", "missing"),
    )
    return summaries.select(
        "latest_date", F.inline(F.flatten(F.array_compact(unit_lists)))
    ).select(
        "list_name",
        "position",
        "latest_date",
        F.col("id").alias("unit_id"),
        "name",
        "value",
        "nominal",
        "days_since_above_20",
        wall_clock("last_record_date").alias("last_record_ts"),
    )


def _format_line(template: str, *values: Column | str) -> Column:
    return F.format_string(template, *map(or_default, values))


@built_once
def _header_lines(spotlight: str, rules: Rules) -> Column:
    def format_cohort_line(title: str, name: str) -> Column:
        age = format_fixed(f"{name}_cohort_age", 2)
        return _format_line(
            "%s: %s, mean age %s years", F.lit(title), f"{name}_cohort_size", age
        )

    return F.array(
        _format_line("Production report at %s UTC", format_iso_time("report_ts")),
        _format_line("Fleet load factor: %s%%", format_fixed("load_factor", 1)),
        _format_line("%s: %s MW", F.lit(spotlight), "spotlight_mw"),
        format_cohort_line(
            f"Units last seen under {rules.low_ratio:.0%} of nominal", "low"
        ),
        format_cohort_line("Other units", "other"),
        _format_line("Units low now: %s", "low_count"),
    )


@built_once
def _low_unit_line() -> Column:
    return _format_line(
        "- %s (%s MW, %s days)", "name", "current_value", F.floor(days_down())
    )


def _missing_heading() -> Column:
    return _format_line("Units without data: %s", "missing_count")


@built_once
def _missing_unit_line() -> Column:
    return _format_line("- %s (last reading: %s)", "name", format_iso_time("last_ts"))


def render_report(
    state: DataFrame, spotlight: str, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the report metrics and a ``message`` that shows null metrics as N/A.

    ``spotlight`` is the name of the unit whose latest output is shown on its own line.
    """
    metrics = state.agg(
        *_report_metrics(spotlight, as_of, rules),
        _collect_flagged_entries("is_low_now", _low_unit_line()).alias("low_lines"),
        _collect_flagged_entries("is_missing", _missing_unit_line()).alias(
            "missing_lines"
        ),
    )
    sections = (
        _header_lines(spotlight, rules),
        "low_lines",
        _missing_heading(),
        "missing_lines",
    )
    message = F.concat_ws("\n", *sections)
    return metrics.withColumn("message", message).drop("low_lines", "missing_lines")


def render_report_lines(
    state: DataFrame, spotlight: str, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`render_report` message as rows to sort by ``section`` and ``position``."""

    def build_row(section: int, position: Column, line: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            position.cast("long").alias("position"),
            line.alias("line"),
        )

    header = F.transform(
        _header_lines(spotlight, rules), lambda line, index: build_row(1, index, line)
    )
    headings = F.array_append(header, build_row(3, F.lit(0), _missing_heading()))
    unit_lines = F.array(
        F.when(F.col("is_low_now"), build_row(2, F.col("unit_id"), _low_unit_line())),
        F.when(
            F.col("is_missing"), build_row(4, F.col("unit_id"), _missing_unit_line())
        ),
    )
    heading_rows = state.agg(*_report_metrics(spotlight, as_of, rules)).select(
        F.inline(headings)
    )
    return heading_rows.unionByName(state.select(F.inline(F.array_compact(unit_lines))))


def build_change_notifications(
    previous_low: DataFrame,
    status: DataFrame,
    units: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the units that entered or left the low set, with their latest reading and a message."""
    changes = diff_low_units(
        previous_low, get_last_known_low_units(status, units, rules)
    )
    latest_readings = units.join(status, "unit_id").selectExpr(
        "name", "last_ts", "last_value AS value"
    )
    message = _format_line(
        "%s: %s (%s MW, read at %s UTC)",
        "name",
        "change",
        "value",
        format_iso_time("last_ts"),
    )
    return changes.join(latest_readings, "name", "left").withColumn("message", message)
