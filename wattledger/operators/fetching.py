"""Time range queries on the upstream feed and deduplication of its readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.text import is_consumption, contains_ignore_case
from wattledger.functions.times import format_extract_label, timestamp_literal
from wattledger.operators.joins import range_join
from wattledger.rules import DEFAULT_RULES, Rules

EXTRACT_COLUMNS = [
    "label",
    "unit_name",
    "production_type",
    "metric",
    "ts",
    "value",
    "published_at",
]


def window_label(rules: Rules) -> Column:
    """Build the ``label`` under which a fetch window's rows are saved."""
    return format_extract_label("fetch_mode", "start_ts", "end_ts", rules.zone).alias(
        "label"
    )


def _add_window_label(windows: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``label``, which is null if a window field is missing or ``start_ts >= end_ts``."""
    is_valid = F.col("country").isNotNull() & (F.col("start_ts") < F.col("end_ts"))
    return windows.withColumn("label", F.when(is_valid, window_label(rules)))


def fetch_ranges(
    feed: DataFrame, windows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the feed rows within each valid ``(country, fetch_mode, start_ts, end_ts)`` window.

    Bounds are inclusive. Rows are unchanged apart from the added window columns and ``label``. The
    feed is scanned once for all windows, and a row is returned for every window that contains it.
    """
    valid_windows = _add_window_label(windows, rules).filter(F.col("label").isNotNull())
    return range_join(feed, valid_windows, ["country"])


def fetch_generation(
    feed: DataFrame, windows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run :func:`fetch_ranges` with every window assigned to the monitored country."""
    country_feed = feed.filter(F.col("country") == rules.country)
    return fetch_ranges(
        country_feed, windows.withColumn("country", F.lit(rules.country)), rules
    )


def fetch_window(
    feed: DataFrame, window: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fetch at most one window like :func:`fetch_generation`, using a filter instead of a join."""
    request = window.select(
        window_label(rules), F.unix_micros("start_ts"), F.unix_micros("end_ts")
    )
    label, *bounds_micros = request.first() or (None, None, None)
    bounds = (F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds_micros)
    rows = feed.filter(
        (F.col("country") == rules.country) & F.col("ts").between(*bounds)
    )
    return rows.withColumn("label", F.lit(label).cast("string"))


def summarize_request_outcomes(
    requests: DataFrame, fetched: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each request's status (``invalid``, ``empty`` or ``saved``) and fetch statistics."""
    fetch_stats = fetched.groupBy("request_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("unit_name").alias("unit_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    status = (
        F.when(F.col("label").isNull(), "invalid")
        .when(F.col("row_count").isNull(), "empty")
        .otherwise("saved")
    )
    return (
        _add_window_label(requests, rules)
        .join(fetch_stats, "request_id", "left")
        .select("request_id", status.alias("status"), "label", *fetch_stats.columns[1:])
        .fillna(0, ["row_count", "unit_count"])
    )


def filter_published_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the feed rows published at or before ``as_of``."""
    return feed.filter(F.col("published_at") <= timestamp_literal(as_of))


def filter_monitored_rows(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter the feed to the monitored production type."""
    return feed.filter(contains_ignore_case("production_type", rules.production_type))


def deduplicate_readings(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to one ``published_value`` and signed ``value`` per unit ``name`` and ``ts``.

    Generation takes precedence over consumption; ties go to the latest publication, then the
    greatest value. Consumption is negated. ``value`` is null if all values are null, or if the
    selected consumption was already negative and so cannot be trusted. ``extra_columns`` are passed
    through and must be functionally dependent on the key.
    """
    priority = F.struct(
        (~is_consumption("metric")).alias("generated"), "published_at", "value"
    )
    raw_value = F.col("chosen.value")
    signed_value = F.when(F.col("chosen.generated"), raw_value).when(
        raw_value >= 0, 0.0 - raw_value
    )
    return (
        df.groupBy("ts", F.col("unit_name").alias("name"), *extra_columns)
        .agg(F.max(F.when(F.col("value").isNotNull(), priority)).alias("chosen"))
        .select(
            "name",
            "ts",
            *extra_columns,
            signed_value.alias("value"),
            raw_value.alias("published_value")
        )
    )
