"""Upstream feed audits: revisions, masked consumption, reconciliation, generation mix and lateness.

Most operators start with an aggregation, so duplicate rows are combined before the shuffle.
Grouping keys start with the timestamp because the feed is nearly in time order and sorts fastest
that way.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.text import is_consumption, normalize_label
from wattledger.operators.fetching import deduplicate_readings, filter_monitored_rows
from wattledger.operators.joins import join_dimension
from wattledger.rules import DEFAULT_RULES, Rules


def _filter_non_null_values(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("value").isNotNull()).withColumn(
        "consumed", is_consumption("metric")
    )


def _version_struct() -> Column:
    """Build a struct that orders the versions of a reading by publication time, then by value."""
    return F.struct("published_at", "value")


def publication_delay() -> Column:
    """Return the delay in seconds from a feed row's event time to its publication time."""
    return times.seconds_between("ts", "published_at")


def find_revised_readings(feed: DataFrame) -> DataFrame:
    """Find the series and timestamps whose last published value differs from the first."""
    kind = F.when(F.col("consumed"), "consumption").otherwise("generation")
    return (
        _filter_non_null_values(feed)
        .select("unit_name", "ts", "consumed", "published_at", "value")
        .distinct()
        .groupBy("ts", "unit_name", "consumed")
        .agg(
            F.count("*").alias("versions"),
            F.min(_version_struct()).alias("first"),
            F.max(_version_struct()).alias("last"),
        )
        .filter(F.col("first.value") != F.col("last.value"))
        .select(
            "unit_name",
            kind.alias("kind"),
            "ts",
            "versions",
            F.col("first.value").alias("first_value"),
            F.col("last.value").alias("last_value"),
            F.col("first.published_at").alias("first_published_at"),
            F.col("last.published_at").alias("last_published_at"),
        )
    )


def summarize_masked_consumption(feed: DataFrame) -> DataFrame:
    """Summarize, per unit, the consumption masked by a generation reading at the same timestamp."""
    is_consumption_row = F.col("consumed")
    is_masked = F.col("generation").isNotNull()
    return (
        _filter_non_null_values(feed)
        .groupBy("ts", "unit_name")
        .agg(
            F.max(F.when(~is_consumption_row, _version_struct())).value.alias(
                "generation"
            ),
            F.max(F.when(is_consumption_row, _version_struct())).value.alias(
                "consumption"
            ),
        )
        .filter(F.col("consumption").isNotNull())
        .groupBy("unit_name")
        .agg(
            F.count("*").alias("consumption_times"),
            F.count_if(is_masked).alias("hidden_times"),
            F.count_if(F.col("generation") == 0).alias("hidden_by_zero"),
            F.avg(F.when(is_masked, F.abs("consumption"))).alias("mean_hidden_mw"),
        )
    )


def reconcile(
    feed: DataFrame,
    production: DataFrame,
    units: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare stored readings with the current feed, counting matches and mismatches per unit."""
    monitored = filter_monitored_rows(
        feed.filter(F.col("country") == rules.country), rules
    )
    published = deduplicate_readings(monitored).select(
        "name", "ts", F.col("value").alias("published")
    )
    stored = join_dimension(production, units.select("unit_id", "name"), "unit_id")
    in_feed = F.col("published").isNotNull()
    in_store = F.col("unit_id").isNotNull()
    values_match = F.col("published").eqNullSafe(F.col("value"))
    return (
        published.filter(in_feed)
        .join(stored, ["ts", "name"], "full")
        .groupBy(F.col("name").alias("unit_name"))
        .agg(
            F.count_if(in_feed & in_store & values_match).alias("matching"),
            F.count_if(in_feed & in_store & ~values_match).alias("differing"),
            F.count_if(~in_store).alias("feed_only"),
            F.count_if(~in_feed).alias("store_only"),
            F.max(F.abs(F.col("published") - F.col("value"))).alias("max_difference"),
        )
    )


def compute_generation_mix(feed: DataFrame) -> DataFrame:
    """Compute energy per country, production type and UTC day from each reading's latest version.

    Duplicates are rare, so pre-aggregating would save little. Instead, deduplication, the hourly
    means and the daily sums share a single shuffle by unit and day and a single sort.
    """
    daily_keys = ["country", "production_type", "ts_date"]
    is_consumption_row = F.col("consumed")
    next_ts = F.col("next_ts")
    hourly_window = Window.partitionBy("unit_name", *daily_keys, "consumed", "hour")
    version_window = hourly_window.orderBy("ts", "published_at", "value")
    power = F.when(is_consumption_row, F.abs("value")).otherwise(F.col("value"))
    latest_power = F.when(~next_ts.eqNullSafe(F.struct("ts")), power)
    daily_unit_energy = (
        _filter_non_null_values(feed.filter(F.col("production_type").isNotNull()))
        .withColumn("production_type", normalize_label("production_type"))
        .withColumn("ts_date", times.utc_date("ts"))
        .select("ts", "published_at", "value", "unit_name", *daily_keys, "consumed")
        .repartition("unit_name", "ts_date")
        .withColumn("hour", times.slot("ts", times.HOUR))
        .withColumn("next_ts", F.lead(F.struct("ts")).over(version_window))
        .withColumn("mwh", F.avg(latest_power).over(hourly_window))
        .filter(next_ts.isNull())
        .groupBy(*daily_keys, "unit_name")
        .agg(
            F.sum(F.when(~is_consumption_row, F.col("mwh")).otherwise(0.0)).alias(
                "generated_mwh"
            ),
            F.sum(F.when(is_consumption_row, F.col("mwh")).otherwise(0.0)).alias(
                "consumed_mwh"
            ),
        )
    )
    country_total = F.sum("generated_mwh").over(
        Window.partitionBy("country", "ts_date")
    )
    return (
        daily_unit_energy.groupBy(*daily_keys)
        .agg(
            F.count("*").alias("unit_count"),
            F.sum("generated_mwh").alias("generated_mwh"),
            F.sum("consumed_mwh").alias("consumed_mwh"),
        )
        .withColumn(
            "share_pct",
            F.try_divide(100.0 * F.col("generated_mwh"), country_total) + 0.0,
        )
    )


def compute_hourly_lateness(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute row counts and delays per country and publication hour. Also supports streaming.

    A row is late if a download with the default lookback would have missed it.
    """
    return feed.groupBy(
        "country", times.hour_start("published_at").alias("hour_ts")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(publication_delay() > times.to_seconds(rules.lookback)).alias(
            "late_rows"
        ),
        F.max(publication_delay()).alias("max_delay_seconds"),
        F.max("ts").alias("newest_ts"),
    )
