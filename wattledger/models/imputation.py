"""Impute the hours that are missing from both the production table and the feed.

Gaps are linearly interpolated on the ratio of output to the unit's typical output, rather than on
the output itself, to preserve the daily profile. The result is then adjusted by how far sibling
units (those at the same site) deviate from their own interpolation, scaled by a fitted coupling
slope. To avoid a pairwise join, each unit subtracts its own contribution from its site's totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.functions.power import OVER_CAPACITY_RATIO, clamp
from wattledger.models.hours import day_number, with_capacity, with_usual_load
from wattledger.operators.fetching import deduplicate_readings, filter_monitored_rows
from wattledger.operators.hour_runs import HOUR_BUCKET, by_run, not_among
from wattledger.operators.joins import join_dimension
from wattledger.operators.register import resolve_unit_ids, site
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.scratch import stage

_UNITS_PER_LANE = 64


def _truncate_to_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ts", times.hour_start("ts"))


def _find_backfill_readings(
    stored_hours: DataFrame, units: DataFrame, feed: DataFrame, rules: Rules
) -> DataFrame:
    """Return deduplicated feed readings for the unit-hours missing from ``stored_hours``."""
    monitored = filter_monitored_rows(
        feed.filter(F.col("country") == rules.country), rules
    )
    offset_micros = F.unix_micros("ts") - F.unix_micros(times.hour_start("ts"))
    candidates = (
        resolve_unit_ids(monitored.withColumn("name", F.col("unit_name")), units)
        .filter(F.col("value").isNotNull())
        .withColumn("into_hour", offset_micros)
        .transform(_truncate_to_hour)
        .transform(by_run, "unit_id")
        .transform(not_among, stored_hours)
        .withColumn("ts", F.timestamp_micros(F.unix_micros("ts") + F.col("into_hour")))
    )
    return deduplicate_readings(candidates, "unit_id", HOUR_BUCKET).select(
        "unit_id", "ts", "value"
    )


def _get_known_hours(
    production: DataFrame, units: DataFrame, feed: DataFrame, rules: Rules
) -> DataFrame:
    """Return the mean ``value`` per unit and ``hour`` index, backfilling hours that are not stored.

    Repartitions before aggregating because most hours have a single reading, which is smaller to
    shuffle than a partial aggregate.
    """
    stored = production.filter(F.col("value").isNotNull()).select(
        "unit_id", "ts", "value"
    )
    return (
        stored.union(
            _find_backfill_readings(_truncate_to_hour(stored), units, feed, rules)
        )
        .select("unit_id", times.slot("ts", times.HOUR).alias("hour"), "value")
        .withColumn("day", day_number())
        .repartition("unit_id", "day")
        .groupBy("unit_id", "day", "hour")
        .agg(F.avg("value").alias("value"))
        .filter(F.col("value").isNotNull())
        .drop("day")
    )


def _assign_lanes(units: DataFrame) -> DataFrame:
    """Assign each unit a ``lane`` partition key that co-locates it with its siblings.

    Large sites are salted into lanes of a few dozen units each.
    """
    unit_sites = units.select("unit_id", "nominal", site().alias("site"))
    lane_counts = unit_sites.groupBy("site").agg(
        F.ceil(F.count("*") / _UNITS_PER_LANE).alias("lanes")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("unit_id"), "lanes"), "unit_id")
    lane = F.xxhash64("site", salt).alias("lane")
    return unit_sites.join(lane_counts, "site", "left").select(
        *unit_sites.columns, lane
    )


def _build_hourly_grid(
    known_hours: DataFrame, units: DataFrame, rules: Rules
) -> DataFrame:
    """Build a dense hourly grid from each registered unit's first known hour to its last.

    Known hours have a ``ratio`` of actual to typical output, set to 1 for over-capacity spikes,
    and a ``surprise``: the residual of that ratio against the mean of the two adjacent hours.
    Missing hours have their typical output in ``usual_mw``.
    """
    unit_window = Window.partitionBy("unit_id", "lane").orderBy("hour")
    step, ratio = F.col("step"), F.col("ratio")
    gap_hours = F.coalesce(
        F.lead("hour").over(unit_window) - F.col("hour") - 1, F.lit(0)
    )
    is_spike = (F.col("nominal") > 0) & (F.abs("load") > OVER_CAPACITY_RATIO)
    adjacent_mean = (
        F.lag(ratio).over(unit_window) + F.lead(ratio).over(unit_window)
    ) / 2
    return (
        join_dimension(known_hours, _assign_lanes(units), "unit_id", salt_by="hour")
        .repartition("lane")
        .withColumn("hole_hours", gap_hours)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "hole_hours")))
        .withColumns(
            {"hour": F.col("hour") + step, "value": F.when(step == 0, F.col("value"))}
        )
        .withColumn("ts", times.hour_slot_to_timestamp("hour"))
        .transform(with_capacity, "lane")
        .transform(with_usual_load, "capacity", rules, "lane")
        .withColumn(
            "ratio", F.when(is_spike, 1.0).otherwise(F.col("load") / F.col("usual"))
        )
        .withColumn(
            "usual_mw", F.when(ratio.isNull(), F.col("usual") * F.col("capacity"))
        )
        .withColumn("surprise", ratio - adjacent_mean)
        .select(
            "unit_id",
            "lane",
            "site",
            "hour",
            "hole_hours",
            "usual_mw",
            "ratio",
            "surprise",
        )
    )


def _aggregate_lane_hours(grid: DataFrame) -> DataFrame:
    """Aggregate per lane and hour, collecting the units in or next to a gap into ``near_holes``.

    ``surprise`` is null only for gaps and their adjacent hours. All other rows are reduced to
    these totals within their task.
    """
    is_near_gap = F.col("surprise").isNull()
    near_gap_unit = F.when(
        is_near_gap, F.struct("unit_id", "hole_hours", "usual_mw", "ratio")
    )
    return (
        grid.filter(F.col("site").isNotNull() | is_near_gap)
        .groupBy("lane", "hour", "site")
        .agg(
            F.count("ratio").alias("ratios"),
            F.sum("ratio").alias("ratio_sum"),
            F.count("surprise").alias("surprises"),
            F.sum("surprise").alias("surprise_sum"),
            F.sum(F.pow("surprise", 2)).alias("surprise_squares"),
            F.collect_list(near_gap_unit).alias("near_holes"),
        )
    )


def _aggregate_site_totals(lane_hours: DataFrame) -> DataFrame:
    metric_columns = lane_hours.drop("lane", "site", "hour", "near_holes").columns
    by_site = lane_hours.filter(F.col("site").isNotNull()).groupBy("site", "hour")
    return by_site.agg(*(F.sum(column).alias(column) for column in metric_columns))


def _coupling_slope(site_totals: DataFrame) -> Column:
    """Return the least-squares slope of unit on mean sibling residuals, clamped to [0, 1]."""
    sibling_count = F.col("surprises") - 1
    squared_sum = F.pow("surprise_sum", 2)
    sum_of_squares = F.col("surprise_squares")
    sum_xy = F.sum((squared_sum - sum_of_squares) / sibling_count)
    sum_xx = F.sum(
        ((sibling_count - 1) * squared_sum + sum_of_squares) / F.pow(sibling_count, 2)
    )
    slope = F.coalesce(F.try_divide(sum_xy, sum_xx), F.lit(0.0))
    return site_totals.filter(sibling_count > 0).agg(clamp(slope, 0.0, 1.0)).scalar()


def _interpolate_gap(column: str) -> Column:
    """Linearly interpolate a column between the known hours ``before`` and ``after`` a gap."""
    first = F.col(f"before.{column}")
    last = F.col(f"after.{column}")
    start = F.col("before.hour")
    return first + (last - first) * (F.col("hour") - start) / (
        F.col("after.hour") - start
    )


def _find_gaps(lane_hours: DataFrame, site_totals: DataFrame) -> DataFrame:
    """Return missing hours with their mean sibling ratio (``sisters``) and bounding known hours."""
    is_known = F.col("ratio").isNotNull()
    sibling_count = F.coalesce(F.col("ratios") - is_known.cast("long"), F.lit(0))
    sibling_mean = F.try_divide(
        F.col("ratio_sum") - F.coalesce("ratio", F.lit(0.0)), sibling_count
    )

    def find_nearest_known(order: Column) -> Column:
        known_hour = F.when(is_known, F.struct("hour", "ratio", "sisters"))
        return F.last(known_hour, ignorenulls=True).over(
            Window.partitionBy("unit_id").orderBy(order)
        )

    return (
        lane_hours.select("site", "hour", F.inline("near_holes"))
        .join(site_totals, ["site", "hour"], "left")
        .withColumns({"sister_units": sibling_count, "sisters": sibling_mean})
        .withColumn("before", find_nearest_known(F.asc("hour")))
        .withColumn("after", find_nearest_known(F.desc("hour")))
        .filter(~is_known)
    )


def impute_hours(
    production: DataFrame,
    units: DataFrame,
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate output for the gaps in each registered unit's history that cannot be backfilled.

    Returns one row per unit and missing UTC hour. ``estimate_mw`` is never null. ``hole_hours``
    (the gap length) and ``sister_units`` (the number of units at the site that did report)
    indicate how reliable the estimate is.
    """
    grid = _build_hourly_grid(
        _get_known_hours(production, units, feed, rules), units, rules
    )
    lane_hours = stage(_aggregate_lane_hours(grid))
    site_totals = _aggregate_site_totals(lane_hours)
    interpolated_ratio = _interpolate_gap("ratio")
    sibling_residual = F.coalesce(
        F.col("sisters") - _interpolate_gap("sisters"), F.lit(0.0)
    )
    # The sibling adjustment can lower an estimate to zero or raise it to typical output, at most.
    bounds = F.least(interpolated_ratio, F.lit(0.0)), F.greatest(
        interpolated_ratio, F.lit(1.0)
    )
    ratio = clamp(
        interpolated_ratio + _coupling_slope(site_totals) * sibling_residual, *bounds
    )
    return _find_gaps(lane_hours, site_totals).select(
        "unit_id",
        times.hour_slot_to_timestamp("hour").alias("ts"),
        (ratio * F.col("usual_mw")).alias("estimate_mw"),
        "hole_hours",
        "sister_units",
    )
