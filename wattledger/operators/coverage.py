"""Time coverage, gap detection and fetch window planning."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import times
from wattledger.operators.extracts import FILE_ORDER
from wattledger.rules import DEFAULT_RULES, HISTORY_MODE, NORMAL_MODE, Rules

_GAP_BOUNDARY_OFFSET = timedelta(seconds=1)


def get_distinct_timestamps(*dfs: DataFrame) -> DataFrame:
    """Return the distinct ``ts`` values across the given DataFrames."""
    return reduce(DataFrame.union, (df.select("ts") for df in dfs)).distinct()


def build_archive_timeline(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the file count, line count and first file for each timestamp in the archive."""
    return (
        lines.groupBy("ts", *FILE_ORDER)
        .count()
        .groupBy("ts")
        .agg(
            times.format_iso_time_with_offset("ts", rules.zone).alias("paris_time"),
            F.count("*").alias("file_count"),
            F.sum("count").alias("line_count"),
            F.min(F.struct(*FILE_ORDER)).file_name.alias("first_file"),
        )
    )


def _aggregate_time_buckets(df: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    """Return the first, last and preceding timestamp per key and time bucket, and flag gaps.

    Buckets are as wide as the gap threshold, so gaps can only occur between them. Partial
    aggregation reduces any number of readings to a few rows per key and day before the shuffle,
    and only those rows are sorted.
    """
    previous_ts = F.lag("last_ts").over(Window.partitionBy(*keys).orderBy("slot"))
    return (
        df.groupBy(*keys, times.slot("ts", times.to_seconds(rules.gap)).alias("slot"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
        .withColumn("gap_start", previous_ts)
        .withColumn(
            "is_gap", F.col("gap_end") > times.shift_time("gap_start", rules.gap)
        )
    )


def find_gaps(
    df: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find consecutive timestamps that are further apart than the gap threshold.

    Gaps are detected per key, or fleet-wide if ``keys`` is empty.
    """
    gap_seconds = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    gaps = _aggregate_time_buckets(df, keys, rules).filter("is_gap")
    return gaps.select(*keys, "gap_start", "gap_end", gap_seconds.alias("gap_seconds"))


def get_first_gap(gaps: DataFrame) -> DataFrame:
    """Return the earliest gap, which is not necessarily the longest."""
    return gaps.orderBy("gap_start").limit(1)


def _backfill_bounds(rules: Rules) -> dict[str, Column]:
    start = times.shift_time("gap_start", _GAP_BOUNDARY_OFFSET)
    end = times.shift_time("gap_end", -_GAP_BOUNDARY_OFFSET)
    max_end = times.shift_time(start, rules.max_fetch)
    return {"start_ts": start, "end_ts": F.least(end, max_end), "capped": max_end < end}


def add_backfill_window(gaps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a fetch window for each gap, excluding its bounds and ``capped`` at ``max_fetch``."""
    return gaps.withColumns(_backfill_bounds(rules))


def find_timeline_gaps(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the fleet-wide gaps, numbered chronologically, with their backfill windows."""
    return add_backfill_window(find_gaps(df, [], rules), rules).select(
        "gap_start",
        "gap_end",
        # An unpartitioned window is safe: a fleet of any size has few fleet-wide gaps per day.
        F.row_number().over(Window.orderBy("gap_start")).alias("gap_no"),
        "gap_seconds",
        F.col("start_ts").alias("fetch_start"),
        F.col("end_ts").alias("fetch_end"),
        "capped",
    )


def find_unit_gaps(df: DataFrame, key: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find each unit's gaps, flagging as ``source_wide`` those in which no unit has any rows."""
    # Small enough to broadcast: only a few gaps per day can be shared by all units.
    fleet_gaps = find_gaps(df, [], rules).select(
        "gap_start", F.col("gap_end").alias("shared_end")
    )
    return (
        find_gaps(df, [key], rules)
        .join(F.broadcast(fleet_gaps), "gap_start", "left")
        .withColumn("source_wide", F.col("shared_end").eqNullSafe(F.col("gap_end")))
        .select(key, "gap_start", "gap_end", "gap_seconds", "source_wide")
    )


def summarize_timeline(
    df: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``last_ts`` and the earliest gap per key, or exactly one row if ``keys`` is empty."""
    gap_bounds = (
        F.min(F.when(F.col("is_gap"), F.col(bound))).alias(bound)
        for bound in ("gap_start", "gap_end")
    )
    buckets = _aggregate_time_buckets(df, keys, rules)
    return buckets.groupBy(*keys).agg(F.max("last_ts").alias("last_ts"), *gap_bounds)


def plan_fetch_windows(
    summaries: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan the next window in each fetch mode for every row of :func:`summarize_timeline`.

    History mode bootstraps an empty timeline, and otherwise backfills the earliest gap. Normal
    mode resumes after the last timestamp, or uses the lookback period if there is none. Empty
    windows are dropped.
    """
    now = times.timestamp_literal(as_of)
    backfill = _backfill_bounds(rules)

    def build_window(
        mode: str, reason: str, start: Column, end: Column = now
    ) -> Column:
        names = ("fetch_mode", "reason", "start_ts", "end_ts")
        values = (F.lit(mode), F.lit(reason), start, end)
        return F.struct(*(value.alias(name) for name, value in zip(names, values)))

    initial_windows = F.array(
        build_window(
            HISTORY_MODE, "bootstrap", times.shift_time(now, -rules.max_fetch)
        ),
        build_window(NORMAL_MODE, "lookback", times.shift_time(now, -rules.lookback)),
    )
    incremental_windows = F.array(
        build_window(HISTORY_MODE, "gap", backfill["start_ts"], backfill["end_ts"]),
        build_window(
            NORMAL_MODE, "resume", times.shift_time("last_ts", rules.resume_margin)
        ),
    )
    windows = F.when(F.col("last_ts").isNull(), initial_windows).otherwise(
        incremental_windows
    )
    return (
        summaries.select("*", F.inline(windows))
        .filter(F.col("start_ts") < F.col("end_ts"))
        .drop("last_ts", "gap_start", "gap_end")
    )


def plan_next_window(
    timeline: DataFrame, mode: str, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the next fleet-wide fetch window for the given mode, if there is one."""
    if mode not in (HISTORY_MODE, NORMAL_MODE):
        raise ValueError(
            f"The fetch mode is {HISTORY_MODE} or {NORMAL_MODE}, not {mode!r}"
        )
    windows = plan_fetch_windows(summarize_timeline(timeline, [], rules), as_of, rules)
    return windows.filter(F.col("fetch_mode") == mode)


def plan_resume_window(
    timeline: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the normal-mode fetch window as a single row, even if ``start_ts >= end_ts``."""
    now = times.timestamp_literal(as_of)
    resume_ts = times.shift_time(F.max("ts"), rules.resume_margin)
    start = F.coalesce(resume_ts, times.shift_time(now, -rules.lookback)).alias(
        "start_ts"
    )
    return timeline.agg(
        F.lit(NORMAL_MODE).alias("fetch_mode"), start, now.alias("end_ts")
    )


def plan_history_window(
    intervals: DataFrame,
    unfillable_gaps: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the history-mode fetch window as a single row. Coverage intervals may overlap.

    The window backfills the earliest gap not in ``unfillable_gaps``, identified by ``gap_start``
    and ``gap_end``. With no intervals, a bootstrap window is returned; otherwise the bounds are
    null if there is no fillable gap. Intervals are aggregated to one row per start-time bucket
    before sorting.
    """
    gap_keys = ["gap_start", "gap_end"]
    preceding_rows = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        intervals.filter(F.col("first_ts").isNotNull())
        .groupBy(times.slot("first_ts", times.to_seconds(rules.gap)).alias("slot"))
        .agg(F.min("first_ts").alias("gap_end"), F.max("last_ts").alias("last_ts"))
        .withColumn("gap_start", F.max("last_ts").over(preceding_rows))
    )
    is_gap = F.col("gap_end") > times.shift_time("gap_start", rules.gap)
    # Small enough to broadcast: there are only a few gaps per day of history.
    earliest_gap = buckets.join(
        F.broadcast(unfillable_gaps), gap_keys, "left_anti"
    ).agg(
        (F.count("*") == 0).alias("is_empty"),
        *(F.min(F.when(is_gap, F.col(bound))).alias(bound) for bound in gap_keys),
    )
    now = times.timestamp_literal(as_of)
    backfill = _backfill_bounds(rules)
    bootstrap = {"start_ts": times.shift_time(now, -rules.max_fetch), "end_ts": now}
    bounds = (
        F.when(F.col("is_empty"), bootstrap[name]).otherwise(backfill[name]).alias(name)
        for name in bootstrap
    )
    return earliest_gap.select(
        F.lit(HISTORY_MODE).alias("fetch_mode"), *bounds, *gap_keys
    )


def plan_unit_fetch_windows(
    production: DataFrame,
    units: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Plan each registered unit's next history and normal fetch windows from its own timeline."""
    summaries = summarize_timeline(production, ["unit_id"], rules)
    return plan_fetch_windows(
        units.select("unit_id").join(summaries, "unit_id", "left"), as_of, rules
    )


def build_coverage_intervals(
    df: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each key's timestamps into gap-free intervals, numbered from 1 in ``stretch_no``.

    Each interval has a ``first_ts``, a ``last_ts`` and a distinct timestamp count, ``instants``.
    """
    window_spec = Window.partitionBy(*keys).orderBy("slot")
    after_gap = F.col("first_ts") > times.shift_time(
        F.lag("last_ts").over(window_spec), rules.gap
    )
    return (
        df.groupBy(*keys, times.slot("ts", times.to_seconds(rules.gap)).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            # The set is bounded: a bucket has at most one distinct timestamp per second.
            F.size(F.collect_set("ts")).alias("instants"),
        )
        .withColumn("after_gap", after_gap)
        .withColumn(
            "stretch_no", (1 + F.count_if("after_gap").over(window_spec)).cast("int")
        )
        .groupBy(*keys, "stretch_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("instants").alias("instants"),
        )
    )


def find_nearby_intervals(
    intervals: DataFrame, new_timestamps: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the intervals within the gap threshold of their unit's range of new timestamps."""
    search_ranges = new_timestamps.groupBy("unit_id").agg(
        times.shift_time(F.min("ts"), -rules.gap).alias("earliest"),
        times.shift_time(F.max("ts"), rules.gap).alias("latest"),
    )
    nearby = intervals.join(search_ranges, "unit_id").filter(
        "end_ts >= earliest AND start_ts <= latest"
    )
    return nearby.select(*intervals.columns)


def merge_coverage_intervals(
    intervals: DataFrame, new_timestamps: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge new, distinct ``(unit_id, ts)`` rows into each unit's coverage intervals.

    Intervals are merged when a late-arriving timestamp brings them within the gap threshold of
    each other. Timestamps are pre-aggregated to one interval per bucket, so each unit's window
    partition holds only a few rows per day.
    """
    new_intervals = (
        new_timestamps.groupBy(
            "unit_id", times.slot("ts", times.to_seconds(rules.gap)).alias("slot")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("times"),
        )
        .drop("slot")
    )
    window_spec = Window.partitionBy("unit_id").orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.unionByName(new_intervals)
        .withColumn(
            "after_gap",
            F.col("start_ts") > times.shift_time(previous_max_end, rules.gap),
        )
        .withColumn("stretch", F.count_if("after_gap").over(window_spec))
        .groupBy("unit_id", "stretch")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("times").alias("times"),
        )
        .drop("stretch")
    )
