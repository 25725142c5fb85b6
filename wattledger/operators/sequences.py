"""Skew-resistant window operations that never process a whole time series in one task.

Partitioning by unit alone would send a high-volume unit's entire history to a single task. These
operators partition by key and UTC day, giving at most 86,400 rows since ``ts`` is unique per key
and has second precision. A second window links the days by putting only their boundary rows in a
shared partition. Interior rows stay partitioned by day in that window, so the input is read once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.times import DAY, slot


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_count(flag_col: str, window: WindowSpec) -> Column:
    return F.count_if(flag_col).over(_cumulative_window(window))


def _day_partition_key(is_boundary: Column) -> Column:
    """Return null for day-boundary rows, so they share a partition, and the day for other rows."""
    return F.when(~is_boundary, F.col("_day"))


def with_previous(
    df: DataFrame, keys: list[str], columns: list[str], condition: Column | None = None
) -> DataFrame:
    """Add a ``previous`` struct with the ``ts`` and ``columns`` of the key's preceding row.

    ``previous`` is null for each key's first row. ``condition`` filters the result and may
    reference ``previous``. It is applied before the second shuffle where possible, so a selective
    condition keeps that shuffle small.
    """
    condition = F.lit(True) if condition is None else condition
    current = F.struct("ts", *columns)
    day_window = Window.partitionBy(*keys, "_day").orderBy("ts")
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("ts")
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    return (
        df.withColumn("_day", slot("ts", DAY))
        .withColumns(
            {
                "previous": F.lag(current).over(day_window),
                "_next": F.lead("ts").over(day_window),
            }
        )
        .filter(is_boundary | condition)
        .withColumn("_lane", _day_partition_key(is_boundary))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .filter(condition)
        .drop("_day", "_next", "_lane")
    )


def _is_run_start(state_col: str, window: WindowSpec) -> Column:
    return ~F.lag(F.struct(state_col)).over(window).eqNullSafe(F.struct(state_col))


def find_runs(
    df: DataFrame, keys: list[str], state_col: str, measure_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same ``state_col``.

    Besides the keys and the state, each run has ``start_ts``, ``last_ts``, ``next_ts`` (the start
    of the next run), ``length``, the ``least`` and ``greatest`` values of ``measure_col``, and
    ``is_first``, which flags the key's first run.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy("ts")
    daily_runs = (
        df.withColumn("_day", slot("ts", DAY))
        .withColumns(
            {
                "_new": _is_run_start(state_col, day_window),
                "next_ts": F.lead("ts").over(day_window),
            }
        )
        .withColumn("_piece", _running_count("_new", day_window))
        .groupBy(*keys, "_day", "_piece", state_col)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("next_ts", "ts").alias("next_ts"),
            F.count("*").alias("length"),
            F.min(measure_col).alias("least"),
            F.max(measure_col).alias("greatest"),
        )
    )
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("start_ts")
    is_first_in_day = F.col("_piece") == 1
    linked_runs = daily_runs.withColumn(
        "_lane", _day_partition_key(is_first_in_day | F.col("next_ts").isNull())
    ).withColumns(
        {
            "_new": ~is_first_in_day | _is_run_start(state_col, boundary_window),
            "is_first": is_first_in_day
            & F.lag("start_ts").over(boundary_window).isNull(),
            "next_ts": F.coalesce("next_ts", F.lead("start_ts").over(boundary_window)),
        }
    )
    return (
        linked_runs.withColumn("_run", _running_count("_new", boundary_window))
        .groupBy(*keys, "_lane", "_run", state_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("next_ts", "start_ts").alias("next_ts"),
            F.sum("length").alias("length"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.bool_or("is_first").alias("is_first"),
        )
        .drop("_lane", "_run")
    )


def filter_rows_in_long_runs(
    df: DataFrame, keys: list[str], state_col: str, min_length: int
) -> DataFrame:
    """Keep rows in runs of at least ``min_length`` consecutive rows with the same ``state_col``.

    ``min_length`` must be at least 2, so rows that differ from both neighbours are dropped early.
    A run that is too short within its day can only be completed by the ``min_length`` rows at
    either end of other days, so only those enter the second window's shared partition.
    """
    day_partition = Window.partitionBy(*keys, "_day")
    day_window = day_partition.orderBy("ts")
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("ts")
    marker_cols = {
        "_new": _is_run_start(state_col, day_window),
        "_ends": F.lead(F.struct(state_col)).over(day_window) != F.struct(state_col),
        "_row": F.row_number().over(day_window),
    }
    is_single_row_run = F.col("_new") & (F.col("_row") > 1) & F.col("_ends")
    candidates = (
        df.withColumn("_day", slot("ts", DAY))
        .withColumns(marker_cols)
        .filter(~is_single_row_run.eqNullSafe(True))
        .withColumn("_piece", _running_count("_new", day_window))
        .withColumns(
            {
                "_rows": F.max("_row").over(day_partition),
                "_pieces": F.max("_piece").over(day_partition),
            }
        )
        .withColumn(
            "_length", F.count("*").over(Window.partitionBy(*keys, "_day", "_piece"))
        )
    )
    run_number = F.col("_piece")
    row_number = F.col("_row")
    is_boundary = ((run_number == 1) & (row_number <= min_length)) | (
        (run_number == F.col("_pieces")) & (row_number > F.col("_rows") - min_length)
    )
    is_long_daily_run = F.col("_length") >= min_length
    is_new_run = F.when(
        row_number == 1, _is_run_start(state_col, boundary_window)
    ).otherwise(_is_run_start("_piece", boundary_window))
    return (
        candidates.filter(is_boundary | is_long_daily_run)
        .withColumn("_lane", _day_partition_key(is_boundary))
        .withColumn("_new", is_new_run)
        .withColumn("_run", _running_count("_new", boundary_window))
        .withColumn(
            "_linked", F.count("*").over(Window.partitionBy(*keys, "_lane", "_run"))
        )
        .filter(is_long_daily_run | (F.col("_linked") >= min_length))
        .select(*df.columns)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: list[str],
    input_col: str,
    output_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    backwards: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the running sum, minimum or maximum of ``input_col`` per key.

    With ``backwards``, aggregate from the current row to the last instead. Each day is seeded with
    one extra row holding the aggregate of all preceding days. The input is read twice.
    """
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    with_day = df.withColumn("_day", slot("ts", DAY))
    key_window = Window.partitionBy(*keys).orderBy(sort_order("_day"))
    preceding_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        with_day.groupBy(*keys, "_day")
        .agg(agg_func(input_col).alias(input_col))
        .withColumn(input_col, agg_func(input_col).over(preceding_days_window))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(sort_order("ts"))
    return (
        with_day.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col, agg_func(input_col).over(_cumulative_window(day_window))
        )
        .filter(F.col("ts").isNotNull())
        .drop("_day")
    )
