"""Deduplication and upsert logic that selects the reading to store per unit and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.times import format_wall_clock
from wattledger.operators.cleaning import is_rejected
from wattledger.operators.extracts import LINE_ORDER, is_valid
from wattledger.operators.hour_runs import HOUR_BUCKET, by_run
from wattledger.sources.scratch import stage

READING_KEY = ["unit_id", "ts"]


def _first_write() -> Column:
    return F.min(F.struct(*LINE_ORDER, "value")).alias("first")


def filter_non_blank_cells(cells: DataFrame) -> DataFrame:
    """Return numeric and rejected cells, keeping raw text and layout only for rejected ones.

    A load needs both, and returning them together takes a single scan of the files.
    """
    reject_cols = (
        F.when(F.isnull("value"), F.col(name)).alias(name)
        for name in ("layout", "cell")
    )
    return cells.filter(F.isnotnull("cell")).select(
        *LINE_ORDER, "unit_name", "ts", "value", *reject_cols
    )


def drop_later_writes(cells: DataFrame, unit: str = "unit_name") -> DataFrame:
    """Deduplicate by unit and timestamp, keeping the first non-null value in file and line order.

    Cells are partitioned with :func:`by_run`, so the comparison with stored readings can share
    the same shuffle.
    """
    dedup_window = Window.partitionBy(unit, HOUR_BUCKET).orderBy(
        "ts", *LINE_ORDER, "value"
    )
    return (
        by_run(cells.filter(F.col("value").isNotNull()), unit)
        .withColumn("_is_later", F.lag("ts").over(dedup_window).eqNullSafe(F.col("ts")))
        .filter(~F.col("_is_later"))
        .drop("_is_later", "modified_at", "line_no")
    )


def deduplicate_by_wall_clock(cells: DataFrame) -> DataFrame:
    """Keep the first non-null value, in file and line order, per unit and source wall-clock time.

    ``ignored`` counts the values dropped for each key. ``instants`` above 1 means a distinct
    reading was lost to a key collision, as in the repeated hour when daylight saving time ends.
    """
    return (
        cells.filter(F.col("value").isNotNull())
        .groupBy("unit_name", format_wall_clock("time_text").alias("wall_time"))
        .agg(
            _first_write(),
            (F.count("*") - 1).alias("ignored"),
            # The set stays small: a wall-clock time has at most one timestamp per UTC offset.
            F.size(F.collect_set("ts")).cast("long").alias("instants"),
        )
        .select("unit_name", "wall_time", "first.value", "ignored", "instants")
    )


def build_load_audit(extracts: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the blank, rejected, new, repeated and revised cells in each valid file.

    Numeric cells are shuffled and sorted once, placing duplicates right after their first write.
    """
    key_cols = ["unit_name", "ts"]
    cells = stage(
        cells.select(*LINE_ORDER, *key_cols, "value", is_rejected().alias("rejected"))
    )
    key_window = Window.partitionBy("unit_name", HOUR_BUCKET, "ts").orderBy(
        *LINE_ORDER, "value"
    )
    duplicate_counts = (
        by_run(cells.filter(F.col("value").isNotNull()), "unit_name")
        .withColumns(
            {
                "place": F.rank().over(key_window),
                "first": F.first("value").over(key_window),
            }
        )
        .filter(F.col("place") > 1)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("value") == F.col("first")).alias("repeats"),
            F.count_if(F.col("value") != F.col("first")).alias("revisions"),
        )
    )
    cell_counts = cells.groupBy("file_name").agg(
        F.count("*").alias("slots"),
        F.count("value").alias("numbers"),
        F.count_if("rejected").alias("rejects"),
    )
    blanks = (F.col("slots") - F.col("numbers") - F.col("rejects")).alias("blanks")
    first_writes = (F.col("numbers") - F.col("repeats") - F.col("revisions")).alias(
        "first_writes"
    )
    return (
        extracts.filter(is_valid())
        .select("file_name")
        .join(cell_counts, "file_name", "left")
        .join(duplicate_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "slots",
            blanks,
            "rejects",
            first_writes,
            "repeats",
            "revisions",
        )
    )


def is_valid_arrival() -> Column:
    """Return a predicate that requires non-null ``unit_id``, ``ts`` and ``value``."""
    return (
        F.col("unit_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("value").isNotNull()
    )


def get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the ``value`` and ``seq`` of the first valid arrival per unit and timestamp."""
    by_key = arrivals.filter(is_valid_arrival()).groupBy(*READING_KEY)
    return by_key.agg(
        F.min_by("value", "seq").alias("value"), F.min("seq").alias("seq")
    )


def get_last_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the ``value`` and ``seq`` of the last valid arrival per unit and timestamp."""
    by_key = arrivals.filter(is_valid_arrival()).groupBy(*READING_KEY)
    return by_key.agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def revisions(production: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the changes from upserting ``updates``, which has one row per unit and timestamp."""
    stored = production.select(
        *READING_KEY, "reading_id", F.col("value").alias("old_value")
    )
    action = F.when(F.col("reading_id").isNull(), "inserted").otherwise("updated")
    return (
        updates.join(stored, READING_KEY, "left")
        .filter(~F.col("old_value").eqNullSafe(F.col("value")))
        .withColumn("action", action)
    )
