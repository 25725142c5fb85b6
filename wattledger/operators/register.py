"""The unit register: new units, id assignment and manually maintained attributes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import timestamp_literal
from wattledger.operators.joins import join_dimension
from wattledger.operators.numbering import max_id, with_consecutive_ids
from wattledger.rules import DEFAULT_RULES, EMPTY_CHARACTERISTICS, UNKNOWN, Rules

UPDATABLE_COLUMNS = ("location", "production_type", "installation_date", "nominal")


def site() -> Column:
    """Return a unit's ``location``, or null if it is the ``UNKNOWN`` placeholder."""
    return F.nullif(F.col("location"), F.lit(UNKNOWN))


def find_unregistered_names(names: DataFrame, units: DataFrame) -> DataFrame:
    """Return each distinct ``name`` missing from ``units``, with a ``number`` starting at 1.

    Names are numbered by first occurrence, as defined by the other columns of ``names``, with ties
    broken by name.
    """
    order_cols = names.drop("name").columns
    sort_key = F.struct(*order_cols) if order_cols else F.lit(0)
    first_seen = names.groupBy("name").agg(F.min(sort_key).alias("seen"))
    unregistered = first_seen.join(units, "name", "left_anti")
    return with_consecutive_ids(unregistered, "number", ["seen", "name"], F.lit(0))


def build_new_units(
    unregistered: DataFrame,
    units: DataFrame,
    used_ids: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a placeholder register row for each name from :func:`find_unregistered_names`.

    Ids are consecutive and start after the maximum ``unit_id`` in ``units`` and ``used_ids``,
    so a new unit never inherits orphaned readings.
    """
    return unregistered.select(
        (max_id("unit_id", units, used_ids) + F.col("number")).alias("unit_id"),
        "name",
        F.lit(UNKNOWN).alias("location"),
        F.lit(UNKNOWN).alias("production_type"),
        F.lit(rules.placeholder_date).alias("installation_date"),
        F.lit(EMPTY_CHARACTERISTICS).alias("characteristics"),
        F.lit(None).cast("double").alias("nominal"),
    )


def resolve_unit_ids(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``unit_id`` to each reading by looking up its ``name``."""
    return join_dimension(readings, units.select("name", "unit_id"), "name")


def get_effective_updates(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return each attribute's latest non-null value per name, effective at or before ``as_of``."""
    sort_key = F.struct("effective_at", "update_id")
    latest_values = (
        F.max_by(column, F.when(F.col(column).isNotNull(), sort_key)).alias(column)
        for column in UPDATABLE_COLUMNS
    )
    is_effective = F.col("name").isNotNull() & (
        F.col("effective_at") <= timestamp_literal(as_of)
    )
    return (
        updates.filter(is_effective)
        .groupBy("name")
        .agg(F.struct(*latest_values).alias("update"))
    )


def apply_unit_updates(
    units: DataFrame,
    updates: DataFrame,
    used_ids: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the upserted register, marking each unit ``inserted``, ``updated`` or ``unchanged``."""
    changes = get_effective_updates(updates, as_of)
    new_units = build_new_units(
        find_unregistered_names(changes.select("name"), units), units, used_ids, rules
    )
    merged_cols = {
        column: F.coalesce(f"update.{column}", column) for column in UPDATABLE_COLUMNS
    }
    is_unchanged = F.struct(
        *(value.alias(column) for column, value in merged_cols.items())
    ).eqNullSafe(F.struct(*UPDATABLE_COLUMNS))
    action = F.coalesce(
        "action", F.when(is_unchanged, "unchanged").otherwise("updated")
    )
    return (
        units.unionByName(new_units.withColumn("action", F.lit("inserted")), True)
        .join(changes, "name", "left")
        .withColumn("action", action)
        .withColumns(merged_cols)
        .select(*units.columns, "action")
    )
