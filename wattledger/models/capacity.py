"""Estimate each unit's full-power output from its readings alone.

The estimate starts at the mean positive output and is iteratively replaced by the mean of the
readings in a band around it until it converges (mean shift). The band is wider above the estimate
than below, so it converges to full power rather than to outages or partial load, while still
excluding spikes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import join_dimension
from wattledger.sources.scratch import materialize, stage

# Band bounds as multiples of the estimate, with a small tolerance for rounding error.
BAND = (0.9 - 1e-9, 1.5 + 1e-9)
MAX_STEPS = 30


def _in_band(value: Column, estimate: Column) -> Column:
    return value.between(BAND[0] * estimate, BAND[1] * estimate)


def _array_mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(values))


def _estimate_from_arrays(readings: DataFrame) -> DataFrame:
    """Collect each unit's values into an array and iterate on it, using a single shuffle."""

    def build_state(estimate: Column, support: Column, previous: Column) -> Column:
        support = support.cast("long").alias("support")
        return F.struct(
            estimate.alias("estimate_mw"), support, previous.alias("previous")
        )

    def update_state(state: Column, _: Column) -> Column:
        estimate = state.estimate_mw
        # Wrap in an array so the filter is evaluated once and bound to a lambda variable.
        selection = F.array(F.filter("values", lambda value: _in_band(value, estimate)))
        updated = F.transform(
            selection,
            lambda inliers: build_state(
                F.coalesce(_array_mean(inliers), estimate), F.size(inliers), estimate
            ),
        )
        return F.when(estimate == state.previous, state).otherwise(F.get(updated, 0))

    initial_state = build_state(_array_mean(F.col("values")), F.lit(0), F.lit(0.0))
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_STEPS)), initial_state, update_state
    )
    return (
        readings.groupBy("unit_id")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .select("unit_id", final_state.alias("settled"))
        .select("unit_id", "settled.estimate_mw", "settled.support")
    )


def _estimate_from_histogram(readings: DataFrame) -> DataFrame:
    """Run each iteration as a distributed aggregation over a histogram of the values."""
    histogram = stage(readings.groupBy("unit_id", "value").count())

    def aggregate_band(df: DataFrame, in_band: Column, *extra_keys: str) -> DataFrame:
        weight = F.when(in_band, F.col("count")).otherwise(0)
        min_value = F.min(F.when(in_band, F.col("value")))
        return df.groupBy("unit_id", *extra_keys).agg(
            F.try_divide(F.sum(weight * F.col("value")), F.sum(weight)).alias("mean"),
            # A band is a contiguous range of sorted values, so its count and minimum identify it.
            F.struct(F.sum(weight).alias("support"), min_value.alias("least")).alias(
                "kept"
            ),
        )

    estimates = materialize(
        aggregate_band(histogram, F.lit(True)).toDF("unit_id", "estimate_mw", "before")
    )
    for _ in range(MAX_STEPS):
        joined = join_dimension(histogram, estimates, "unit_id", salt_by="value")
        in_band = _in_band(F.col("value"), F.col("estimate_mw"))
        estimates = materialize(
            aggregate_band(joined, in_band, "estimate_mw", "before").select(
                "unit_id",
                F.coalesce("mean", "estimate_mw").alias("estimate_mw"),
                (F.col("kept") != F.col("before")).alias("moved"),
                F.col("kept").alias("before"),
            )
        )
        if estimates.filter("moved").isEmpty():
            break
    return estimates.select("unit_id", "estimate_mw", "before.support")


def estimate_capacity(
    production: DataFrame, units: DataFrame, values_per_row: int = 250_000
) -> DataFrame:
    """Return each registered unit's ``estimate_mw`` and ``support``, its in-band reading count.

    Units with more than ``values_per_row`` positive readings use a slower histogram method, which
    gives the same result without collecting all of a unit's values in one task.
    """
    positive = production.filter(F.col("value") > 0)
    counts = positive.groupBy("unit_id").agg(F.count("*").alias("readings"))
    skewed_units = materialize(counts.filter(F.col("readings") > values_per_row))
    if skewed_units.isEmpty():
        estimates = _estimate_from_arrays(positive)
    else:
        joined = join_dimension(positive, skewed_units, "unit_id", "left")
        is_skewed = F.col("readings").isNotNull()
        estimates = _estimate_from_arrays(joined.filter(~is_skewed)).unionByName(
            _estimate_from_histogram(joined.filter(is_skewed))
        )
    registered = units.select("unit_id", "nominal")
    return registered.join(estimates, "unit_id", "left").fillna(0, "support")
