"""Cluster units by daily output profile, such as flat, derated or load-following."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.power import is_running
from wattledger.functions.times import hour_of_day
from wattledger.models.hours import HOURS_PER_DAY
from wattledger.operators.history import get_rated_readings
from wattledger.rules import DEFAULT_RULES, Rules
from wattledger.sources.scratch import materialize

# A single k-means run can hit a local optimum that splits one true cluster and merges two others.
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-5


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def compute_daily_profiles(
    production: DataFrame, units: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each unit's ``profile``: its mean load while running, by UTC hour of day.

    Units that do not cover all 24 hours are excluded.
    """
    return (
        get_rated_readings(production, units, rules=rules)
        .filter(is_running("value", "nominal", rules.low_ratio))
        .groupBy("unit_id", hour_of_day("ts", "UTC").alias("hour"))
        .agg(F.avg(F.col("value") / F.col("nominal")).alias("load"))
        .groupBy("unit_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "load"))).load.alias("profile")
        )
        .filter(F.size("profile") == HOURS_PER_DAY)
    )


def _with_kmeans_groups(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each profile's ``group`` label from the lowest-cost of several k-means runs."""
    if profiles.isEmpty():
        return profiles.withColumn("group", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        solver="row",
        predictionCol="group",
    )
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(_KMEANS_RUNS)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each unit's ``cluster``, ``distance`` to the centroid, mean load and load swing.

    Clusters are numbered by ascending mean load, so their labels are stable between runs.
    """
    clustered = _with_kmeans_groups(materialize(profiles), clusters)
    centroid = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    )
    by_load = Window.orderBy(_array_sum("centre"), "centre")
    centroids = (
        clustered.groupBy("group")
        .agg(centroid.alias("centre"))
        .withColumn("cluster", F.row_number().over(by_load) - 1)
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda load, mean: (load - mean) * (load - mean)
    )
    return clustered.join(F.broadcast(centroids), "group").select(
        "unit_id",
        (_array_sum("profile") / HOURS_PER_DAY).alias("mean_load"),
        (F.array_max("profile") - F.array_min("profile")).alias("swing"),
        "cluster",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )
