"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.sources.scratch import materialize


def _edge_struct(node_col: str, parent_col: str) -> Column:
    return F.struct(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"))


def _with_lowest_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the ``lowest`` parent of the given endpoint, or the endpoint itself if it has no parent.

    Uses an aggregate and a join instead of a window so Spark can split a high-degree node's edges.
    """
    min_parents = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return edges.join(min_parents, endpoint_col, "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_lowest_parent(edges, "parent").select(
        "node", F.col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked = F.inline(
        F.array(_edge_struct("node", "lowest"), _edge_struct("parent", "lowest"))
    )
    return (
        _with_lowest_parent(edges, "node")
        .select(relinked)
        .filter("node != parent")
        .distinct()
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    ``links`` must have two columns of the same orderable type. The number of iterations is
    logarithmic in component size, and each iteration ends with a reliable checkpoint.
    """
    node_cols = links.columns
    edges = links.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges = materialize(edges.filter("node != parent").distinct())
    while not _is_all_stars(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "root")
