"""Audit document filter overlap: each filter's removals in every order, and its Shapley value.

The corpus is scanned once and aggregated to a count per combination of failed filters. All other
metrics are derived from these counts on the edges of :mod:`wattledger.llm.order_lattice`.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.order_lattice import OrderLattice

MAX_LISTED_ORDERS = 50_000

_EDGE_SCHEMA = (
    "part string, edge bigint, state bigint, filter string, orders bigint, kept bigint, "
    "removed bigint, redundant bigint, unique_fails bigint"
)


def _weight_by_orders(count_col: str) -> Column:
    """Weight an edge's count by its number of orders, as a decimal to avoid overflowing a long."""
    return F.col("orders").cast("decimal(18, 0)") * F.col(count_col).cast(
        "decimal(19, 0)"
    )


@dataclass(frozen=True)
class FilterAudit:
    """The result of :func:`audit_filters`.

    Attributes:
        lattice: The allowed filter orders.
        edges: One row per ``part`` and ``edge``, with its ``state``, its ``filter`` and the number
            of ``orders`` that traverse it. Documents count as ``kept`` if they remain after the
            edge, ``removed`` if it drops them, ``redundant`` if they fail its filter but were
            already dropped, and ``unique_fails`` if they fail only that filter. The ``losses``
            columns count removed documents by kind.
        losses: The names of the per-kind loss columns.
    """

    lattice: OrderLattice
    edges: DataFrame
    losses: list[str]

    def shapley_values(self) -> DataFrame:
        """Return total ``fails``, ``unique_fails`` and mean removals per part and filter.

        ``mean_removed`` is the Shapley value. Summed over a part's filters, it equals the total
        number of documents removed from that part. The same holds for the mean of each loss column.
        """
        means = (
            (
                F.sum(_weight_by_orders(name)).cast("double") / self.lattice.n_orders
            ).alias(f"mean_{name}")
            for name in ("removed", *self.losses)
        )
        return self.edges.groupBy("part", "filter").agg(
            F.max(F.col("removed") + F.col("redundant")).alias("fails"),
            F.max("unique_fails").alias("unique_fails"),
            *means,
        )

    def steps(self, separator: str = " > ") -> DataFrame:
        """Return one row per part, ``filter_order`` and 1-based ``step``, with its edge's counts.

        ``shapley`` is the number of documents the step's filter removes, summed over all orders.
        Raises ``ValueError`` if there are more than ``MAX_LISTED_ORDERS`` orders;
        :meth:`shapley_values` has no such limit.
        """
        if self.lattice.n_orders > MAX_LISTED_ORDERS:
            raise ValueError(f"{self.lattice.n_orders} orders are too many to list")
        paths = self.lattice.orders()
        names = np.array(self.lattice.names)[self.lattice.filters[paths]]
        orders = pa.table(
            {"filter_order": list(map(separator.join, names)), "path": list(paths)}
        )
        order_edges = self.edges.sparkSession.createDataFrame(orders).select(
            "filter_order", F.posexplode("path").alias("before", "edge")
        )
        shapley = F.sum(_weight_by_orders("removed")).over(
            Window.partitionBy("part", "filter")
        )
        count_cols = (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.losses,
            "shapley",
        )
        return (
            self.edges.withColumn("shapley", shapley.cast("long"))
            .join(F.broadcast(order_edges), "edge")
            .select(
                "part",
                "filter_order",
                (F.col("before") + 1).alias("step"),
                *count_cols,
                "filter",
            )
        )


def _count_edges(
    lattice: OrderLattice, loss_cols: list[str], pattern_counts: pa.Table
) -> pa.Table:
    """Compute one part's edge counts from its counts per combination of failed filters."""
    counts = np.column_stack(
        [pattern_counts[name] for name in ("documents", *loss_cols)]
    )
    retained = lattice.survivors(pattern_counts["failed"].to_numpy(), counts)
    removed = retained[lattice.states] - retained[lattice.targets]
    doc_counts = retained[:, 0]
    filter_masks = 1 << lattice.filters
    full_mask = len(retained) - 1
    return pa.table(
        {
            "part": pa.repeat(pattern_counts["part"][0], len(filter_masks)),
            "edge": np.arange(len(filter_masks)),
            "state": lattice.states,
            "filter": pa.array(lattice.names).take(lattice.filters),
            "orders": lattice.weights,
            "kept": doc_counts[lattice.targets],
            "removed": removed[:, 0],
            "redundant": doc_counts[0] - doc_counts[filter_masks] - removed[:, 0],
            "unique_fails": doc_counts[full_mask ^ filter_masks]
            - doc_counts[full_mask],
            **dict(zip(loss_cols, removed.T[1:])),
        }
    )


def audit_filters(
    docs: DataFrame,
    failure_conditions: Mapping[str, Column],
    *,
    part: Column | str | None = None,
    kinds: Mapping[str, Column] | None = None,
    precedes: Iterable[tuple[str, str]] = (),
) -> FilterAudit:
    """Audit named filters, each defined by the condition under which a document fails it.

    Each value of ``part`` is audited separately. Each condition in ``kinds`` selects documents
    whose removals are also counted in a ``<kind>_lost`` column. ``precedes`` constrains the filter
    order; see :class:`OrderLattice`. Regardless of its size, each part is aggregated to at most one
    row per set of failed filters before the shuffle.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    all counted. Empty input yields no rows. Other columns are ignored.
    """
    lattice = OrderLattice(list(failure_conditions), precedes)
    loss_conditions = {
        f"{kind}_lost": is_kind for kind, is_kind in (kinds or {}).items()
    }
    loss_cols = list(loss_conditions)
    bits = (
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failure_conditions.values())
    )
    part_key = F.lit("") if part is None else F.concat_ws("", part)
    pattern_counts = docs.groupBy(
        part_key.alias("part"), sum(bits).alias("failed")
    ).agg(
        F.count("*").alias("documents"),
        *(F.count_if(is_kind).alias(name) for name, is_kind in loss_conditions.items()),
    )

    def count_edges(part_counts: pa.Table) -> pa.Table:
        return _count_edges(lattice, loss_cols, part_counts)

    schema = ", ".join([_EDGE_SCHEMA, *(f"`{name}` bigint" for name in loss_cols)])
    return FilterAudit(
        lattice,
        pattern_counts.groupBy("part").applyInArrow(count_edges, schema),
        loss_cols,
    )
