"""Filter execution orders, represented as paths through the subset lattice of the filters.

A state is a bitmask of the filters already applied, and an edge applies one more filter. The rows
an edge removes depend only on its state and its filter, not on the path to that state. So ``n``
filters need only ``n * 2**(n - 1)`` counts to cover all ``n!`` orders.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from wattledger.llm.arrays import concat_ranges

MAX_FILTERS = 16


class OrderLattice:
    """The lattice edges used by at least one valid filter order, sorted by source state.

    ``precedes`` lists precedence constraints: pairs of names where the first must run before the
    second.

    Attributes:
        names: Filter names. Filter ``f`` corresponds to bit ``f`` of a state.
        states: Source state of each edge, i.e. the filters applied before it.
        filters: Index of the filter that each edge applies.
        weights: Number of valid orders that use each edge.
        n_orders: Total number of valid orders.
    """

    def __init__(self, names: Sequence[str], precedes: Iterable[tuple[str, str]] = ()):
        if not 1 <= len(names) <= MAX_FILTERS:
            raise ValueError(
                f"An audit takes 1 to {MAX_FILTERS} filters, not {len(names)}"
            )
        self.names = list(names)
        prereqs = np.zeros(len(names), np.int64)
        for earlier, later in precedes:
            prereqs[self.names.index(later)] |= 1 << self.names.index(earlier)

        all_states = np.arange(1 << len(names))[:, None]
        bits = 1 << np.arange(len(names))
        states, filters = np.nonzero(
            (all_states & bits == 0) & (all_states & prereqs == prereqs)
        )
        targets = states | bits[filters]
        depths = np.bitwise_count(states)
        levels = [np.flatnonzero(depths == depth) for depth in range(len(names))]
        paths_from_start = self._count_paths(0, states, targets, levels)
        paths_to_end = self._count_paths(-1, targets, states, levels[::-1])
        if not paths_to_end[0]:
            raise ValueError("No order keeps all of the precedences")

        weights = paths_from_start[states] * paths_to_end[targets]
        self.states = states[weights > 0]
        self.filters = filters[weights > 0]
        self.weights = weights[weights > 0]
        self.n_orders = int(paths_to_end[0])

    def _count_paths(
        self,
        origin: int,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: list[np.ndarray],
    ) -> np.ndarray:
        """Count the paths from ``origin`` to every state, propagating counts level by level."""
        path_counts = np.zeros(1 << len(self.names), np.int64)
        path_counts[origin] = 1
        for edges in levels:
            np.add.at(path_counts, targets[edges], path_counts[sources[edges]])
        return path_counts

    @property
    def targets(self) -> np.ndarray:
        """Target state of each edge, i.e. its source state plus its filter."""
        return self.states | 1 << self.filters

    def orders(self) -> np.ndarray:
        """Return one row of edge indices per valid order."""
        paths, frontier = np.empty((1, 0), np.int64), np.zeros(1, np.int64)
        for _ in self.names:
            start, end = (
                np.searchsorted(self.states, frontier, side)
                for side in ("left", "right")
            )
            next_edges = concat_ranges(start, end - start)
            paths = np.column_stack([np.repeat(paths, end - start, axis=0), next_edges])
            frontier = self.targets[next_edges]
        return paths

    def survivors(self, failure_masks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each state, sum the rows of ``counts`` whose failure mask has none of its filters."""
        n_states = 1 << len(self.names)
        sums = np.zeros((n_states, counts.shape[1]), np.int64)
        np.add.at(sums, failure_masks ^ (n_states - 1), counts)
        for bit in range(len(self.names)):
            halves = sums.reshape(-1, 2, 1 << bit, counts.shape[1])
            halves[:, 0] += halves[:, 1]
        return sums
