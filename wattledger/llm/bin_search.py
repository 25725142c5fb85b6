"""Bin packing for a bounded pool of items: best-fit decreasing, then exchange-based local search.

Every exchange increases the sum of squared bin loads. Maximizing it concentrates the free space in
a few bins, which can empty them entirely. A bin is a list of item indices. Sets of sizes are stored
as integer bitsets, so a single shift finds the best fit across all bins.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bins = list[list[int]]

# (outgoing, incoming) item counts for each type of exchange. On a tie, the earlier type leaves the
# partner bin with smaller items, which are easier to place.
_EXCHANGES = ((2, 1), (1, 1), (0, 1), (1, 2))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the bin with the least free space that still fits it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fit_bitset := free_space_bitset >> size:
            free_space = size + (fit_bitset & -fit_bitset).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_bitset |= 1 << free_space - size
    return bins


def _bundles(
    items: list[int], sizes: Sequence[int]
) -> list[dict[int, tuple[int, ...]]]:
    """For subsets of zero, one and two of a bin's items, map each total size to one such subset."""
    items_by_size = defaultdict(list)
    for item in items:
        items_by_size[sizes[item]].append(item)
    candidates = [item for group in items_by_size.values() for item in group[:2]]
    pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(candidates, 2)}
    return [
        {0: ()},
        {size: (group[0],) for size, group in items_by_size.items()},
        pairs,
    ]


class _ExchangeSearch:
    """Local search state that indexes underfull bins by the sizes of their items and item pairs."""

    def __init__(self, bins: Bins, sizes: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self._sizes = sizes
        self._capacity = capacity
        self._rooms, self._bundles = {}, {}
        self._holders = {count: defaultdict(list) for count in (1, 2)}
        self._totals = dict.fromkeys(self._holders, 0)
        for bin_id in range(len(bins)):
            self._index(bin_id)

    def underfull(self) -> list[int]:
        """Return the ids of the bins that are neither full nor empty, fullest first."""
        return sorted(self._rooms, key=self._rooms.get)

    def _index(self, bin_id: int) -> None:
        """Index a bin's item subsets. Stale entries are removed lazily on lookup."""
        free_space = self._capacity - sum(
            self._sizes[item] for item in self.bins[bin_id]
        )
        if free_space in (0, self._capacity):
            self._rooms.pop(bin_id, None)
            return
        self._rooms[bin_id], self._bundles[bin_id] = free_space, _bundles(
            self.bins[bin_id], self._sizes
        )
        for count, heaps in self._holders.items():
            for total in self._bundles[bin_id][count]:
                heapq.heappush(heaps[total], (-free_space, bin_id))
                self._totals[count] |= 1 << total

    def _emptiest_holder(self, count: int, total: int, excluded_id: int) -> int | None:
        heap = self._holders[count][total]
        excluded_entry = None
        match_id = None
        while heap and match_id is None:
            neg_free_space, bin_id = heap[0]
            if (
                self._rooms.get(bin_id) != -neg_free_space
                or total not in self._bundles[bin_id][count]
            ):
                heapq.heappop(heap)
            elif bin_id == excluded_id:
                excluded_entry = heapq.heappop(heap)
            else:
                match_id = bin_id
        if excluded_entry:
            heapq.heappush(heap, excluded_entry)
        if not heap:
            self._totals[count] &= ~(1 << total)
        return match_id

    def _best_exchange(self, target_id: int) -> tuple[int, tuple, tuple] | None:
        """Return the ``(partner_id, outgoing, incoming)`` exchange that adds the most load to a bin.

        The sum of squared loads increases if and only if the target bin ends up fuller than its
        partner was, which is impossible if all of the target's items are swapped out.
        """
        best = None
        best_gain = 0
        free_space = self._rooms[target_id]
        for num_outgoing, num_incoming in _EXCHANGES:
            for total, outgoing in sorted(
                self._bundles[target_id][num_outgoing].items(), reverse=True
            ):
                if total + free_space == self._capacity:
                    continue
                gain_bitset = (
                    self._totals[num_incoming] >> total & (2 << free_space) - 1
                )
                while (gain := gain_bitset.bit_length() - 1) > best_gain:
                    partner_id = self._emptiest_holder(
                        num_incoming, total + gain, target_id
                    )
                    if (
                        partner_id is not None
                        and self._rooms[partner_id] > free_space - gain
                    ):
                        incoming = self._bundles[partner_id][num_incoming][total + gain]
                        best = (partner_id, outgoing, incoming)
                        best_gain = gain
                    gain_bitset ^= 1 << gain
        return best

    def fill(self, target_id: int) -> int:
        """Apply the best exchange for a bin until none remains, and return the number applied."""
        num_exchanges = 0
        while target_id in self._rooms and (exchange := self._best_exchange(target_id)):
            partner_id, outgoing, incoming = exchange
            for bin_id, removed, added in (
                (target_id, outgoing, incoming),
                (partner_id, incoming, outgoing),
            ):
                self.bins[bin_id] = [
                    item for item in self.bins[bin_id] if item not in removed
                ]
                self.bins[bin_id] += added
                self._index(bin_id)
            num_exchanges += 1
        return num_exchanges


def exchange_items(bins: Bins, sizes: Sequence[int], capacity: int) -> Bins:
    """Improve a packing until no exchange between underfull bins increases the sum of squared loads.

    An exchange is a single-item move or a 1-for-1 or 2-for-1 swap. Empty bins are dropped.
    """
    search = _ExchangeSearch(bins, sizes, capacity)
    num_exchanges = None
    while num_exchanges != 0:
        num_exchanges = sum(map(search.fill, search.underfull()))
    return [items for items in search.bins if items]
