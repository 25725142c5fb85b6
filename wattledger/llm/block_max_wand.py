"""Block-max WAND (Ding and Suel, 2011), vectorized across queries, with a fixed threshold."""

import numpy as np

from wattledger.llm.arrays import Ragged, find_sorted, run_offsets

_NO_ITEM = (1 << 31) - 1
_SLOTS_PER_TERM = 16


class BlockMaxIndex:
    """Posting lists sorted by item, with the maximum integer impact of each list and block."""

    def __init__(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block: int = 32,
    ):
        order = np.lexsort((items, hashes))
        hashes = hashes[order]
        items = items[order]
        self._impacts = impacts[order]
        posting_lists = Ragged(items, run_offsets(hashes))
        terms = posting_lists.rows()
        block_offsets = run_offsets(
            terms, (np.arange(len(items)) - posting_lists.offsets[terms]) // block
        )
        self._hashes = hashes[posting_lists.offsets[:-1]]
        self._first_item = items[posting_lists.offsets[:-1]]
        self._list_max = np.maximum.reduceat(self._impacts, posting_lists.offsets[:-1])
        self._block_max = np.maximum.reduceat(self._impacts, block_offsets[:-1])
        self._postings = terms << 32 | items
        self._block_ends = self._postings[block_offsets[1:] - 1]

        self._slot_mask = (1 << (_SLOTS_PER_TERM * len(self._hashes)).bit_length()) - 1
        self._slot_is_used = np.zeros(self._slot_mask + 1, bool)
        self._slot_is_used[self._hashes & self._slot_mask] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their term ids."""
        candidates = np.flatnonzero(self._slot_is_used[hashes & self._slot_mask])
        terms, found = find_sorted(self._hashes, hashes[candidates])
        return candidates[found], terms[found]

    @staticmethod
    def _seek(keys: np.ndarray, terms: np.ndarray, items: np.ndarray):
        """Return the index and item of each term's first key at or after the given item.

        The returned item is ``_NO_ITEM`` if the posting list is exhausted.
        """
        indices = np.minimum(np.searchsorted(keys, terms << 32 | items), len(keys) - 1)
        next_items = keys[indices] - (terms << 32)
        in_list = (items <= next_items) & (next_items < _NO_ITEM)
        return indices, np.where(in_list, next_items, _NO_ITEM)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return query, item and score rows for all scores at or above a positive ``threshold``.

        ``queries`` and ``terms`` define one cursor per distinct term of each query. Each iteration
        finds every query's pivot: the first item whose upper bound, from the list maxima, reaches
        the threshold. The pivot is scored only if its block-max upper bound also reaches the
        threshold. Otherwise the cursors skip past the block that ends first.
        """
        results = [np.empty((3, 0), np.int64)]
        items = self._first_item[terms]
        while len(queries):
            order = np.argsort(queries << 32 | items)
            queries = queries[order]
            terms = terms[order]
            items = items[order]
            cursors = Ragged(items, run_offsets(queries))
            starts = cursors.offsets[:-1]
            query_idx = cursors.rows()

            list_max = self._list_max[terms]
            upper_bounds = np.cumsum(list_max)
            upper_bounds -= (upper_bounds - list_max)[starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, items, _NO_ITEM), starts
            )
            cursor_pivots = pivots[query_idx]
            to_advance = np.flatnonzero(
                (items <= cursor_pivots) & (cursor_pivots < _NO_ITEM)
            )

            block_idx, block_ends = self._seek(
                self._block_ends, terms[to_advance], cursor_pivots[to_advance]
            )
            block_max = np.zeros_like(list_max)
            block_max[to_advance] = self._block_max[block_idx] * (block_ends < _NO_ITEM)
            is_candidate = cursors.sums(block_max) >= threshold

            to_score = to_advance[is_candidate[query_idx[to_advance]]]
            impacts = np.zeros_like(list_max)
            posting_idx, next_items = self._seek(
                self._postings, terms[to_score], cursor_pivots[to_score]
            )
            impacts[to_score] = self._impacts[posting_idx] * (
                next_items == cursor_pivots[to_score]
            )
            scores = cursors.sums(impacts)
            results.append(
                np.stack([queries[starts], pivots, scores])[:, scores >= threshold]
            )

            next_boundaries = items.copy()
            next_boundaries[to_advance] = block_ends + 1
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(next_boundaries, starts)
            )
            _, items[to_advance] = self._seek(
                self._postings, terms[to_advance], targets[query_idx[to_advance]]
            )
            is_active = np.maximum(items, cursor_pivots) < _NO_ITEM
            queries = queries[is_active]
            terms = terms[is_active]
            items = items[is_active]
        return np.hstack(results)
