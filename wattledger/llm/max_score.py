"""Batched MaxScore (Turtle and Flood, 1995), treating each vector dimension as a term."""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wattledger.llm.vector_scan import LOWEST, clamp_to_int64, to_python_ints


class Matches(NamedTuple):
    """Query-candidate pairs that meet the query's threshold, and the number of products computed."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray
    products: int


def _sqrt_upper_bounds(squares: np.ndarray) -> np.ndarray:
    """Return an integer-valued upper bound on the square root of each element."""
    if squares.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squares) + 1
    return np.floor(np.sqrt(squares)) + 1


class PostingLists:
    """Inverted index from each dimension to the candidates that are non-zero in it and their values.

    A posting list that covers most candidates is stored densely, which avoids storing its indices.
    """

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._highest = matrix.max(axis=0, initial=0)
        self._lowest = matrix.min(axis=0, initial=0)
        self._norms = _sqrt_upper_bounds((matrix * matrix).sum(axis=1))
        self._lists = []
        for values in np.ascontiguousarray(matrix.T):
            nonzero_idx = np.flatnonzero(values)
            is_sparse = 2 * len(nonzero_idx) <= len(matrix)
            self._lists.append(
                (nonzero_idx, values[nonzero_idx]) if is_sparse else (None, values)
            )

    @cached_property
    def _unbounded(self) -> "PostingLists":
        return type(self)(to_python_ints(self._matrix))

    def _traverse(
        self, queries: np.ndarray, is_essential: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return each pair's score over its query's essential lists, and the product count."""
        scores = np.zeros((len(queries), len(self._matrix)), queries.dtype)
        n_products = 0
        for term in np.flatnonzero(is_essential.any(axis=0)):
            query_idx, (cand_idx, values) = (
                np.flatnonzero(is_essential[:, term]),
                self._lists[term],
            )
            term_scores = np.outer(queries[query_idx, term], values)
            scores[
                query_idx if cand_idx is None else np.ix_(query_idx, cand_idx)
            ] += term_scores
            n_products += term_scores.size
        return scores, n_products

    def search(self, queries: np.ndarray, thresholds: np.ndarray) -> Matches:
        """Return all pairs that score at least their query's threshold (``LOWEST`` disables it).

        Each query's terms are sorted by their maximum score contribution. The longest prefix that
        cannot reach the threshold on its own is non-essential, and only the posting lists of the
        remaining terms are traversed. Non-essential terms are then probed in descending order, and
        a candidate is pruned once it can no longer reach the threshold. The contribution of a set
        of terms is bounded both by the sum of their maxima and by the product of their norm and
        the candidate's norm.
        """
        if queries.dtype == object and self._matrix.dtype != object:
            return self._unbounded.search(queries, thresholds)
        queries = queries[:, : len(self._lists)]
        dtype = self._matrix.dtype
        queries = to_python_ints(queries) if dtype == object else queries
        min_scores = np.where(thresholds == LOWEST, -math.inf, thresholds.astype(dtype))

        n_dims = queries.shape[1]
        bounds = np.maximum(
            queries * self._highest[:n_dims], queries * self._lowest[:n_dims]
        )
        terms = np.argsort(bounds - (queries == 0), axis=1)
        weights = np.take_along_axis(queries, terms, axis=1)
        n_zeros = (queries == 0).sum(axis=1)
        prefix_bounds, prefix_squares = (
            np.cumulative_sum(addends, axis=1, include_initial=True)
            for addends in (
                np.take_along_axis(bounds, terms, axis=1),
                weights * weights,
            )
        )
        prefix_norms = _sqrt_upper_bounds(prefix_squares)
        norm_bounds = prefix_norms * self._norms.max()
        viable_idx = np.flatnonzero(
            np.minimum(prefix_bounds, norm_bounds)[:, -1] >= min_scores
        )
        # A probe costs as much as scanning several postings, so traverse borderline terms too.
        is_nonessential = (
            np.minimum(prefix_bounds, 3 * norm_bounds // 2)[:, 1:] < min_scores[:, None]
        )
        n_nonessential = np.maximum(is_nonessential.sum(axis=1), n_zeros)

        def is_competitive(query, candidate, score, n_unprobed) -> np.ndarray:
            norm_bound = prefix_norms[query, n_unprobed] * self._norms[candidate]
            return (
                score + np.minimum(prefix_bounds[query, n_unprobed], norm_bound)
                >= min_scores[query]
            )

        is_essential = (
            np.argsort(terms[viable_idx], axis=1) >= n_nonessential[viable_idx, None]
        )
        scores, n_products = self._traverse(queries[viable_idx], is_essential)
        is_unpruned = is_competitive(
            viable_idx[:, None], slice(None), scores, n_nonessential[viable_idx, None]
        )
        row, candidate = np.nonzero(is_unpruned)
        query = viable_idx[row]
        score = scores[is_unpruned]
        n_unprobed = n_nonessential[viable_idx[row]]

        pending = np.flatnonzero(n_unprobed > n_zeros[query])
        while len(pending):
            query_idx = query[pending]
            cand_idx = candidate[pending]
            term_pos = n_unprobed[pending] - 1
            values = self._matrix[cand_idx, terms[query_idx, term_pos]]
            partial_score = score[pending] + weights[query_idx, term_pos] * values
            score[pending], n_unprobed[pending], n_products = (
                partial_score,
                term_pos,
                n_products + len(pending),
            )
            has_terms_left = term_pos > n_zeros[query_idx]
            pending = pending[
                has_terms_left
                & is_competitive(query_idx, cand_idx, partial_score, term_pos)
            ]
        is_match = (n_unprobed == n_zeros[query]) & (score >= min_scores[query])
        return Matches(
            query[is_match],
            candidate[is_match],
            clamp_to_int64(score[is_match]),
            n_products,
        )
