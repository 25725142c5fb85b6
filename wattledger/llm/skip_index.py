"""Exact Jaccard similarity join of two bounded collections of sets, using set-relation skipping.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017). Tokens are
integers sorted in the same global order in every set, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import Ragged, find_sorted, concat_ranges, run_offsets

_TOKENS_PER_PRODUCT = 2048


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach ``percent`` similarity."""
    return -(-percent * (size + other_size) // (100 + percent))


@dataclass(frozen=True)
class Sets:
    """Sorted ``tokens`` and full ``sizes`` of sets. Tokens unique to one set may be omitted."""

    tokens: Ragged
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> "Sets":
        return type(self)(self.tokens.take(rows), self.sizes[rows])

    def prefixes(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix-filter token, its set's row, and the length of the suffix it starts."""
        rows = self.tokens.rows()
        suffix_lengths = self.tokens.offsets[rows + 1] - np.arange(len(rows))
        in_prefix = 100 * suffix_lengths >= percent * self.sizes[rows]
        return self.tokens.values[in_prefix], rows[in_prefix], suffix_lengths[in_prefix]


class SkipIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    Once a posting's position is too late in its set to reach the required overlap, the same holds
    for the rest of the block, so a probe skips it.
    """

    def __init__(self, sets: Sets, percent: int):
        tokens, rows, suffix_lengths = sets.prefixes(percent)
        sizes = sets.sizes[rows]
        order = np.lexsort((-suffix_lengths, sizes, tokens))
        blocks = Ragged(order, run_offsets(tokens[order], sizes[order]))
        self._percent = percent
        self._rows = rows[order]
        self._block_and_position = blocks.rows() << 32 | (sizes - suffix_lengths)[order]
        self._starts = blocks.offsets[:-1]
        self._tokens, self._sizes = (
            tokens[order[self._starts]],
            sizes[order[self._starts]],
        )

    def candidates(self, probes: Sets) -> np.ndarray:
        """Return the rows of the indexed sets that may match any of the probe sets."""
        tokens, _, suffix_lengths = probes.prefixes(self._percent)
        tokens, token_idx = np.unique(tokens, return_inverse=True)
        max_suffix_lengths = np.zeros(len(tokens), np.int64)
        np.maximum.at(max_suffix_lengths, token_idx, suffix_lengths)

        first_block = np.searchsorted(self._tokens, tokens, "left")
        block_counts = np.searchsorted(self._tokens, tokens, "right") - first_block
        blocks = concat_ranges(first_block, block_counts)
        min_overlap = min_required_overlap(
            probes.sizes.min(), self._sizes[blocks], self._percent
        )
        can_match = min_overlap <= np.minimum(
            np.repeat(max_suffix_lengths, block_counts), self._sizes[blocks]
        )
        blocks, max_position = (
            blocks[can_match],
            (self._sizes[blocks] - min_overlap)[can_match],
        )
        ends = np.searchsorted(
            self._block_and_position, blocks << 32 | max_position, "right"
        )
        return np.unique(
            self._rows[concat_ranges(self._starts[blocks], ends - self._starts[blocks])]
        )


def _leader_overlaps(leader: np.ndarray, sets: Sets) -> np.ndarray:
    return sets.tokens.sums(find_sorted(leader, sets.tokens.values)[1])


def _leader_differences(
    leader: np.ndarray, sets: Sets
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each set's overlap with the leader, and the symmetric differences as rows and tokens."""
    rows = sets.tokens.rows()
    positions, in_leader = find_sorted(leader, sets.tokens.values)
    is_missing = np.ones((len(sets.sizes), len(leader)), bool)
    is_missing[rows[in_leader], positions[in_leader]] = False
    missing_rows, missing_positions = np.nonzero(is_missing)
    diff_tokens = np.concatenate(
        [leader[missing_positions], sets.tokens.values[~in_leader]]
    )
    return (
        sets.tokens.sums(in_leader),
        np.concatenate([missing_rows, rows[~in_leader]]),
        diff_tokens,
    )


def _build_incidence_matrix(
    n_rows: int, rows: np.ndarray, tokens: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    positions, found = find_sorted(columns, tokens)
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[rows[found], positions[found]] = 1
    return matrix


def _derived_overlaps(
    leader: np.ndarray, members: Sets, candidates: Sets
) -> np.ndarray:
    """Compute all member-candidate overlaps incrementally from the leader's candidate overlaps.

    Subtract the leader tokens missing from the member, then add one for each token where the member
    and candidate differ from the leader in the same way. Tokens common to all three are not
    compared again.
    """
    member_overlaps, *member_diffs = _leader_differences(leader, members)
    candidate_overlaps, *candidate_diffs = _leader_differences(leader, candidates)
    overlaps = candidate_overlaps[None, :] - (len(leader) - member_overlaps)[:, None]
    common_diffs = np.intersect1d(member_diffs[1], candidate_diffs[1])
    for start in range(0, len(common_diffs), _TOKENS_PER_PRODUCT):
        columns = common_diffs[start : start + _TOKENS_PER_PRODUCT]
        incidence = _build_incidence_matrix(
            len(member_overlaps), *member_diffs, columns
        )
        overlaps += (
            incidence
            @ _build_incidence_matrix(
                len(candidate_overlaps), *candidate_diffs, columns
            ).T
        ).astype(np.int64)
    return overlaps


def _group_similar_sets(sets: Sets, index: SkipIndex) -> Iterator[np.ndarray]:
    """Greedily cluster all sets. Each group is a leader followed by sets at least 50% similar."""
    unassigned = np.ones(len(sets.sizes), bool)
    while unassigned.any():
        group = np.flatnonzero(unassigned)[:1]
        unassigned[group] = False
        if unassigned.any():
            candidates = index.candidates(sets.take(group))
            candidates = candidates[unassigned[candidates]]
            overlaps = _leader_overlaps(sets.tokens[group[0]], sets.take(candidates))
            is_similar = overlaps >= min_required_overlap(
                sets.sizes[group], sets.sizes[candidates], 50
            )
            group = np.concatenate([group, candidates[is_similar]])
            unassigned[group] = False
        yield group


def link_matrix(left: Sets, right: Sets, percent: int) -> np.ndarray:
    """Return a boolean matrix of left-right pairs with Jaccard similarity of at least ``percent``."""
    index = SkipIndex(right, percent)
    matches = np.zeros((len(left.sizes), len(right.sizes)), bool)
    for group in _group_similar_sets(
        left, index if left is right else SkipIndex(left, percent)
    ):
        members = left.take(group)
        candidates = index.candidates(members)
        if len(candidates):
            overlaps = _derived_overlaps(
                members.tokens[0], members, right.take(candidates)
            )
            min_overlap = min_required_overlap(
                members.sizes[:, None], right.sizes[candidates], percent
            )
            matches[np.ix_(group, candidates)] = overlaps >= min_overlap
    return matches


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
