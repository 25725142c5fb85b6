"""Hard negative mining for contrastive training, using slot-decomposed top-k selection.

Each positive of an anchor defines a score window just below its own score, and these windows
overlap. Their upper limits partition the score range into disjoint slots, so each candidate is
ranked in only one slot, no matter how many windows contain it. A window's top-k rows then come from
its own slot and all lower slots. A single pass from the lowest slot upwards computes them for all
windows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.arrays import Ragged
from wattledger.llm.vector_scan import (
    HIGHEST,
    LOWEST,
    SHARD_COMPONENTS,
    QuerySet,
    Vectors,
    top_k_per_group,
    check_score_overflow,
    inner_products,
    quantize,
    select_valid_vectors,
)

# Takes anchors, candidates, and the score threshold for each slot of each anchor. Returns an array
# with four rows: anchor index, candidate index, slot and score.
SlotAssigner = Callable[[Vectors, Vectors, np.ndarray], np.ndarray]

_SLOTTED_SCHEMA = "key bigint, slot bigint, id bigint, score bigint"
_ANCHOR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 4096


def _same_label_mask(anchors: Vectors, candidates: Vectors) -> np.ndarray:
    return anchors.column("label")[:, None] == candidates.column("label")


def _assign_positive_slot(
    anchors: Vectors, candidates: Vectors, to_reach: np.ndarray
) -> np.ndarray:
    """Assign same-label candidates that meet the score threshold to slot 0.

    Both inputs are sorted by label, so most chunk pairs have no label in common and skip scoring.
    """
    same_label = _same_label_mask(anchors, candidates)
    if not same_label.any():
        return np.empty((4, 0), np.int64)
    scores = inner_products(anchors, candidates)
    anchor_idx, cand_idx = np.nonzero(same_label & (scores >= to_reach))
    return np.stack(
        [anchor_idx, cand_idx, np.zeros_like(anchor_idx), scores[anchor_idx, cand_idx]]
    )


def _assign_negative_slots(
    anchors: Vectors, candidates: Vectors, to_reach: np.ndarray
) -> np.ndarray:
    """Assign candidates with a different label to slots by score.

    Upper limits are non-increasing. Slot ``s`` covers the scores in ``(limit[s + 1], limit[s]]``.
    """
    limits = Ragged.of_lists(anchors.rows["upper_limits"])
    upper_limits = np.full((len(limits), limits.lengths.max()), LOWEST - 1)
    upper_limits[np.arange(upper_limits.shape[1]) < limits.lengths[:, None]] = (
        limits.values
    )
    last_slot_thresholds = to_reach[np.arange(len(limits)), limits.lengths - 1]
    min_scores = np.maximum(anchors.column("lowest_limit"), last_slot_thresholds)
    scores = inner_products(anchors, candidates)
    in_range = (scores >= min_scores[:, None]) & (scores <= upper_limits[:, :1])
    anchor_idx, cand_idx = np.nonzero(in_range & ~_same_label_mask(anchors, candidates))
    scores = scores[anchor_idx, cand_idx]
    slots = (upper_limits[anchor_idx] >= scores[:, None]).sum(axis=1) - 1
    return np.stack([anchor_idx, cand_idx, slots, scores])


def _top_k_per_slot(
    anchors: Vectors,
    segments: list[Vectors],
    slotting: SlotAssigner,
    n_slots: int,
    k: int,
) -> pa.Table:
    """Return a shard's top ``k`` candidates for each anchor and slot.

    Once a slot is full, only rows that outrank its k-th entry are considered. The comparison uses
    both score and id, so duplicates of a vector are not sorted repeatedly.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(anchors) * n_slots, LOWEST)
    cutoff_ids = np.full_like(thresholds, HIGHEST)
    for segment in segments:
        anchor_idx, cand_idx, slot, score = slotting(
            anchors, segment, thresholds.reshape(-1, n_slots)
        )
        group = anchor_idx * n_slots + slot
        ids = segment.column("id")[cand_idx]
        meets_cutoff = score - (ids > cutoff_ids[group]) >= thresholds[group]
        eligible_idx = np.flatnonzero(
            meets_cutoff & (ids != anchors.column("id")[anchor_idx])
        )
        matches = np.stack(
            [group[eligible_idx], ids[eligible_idx], score[eligible_idx]]
        )
        top_k, ranks = top_k_per_group(np.hstack([top_k, matches]), k)
        full_groups, kth_ids, kth_scores = top_k[:, ranks == k - 1]
        cutoff_ids[full_groups], thresholds[full_groups] = kth_ids, kth_scores
    anchor_idx, slot = np.divmod(top_k[0], n_slots)
    keys = anchors.column("key")[anchor_idx]
    return pa.table({"key": keys, "slot": slot, "id": top_k[1], "score": top_k[2]})


def _search_shard(
    combine: Callable[[Vectors, list[Vectors]], pa.Table],
    scale: int,
    shard: pa.Table,
    blocks: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    labels = shard["label"].unique()

    def to_chunks(table: pa.Table, size: int) -> list[Vectors]:
        label_codes = pc.index_in(table["label"], labels).fill_null(-1)
        encoded = (
            table.drop_columns("label")
            .append_column("label", label_codes)
            .sort_by("label")
        )
        return [
            chunk for group in quantize(encoded, scale) for chunk in group.chunks(size)
        ]

    segments = to_chunks(shard, _CANDIDATE_BATCH_SIZE)
    for block in blocks:
        yield from (
            combine(anchors, segments)
            for anchors in to_chunks(block, _ANCHOR_BATCH_SIZE)
        )


def _merge_shards(df: DataFrame, k: int, output_col: str) -> DataFrame:
    """Merge shard results into a sorted array per anchor ``key``, with the top ``k`` per slot."""
    rank = F.row_number().over(
        Window.partitionBy("key", "slot").orderBy(F.desc("score"), "id")
    )
    matches = F.sort_array(
        F.collect_list(F.struct("slot", "rank", "id", "score"))
    ).alias(output_col)
    return (
        df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("key")
        .agg(matches)
    )


def _score_limits(percent: int, round_fn: Callable[[Column], Column]) -> Column:
    """Return ``percent`` of each positive's score, computed exactly and rounded to an integer."""

    def compute_limit(score: Column) -> Column:
        rounded = round_fn(score.cast("decimal(19, 0)") * percent / 100)
        return F.greatest(F.least(rounded, F.lit(HIGHEST)), F.lit(LOWEST)).cast("long")

    return F.transform("positives.score", compute_limit)


def _merge_suffix_top_k(k: int) -> Column:
    """For each slot, return the top ``k`` negatives across it and all lower-scoring slots."""

    def merge(acc: Column, slot: Column) -> Column:
        slot_negatives = F.filter("negatives", lambda negative: negative.slot == slot)
        return F.array_prepend(acc, F.slice(F.concat(slot_negatives, acc[0]), 1, k))

    reversed_slots = F.sequence(F.size("positives") - 1, F.lit(0), F.lit(-1))
    return F.aggregate(reversed_slots, F.array(F.slice("negatives", 1, 0)), merge)


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Mine training triplets: for each anchor and positive, the nearest rows with another label.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its exact inner
    product with the anchor. Rows are ranked by descending score, with ties broken by ascending id.
    The positives are the top ``positives`` rows with the anchor's label. Each is paired with the
    top ``negatives`` rows with a different label whose score is within ``window``, given as
    inclusive percentages of the positive's score. With the default window, a positive that scores
    below 0 therefore has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. The job fails if either score overflows a long. Candidates are scanned
    twice and never shuffled, and each shard emits a bounded number of rows per anchor, no matter
    how many rows share a label or a vector.

    Rows are dropped if their id, label or vector is null, or any component is null or non-finite.
    Shorter vectors are zero-padded. Candidates with the anchor's id are skipped. Duplicate anchors
    are mined once, anchors that share only an id are mined separately, and candidates are not
    deduplicated. The result is empty if either input is empty. Other columns are ignored.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] <= window[1]:
        raise ValueError(
            "Ask for a positive and a negative at least, in a window from low to high"
        )
    label = F.col(label_col).cast("string").alias("label")
    anchors, candidates = (
        select_valid_vectors(df, id_col, vector_col, label).filter(
            F.col("label").isNotNull()
        )
        for df in (anchors, candidates)
    )

    def join_top_k(
        queries: QuerySet, slotting: SlotAssigner, n_slots: int, k: int, output_col: str
    ) -> DataFrame:
        combine = partial(_top_k_per_slot, slotting=slotting, n_slots=n_slots, k=k)
        search = partial(_search_shard, combine, scale)
        slotted_df = queries.scan(candidates, search, _SLOTTED_SCHEMA, shard_components)
        return queries.rows.join(_merge_shards(slotted_df, k, output_col), "key")

    positives_df = join_top_k(
        QuerySet.keyed(anchors), _assign_positive_slot, 1, positives, "positives"
    )
    windows_df = positives_df.select(
        "*",
        _score_limits(window[0], F.ceil).alias("lower_limits"),
        _score_limits(window[1], F.floor).alias("upper_limits"),
    ).withColumn("lowest_limit", F.array_min("lower_limits"))
    mined_df = join_top_k(
        QuerySet(windows_df), _assign_negative_slots, positives, negatives, "negatives"
    )

    per_positive = F.arrays_zip(
        F.col("positives").alias("positive"),
        F.col("lower_limits").alias("lower_limit"),
        _merge_suffix_top_k(negatives).alias("best"),
    )
    in_window = F.filter(
        "best", lambda negative: negative.score >= F.col("lower_limit")
    )
    return (
        mined_df.select("id", F.inline(per_positive))
        .select("id", "positive", F.posexplode(in_window).alias("place", "negative"))
        .select(
            F.col("id").alias("anchor_id"),
            F.col("positive.id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"),
            check_score_overflow(F.col("positive.score")).alias("positive_score"),
            check_score_overflow(F.col("negative.score")).alias("negative_score"),
        )
    )
