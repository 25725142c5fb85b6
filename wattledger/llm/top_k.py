"""Exact top-k search by integer inner product, pruned by :mod:`wattledger.llm.max_score`.

Candidates are searched in waves of increasing size, each split into shards. After each wave, the
shard results are merged and each query's k-th score becomes its pruning threshold in all shards
of the next wave. A wave therefore emits only a few rows per query, regardless of its shard count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.max_score import PostingLists
from wattledger.llm.tasks import choose_partition_count
from wattledger.llm.vector_scan import (
    HIGHEST,
    LOWEST,
    SHARD_COMPONENTS,
    QuerySet,
    Vectors,
    top_k_per_group,
    check_score_overflow,
    quantize,
    select_valid_vectors,
)
from wattledger.sources.scratch import stage

Segment = tuple[np.ndarray, PostingLists]

_MATCH_SCHEMA = "key bigint, id bigint, score bigint"
_QUERY_BATCH_SIZE = 48
_MAX_SEGMENT_SIZE = 4096
_FIRST_WAVE_PER_RANK = 64
_WAVE_GROWTH = 16
_MIN_SHARD_SIZE = 256
_SAMPLING_BUCKETS = 1 << 60


def _segments(shard: pa.Table, k: int, scale: int) -> Iterator[Segment]:
    """Yield ids and posting lists in segments that double in size, so thresholds rise early."""
    for group in quantize(shard.sort_by("id"), scale):
        start = 0
        while start < len(group):
            segment = group[start : start + min(max(start, 8 * k), _MAX_SEGMENT_SIZE)]
            yield segment.column("id"), PostingLists(segment.matrix)
            start += len(segment)


def _top_k_in_shard(
    queries: Vectors, segments: list[Segment], k: int
) -> tuple[pa.Table, int]:
    """Return up to ``k`` matches that beat each query's threshold, and the multiplication count."""
    kth_id = queries.column("last_id").copy()
    kth_score = queries.column("last_score").copy()
    top_k, products = np.empty((3, 0), np.int64), 0
    for ids, postings in segments:
        loses_ties = (ids[0] >= kth_id) & (np.abs(kth_score) < HIGHEST)
        query_idx, candidate_idx, scores, n_products = postings.search(
            queries.matrix, kth_score + loses_ties
        )
        matches = np.stack([query_idx, ids[candidate_idx], scores])
        products = products + n_products
        beats_threshold = (scores > kth_score[query_idx]) | (
            matches[1] <= kth_id[query_idx]
        )
        is_eligible = beats_threshold & (matches[1] != queries.column("id")[query_idx])
        top_k, ranks = top_k_per_group(np.hstack([top_k, matches[:, is_eligible]]), k)
        filled_idx, kth_id[filled_idx], kth_score[filled_idx] = top_k[:, ranks == k - 1]
    keys = queries.column("key")[top_k[0]]
    return pa.table({"key": keys, "id": top_k[1], "score": top_k[2]}), products


def _search_shard(
    k: int,
    scale: int,
    products: Accumulator | None,
    shard: pa.Table,
    blocks: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    segments = list(_segments(shard, k, scale))
    for group in (group for block in blocks for group in quantize(block, scale)):
        for queries in group.chunks(_QUERY_BATCH_SIZE):
            matches, n_products = _top_k_in_shard(queries, segments, k)
            if products is not None:
                products.add(n_products)
            yield matches


def _split_into_waves(
    candidates: DataFrame, k: int, shard_components: int
) -> Iterator[DataFrame]:
    """Split the candidates into waves by id hash, repartitioning each according to its size."""
    count, components = candidates.agg(
        F.count("*"), F.sum(F.size("vector") + 1)
    ).first()
    upper_bounds = [_SAMPLING_BUCKETS]
    while count * upper_bounds[0] > _FIRST_WAVE_PER_RANK * k * _SAMPLING_BUCKETS:
        upper_bounds.insert(0, upper_bounds[0] // _WAVE_GROWTH)
    for start, end in pairwise([0, *upper_bounds]):
        n_rows, size = (
            total * (end - start) // _SAMPLING_BUCKETS
            for total in (count, components or 0)
        )
        n_shards = choose_partition_count(
            candidates.sparkSession, size, shard_components
        )
        wave = candidates.filter(
            F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_BUCKETS)).between(start, end - 1)
        )
        yield wave.repartition(min(n_shards, 1 + n_rows // _MIN_SHARD_SIZE))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    scale: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_components: int = SHARD_COMPONENTS,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``id_col`` and ``score``.

    Both inputs need an id and a vector column. Each component ``x`` is cast to double and quantized
    to ``floor(scale * x)``. The score is the exact inner product, however large the components are;
    the job fails only if a score in the result overflows a long. Ties go to the smaller id, and
    candidates with the query's own id are excluded. The ``products`` accumulator counts
    multiplications between query and candidate components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Identical queries are deduplicated, while queries that share only an id
    are ranked separately. Candidates are not deduplicated. The result is empty if either input is
    empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    no_threshold = {"last_id": F.lit(HIGHEST), "last_score": F.lit(LOWEST)}
    query_set = QuerySet.keyed(
        select_valid_vectors(queries, id_col, vector_col).withColumns(no_threshold)
    )
    queries = query_set.rows.drop(*no_threshold)
    top_k = None
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    search = partial(_search_shard, k, scale, products)
    for wave in _split_into_waves(
        select_valid_vectors(candidates, id_col, vector_col), k, shard_components
    ):
        if top_k is None:
            matches = query_set.scan(wave, search, _MATCH_SCHEMA, shard_components)
        else:
            top_k = stage(top_k)
            kth_matches = (
                top_k.filter(F.col("rank") == k).drop("rank").toDF("key", *no_threshold)
            )
            threshold_cols = {
                name: F.coalesce(name, default)
                for name, default in no_threshold.items()
            }
            query_set = QuerySet(
                queries.join(kth_matches, "key", "left").withColumns(threshold_cols)
            )
            matches = query_set.scan(
                wave, search, _MATCH_SCHEMA, shard_components
            ).union(top_k.drop("rank"))
        top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.join(
        queries.select("key", F.col("id").alias("query_id")), "key"
    ).select(
        "query_id",
        "rank",
        F.col("id").alias(id_col),
        check_score_overflow(F.col("score")).alias("score"),
    )
