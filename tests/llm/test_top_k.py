"""Tests that compare exact top-k search with a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import run_sql, sample_folder
from tests.support import assert_same_table, rows
from wattledger.llm.inputs import read_table
from wattledger.llm.max_score import PostingLists
from wattledger.llm.queries import nearest_embeddings
from wattledger.llm.queries_sql import NEAREST_EMBEDDINGS
from wattledger.llm.top_k import top_k_search


def create_vectors_df(spark, entries, element_type=pa.int64()):
    ids, embeddings = zip(*entries) if entries else ((), ())
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(embeddings, pa.list_(element_type))],
        ["a", "b"],
    )
    return (
        spark.createDataFrame(table)
        .toDF("vec_id", "embedding")
        .withColumn("score", F.lit("x"))
    )


def brute_force(queries, candidates, k, scale=1):
    def score(left, right) -> int:
        return sum(
            math.floor(scale * a) * math.floor(scale * b) for a, b in zip(left, right)
        )

    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-score(query, vector), i) for i, vector in candidates if i != query_id
        )
        neighbors += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    "span, density", [(3, 1.0), (100, 1.0), (100, 0.2), (2**28, 1.0)]
)
def test_pruning_keeps_exactly_the_scores_at_or_above_threshold(span, density):
    rng = np.random.default_rng(span)
    vectors = rng.integers(-span, span, (340, 20)) * (rng.random((340, 20)) < density)
    scores = vectors[:40] @ vectors[40:].T
    thresholds = np.sort(scores)[np.arange(40), rng.integers(0, 300, 40)]
    vectors = vectors.astype(object if span > 1000 else float)
    query, candidate, score, _ = PostingLists(vectors[40:]).search(
        vectors[:40], thresholds
    )
    assert list(zip(query, candidate)) == list(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )
    assert (score == scores[query, candidate]).all()


def test_pruning_skips_most_postings_and_queries_with_unreachable_thresholds():
    rng = np.random.default_rng(4)
    rarity = np.arange(1, 201)
    vectors = (
        (rng.random((2050, 200)) < 1 / rarity)
        * rng.integers(1, 4, (2050, 200))
        * rarity
    )
    queries = vectors[:50].astype(float)
    postings = PostingLists(vectors[50:].astype(float))
    total_postings = int(((vectors[:50] > 0) @ (vectors[50:] > 0).sum(axis=0)).sum())
    fifth_best = np.sort(vectors[:50] @ vectors[50:].T)[:, -5]
    assert postings.search(queries, fifth_best).products < total_postings / 10
    assert postings.search(queries, np.full(50, 10**9)).products == 0


def test_sharded_search_matches_brute_force_ranking(spark):
    rng = np.random.default_rng(6)
    valid = [
        (i, [1, 1, 0] if i % 3 else rng.integers(-3, 4, 6).tolist()) for i in range(600)
    ]
    valid += [
        (700, []),
        (701, [-9] * 500),
        (7, [2, 2]),
        (702, [3, 3, 3]),
        (702, [3, 3, 3]),
    ]
    valid += [(703, [2**31, -(2**31)])]
    invalid = [(None, [9, 9]), (800, None), (801, [9, None])]
    queries = [*valid[:600:25], *valid[600:602]]
    queries_df = create_vectors_df(spark, [*queries, queries[0], *invalid])
    result_df = top_k_search(
        queries_df, create_vectors_df(spark, valid + invalid), 4, shard_components=200
    )
    assert rows(result_df) == brute_force(queries, valid, 4)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [-5])])
    empty_df = create_vectors_df(spark, [])
    assert rows(top_k_search(vectors_df, vectors_df)) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert (
        rows(top_k_search(vectors_df, empty_df))
        == rows(top_k_search(empty_df, vectors_df))
        == []
    )


def test_includes_finite_vectors_of_any_magnitude(spark):
    finite = [
        (0, [1, 0]),
        (1, [7e6, 0]),
        (2, [0.5, -0.001]),
        (3, [1e7, 0]),
        (50, [0, 7e6]),
    ]
    finite += [(4, [0.25, 0.25, 1e300]), (5, [-1e30, -1e30])]
    invalid = [
        (6, [9, math.nan]),
        (7, [math.inf]),
        (8, [9, -math.inf]),
        (100, [None, 9]),
    ]
    vectors_df = create_vectors_df(spark, finite + invalid, pa.float64())
    result_df = top_k_search(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, scale=256
    )
    assert rows(result_df) == brute_force([finite[0], finite[4]], finite, 5, 256)
    with pytest.raises(Exception, match="does not fit"):
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 6).collect()


def test_dense_vectors_need_fewer_products_than_brute_force(spark):
    vectors_df = read_table(spark, sample_folder("sf0.1"), "embeddings")
    products = spark.sparkContext.accumulator(0)
    result_df = top_k_search(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, scale=256, products=products
    )
    brute_force_products = (
        len(rows(result_df))
        // 5
        * vectors_df.selectExpr("sum(size(embedding))").first()[0]
    )
    assert 0 < products.value < 0.7 * brute_force_products


def test_sample_matches_reference_sql(spark):
    folder = sample_folder("sf0.1")
    expected = run_sql(folder, NEAREST_EMBEDDINGS)
    assert_same_table(nearest_embeddings(spark, folder).toArrow(), expected)
