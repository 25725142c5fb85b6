"""Tests for hard-negative mining, compared with a brute-force search of each score window."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sample_folder, read_sample_rows
from tests.support import rows
from wattledger.llm.hard_negatives import mine_hard_negatives
from wattledger.llm.inputs import read_table


def create_labelled_df(spark, records):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": "str"}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    conflicting_columns = dict.fromkeys(
        ["id", "key", "score", "slot", "vector"], F.lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def brute_force(
    anchors, candidates, positives=5, negatives=5, window=(80, 100), scale=256
):
    def quantize(records):
        return [
            (i, [math.floor(Fraction(x) * scale) for x in v], label)
            for i, v, label in records
        ]

    triplets, candidates = [], quantize(candidates)
    for anchor_id, anchor, anchor_label in quantize(anchors):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), i, label == anchor_label)
            for i, vector, label in candidates
            if i != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [row for row in scored if row[2]][
            :positives
        ]:
            low, high = window[0] * positive_score, window[1] * positive_score
            in_window = [
                row for row in scored if not row[2] and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, i, _) in enumerate(in_window[:negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, i, positive_score, negative_score)
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"positives": 9, "negatives": 2, "window": (50, 95)},
        {"positives": 60, "negatives": 7, "window": (100, 100), "scale": 1},
        {"positives": 1, "negatives": 40, "window": (0, 130), "scale": 1},
    ],
)
def test_matches_brute_force_across_blocks_and_shards(spark, options):
    rng = np.random.default_rng(12)
    # A third of the rows share one vector, and small components produce many more score ties.
    vectors = [
        [2, 1, 1] if i % 3 == 0 else rng.integers(-3, 4, 5).tolist() for i in range(300)
    ]
    valid = [(i, vector, "abc"[rng.integers(3)]) for i, vector in enumerate(vectors)]
    valid += [
        (300, [], "a"),
        (301, [-0.3] * 400, "b"),
        (302, [1, 1], "alone"),
        (10, [3], "c"),
    ]
    valid += [(303, [3, 3, 3], "a")] * 2
    invalid = [
        (None, [9], "a"),
        (400, None, "a"),
        (401, [9, None], "b"),
        (402, [9], None),
    ]
    invalid += [
        (403, [9, math.nan], "a"),
        (404, [math.inf], "b"),
        (405, [-math.inf], "c"),
    ]
    anchor_rows = [*valid[:300:10], *valid[300:304]]
    anchors = create_labelled_df(spark, [*anchor_rows, anchor_rows[0], *invalid])
    candidates = create_labelled_df(spark, valid + invalid)
    mined = rows(
        mine_hard_negatives(anchors, candidates, shard_components=100, **options)
    )
    assert mined and mined == brute_force(anchor_rows, valid, **options)


def test_breaks_ties_by_id_for_many_duplicates_in_one_shard(spark):
    rng = np.random.default_rng(3)
    vectors = [
        [2, 1] if i % 3 == 0 else rng.integers(-3, 4, 2).tolist() for i in range(15_000)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([*"aab"], len(vectors))
    records = list(zip(ids, vectors, labels.tolist()))
    anchors = create_labelled_df(spark, records[:9])
    candidates = create_labelled_df(spark, records).coalesce(1)
    mined = rows(mine_hard_negatives(anchors, candidates, scale=1))
    assert len(mined) == 9 * 25 and mined == brute_force(records[:9], records, scale=1)


def test_window_is_inclusive_and_empty_for_scores_below_zero(spark):
    positives = [(1, [10], "a"), (2, [0], "a"), (3, [-10], "a")]
    negatives = [(20 + score, [score], "b") for score in (11, 10, 8, 7, 0, -8, -9, -10)]
    anchor = create_labelled_df(spark, [(0, [1], "a")])
    mined = mine_hard_negatives(
        anchor, create_labelled_df(spark, positives + negatives), scale=1
    )
    assert rows(mined) == [
        (0, 1, 1, 30, 10, 10),
        (0, 1, 2, 28, 10, 8),
        (0, 2, 1, 20, 0, 0),
    ]


def test_large_components_score_exactly_or_raise_on_overflow(spark):
    vectors = [
        [1e7, 1],
        [1e7, 0.5],
        [1e7, 0.25],
        [9e6, 0.3, 1e300],
        [1e30, 0],
        [-1e30, 0],
    ]
    records = [(i, vector, "ab"[i > 1]) for i, vector in enumerate(vectors)]
    mined = rows(
        mine_hard_negatives(
            create_labelled_df(spark, records[:1]), create_labelled_df(spark, records)
        )
    )
    assert len(mined) == 2 and mined == brute_force(records[:1], records)

    overflow_df = create_labelled_df(
        spark, [(i, [1e30], label) for i, label in enumerate("aab")]
    )
    with pytest.raises(Exception, match="does not fit"):
        mine_hard_negatives(overflow_df, overflow_df).collect()


def test_returns_no_rows_without_anchors_positives_or_negatives(spark):
    same_df = create_labelled_df(spark, [(1, [1], "a"), (2, [1], "a")])
    empty_df = create_labelled_df(spark, [])
    for anchors, candidates in (
        (same_df, same_df),
        (same_df, empty_df),
        (empty_df, same_df),
    ):
        assert rows(mine_hard_negatives(anchors, candidates)) == []


def test_sample_matches_brute_force(spark):
    df = read_table(spark, sample_folder("sf0.1"), "embeddings")
    records = read_sample_rows("sf0.1", "embeddings", "vec_id", "embedding", "label")
    expected = brute_force([row for row in records if row[0] % 100 == 0], records)
    assert rows(mine_hard_negatives(df.filter("vec_id % 100 = 0"), df)) == expected
