"""Tests for the Jaccard join, its per-task index and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_words,
    run_sql,
    sample_folder,
)
from tests.support import assert_same_table, create_df, rows
from wattledger.llm.arrays import Ragged
from wattledger.llm.components import connected_components
from wattledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from wattledger.llm.queries import near_duplicate_groups
from wattledger.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from wattledger.llm.set_cells import (
    find_candidate_cell_pairs,
    replicate_to_tiles,
    with_cells,
)
from wattledger.llm.shingle_counts import HASH_BITS
from wattledger.llm.skip_index import Sets, SkipIndex, link_matrix
from wattledger.llm.words import shingle_sets


def shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(docs: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    degrees = [0] * len(docs)
    for i, j in combinations(
        [row for row, doc in enumerate(docs) if doc[0] is not None], 2
    ):
        if is_similar(sets[i], sets[j]):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    roots = [min(docs[member][0] for member in group) for group in groups]
    return sort_rows(
        zip([doc_id for doc_id, _ in docs], map(len, sets), roots, degrees)
    )


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate documents for the deduplication tests.

    Includes exact duplicates, near-duplicates on both sides of the similarity threshold,
    a chain of overlapping texts, texts that share a template, and edge-case rows.
    """
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "É b",
        "é b",
        "one two one",
    ]
    base, chain, template, long_doc = (
        generate_words(rng, n) for n in (90, 300, 70, 20_000)
    )
    texts += [" ".join(base)] * 60
    for _ in range(70):
        edited = list(base)
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(90)] = rng.choice(["x", "y", "z y"])
        texts.append(" ".join(edited))
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 240, 8)]
    texts += [
        " ".join(template + generate_words(rng, rng.randint(5, 25))) for _ in range(25)
    ]
    texts += [" ".join(long_doc[:count]) for count in (20_000, 15_001, 11_000, 7, 8)]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, " ".join(base)),
        (None, " ".join(base)),
        (5, texts[5]),
        (6, "one two"),
    ]
    return [*enumerate(texts), *id_edge_cases, (-3, "twice"), (-3, "twice")]


def as_sets(token_sets: list[set]) -> Sets:
    tokens = Ragged.of_lists(pa.array(map(sorted, token_sets), pa.list_(pa.int64())))
    return Sets(tokens, tokens.lengths)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\x00 \n\x1c", max_size=60), min_size=1, max_size=8
    )
)
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), 3)
    ]
    unhashed = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


SMALL_SETS = st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=1, max_size=25)


@settings(deadline=None)
@given(SMALL_SETS, SMALL_SETS, st.sampled_from([30, 50, 75, 100]))
def test_link_matrix_matches_brute_force(left, right, percent):
    expected = [[is_similar(a, b, percent) for b in right] for a in left]
    assert link_matrix(as_sets(left), as_sets(right), percent).tolist() == expected


def test_skip_index_prunes_candidates_by_token_position():
    probe = set(range(10, 30))
    early = set(range(9, 29))
    late = {1, 2, 3, *range(10, 27)}
    assert SkipIndex(as_sets([late, early]), 75).candidates(
        as_sets([probe])
    ).tolist() == [1]


def test_groups_split_across_cells_match_brute_force(unbroadcast):
    docs = generate_near_duplicate_corpus()
    df = create_documents_df(
        unbroadcast, docs, "node", "size", "n_links", "component_id"
    )
    assert rows(jaccard_join(df, cell_sets=8)) == brute_force(docs)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = generate_near_duplicate_corpus()
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, docs, "node", "row", "is_root")
    )
    roots = {row for row in brute_force(docs) if row[0] == row[2] is not None}
    assert deduped_df.columns == ["doc_id", "text", "node", "row", "is_root"]
    assert rows(deduped_df, "doc_id") == sort_rows(
        [(None,), (None,), *(row[:1] for row in roots)]
    )


def test_large_near_duplicate_clique_needs_no_tiles(spark):
    def tokens_without(excluded: int) -> list[int]:
        return [(40 << HASH_BITS) + token for token in range(100) if token != excluded]

    tokens = [tokens_without(i % 100) for i in range(3000)]
    df = spark.createDataFrame(pa.table({"node": range(3000), "tokens": tokens}))
    cells_df = with_cells(
        df.selectExpr("*", "100L AS size", "99L AS shared", "1 AS copies"), 75, 50
    )
    assert max(count for _, count in rows(cells_df.groupBy("cell").count())) < 100
    assert replicate_to_tiles(cells_df, 75).count() == 0


def test_hot_token_cell_pairs_are_spread_across_partitions(spark):
    df = spark.range(420).selectExpr(
        "id AS cell",
        "if(id < 120, -1L, NULL) AS clique",
        "4L AS size",
        "4L AS shared",
        "array(1L, 10 + id, 1000L, 1001L) AS tokens",
    )
    pairs = rows(
        find_candidate_cell_pairs(df, 75, block_cells=16).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    non_clique_pairs = [pair for pair in combinations(range(420), 2) if pair[1] >= 120]
    assert [row[:2] for row in pairs] == non_clique_pairs
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 4
    )


def test_large_loosely_similar_cluster_matches_brute_force(spark):
    rng, texts = random.Random(3), []
    base = generate_words(rng, 120)
    for _ in range(600):
        edit_positions = set(rng.sample(range(4, 120, 9), 3))
        texts.append(
            " ".join(
                "x" if i in edit_positions else word for i, word in enumerate(base)
            )
        )
    docs = list(enumerate(texts))
    assert rows(
        jaccard_join(create_documents_df(spark, docs), cell_sets=16)
    ) == brute_force(docs)


def test_empty_input_returns_no_groups(spark):
    assert rows(jaccard_join(create_documents_df(spark, []))) == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join(create_documents_df(spark, []), percent=0)


def test_sample_matches_sql(spark):
    folder = sample_folder("sf0.01")
    expected = run_sql(folder, NEAR_DUPLICATE_GROUPS)
    assert_same_table(near_duplicate_groups(spark, folder).toArrow(), expected)


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path = random.Random(2).sample(range(64), 64)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 120)),
        (300, 300),
    ]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    expected = [(node, 0) for node in range(1, 64)] + [
        (n, 100) for n in (*range(101, 120), 200)
    ]
    assert rows(components_df) == expected
