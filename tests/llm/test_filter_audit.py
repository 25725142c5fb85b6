"""Tests for the filter audit, compared with applying the filters in every order."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, run_sql, sample_folder
from tests.support import assert_same_table, create_df, get_physical_plan, rows
from wattledger.llm.document_rules import (
    compute_document_metrics,
    rule_failure_conditions,
    with_labels,
)
from wattledger.llm.filter_audit import audit_filters
from wattledger.llm.order_lattice import OrderLattice
from wattledger.llm.queries import filter_interactions
from wattledger.llm.queries_sql import FILTER_INTERACTIONS

OUTCOME_SCHEMA = "part string, failed string, good boolean"


def allowed_orders(names: str, precedes) -> list[str]:
    orders = map("".join, permutations(names))
    return [
        order
        for order in orders
        if all(order.index(a) < order.index(b) for a, b in precedes)
    ]


def run_every_order(docs: list[tuple], orders: list[str]) -> list[tuple]:
    steps, totals = [], Counter()
    for part in {part or "" for part, _, _ in docs}:
        part_docs = [
            (failed or "", good) for name, failed, good in docs if (name or "") == part
        ]
        for order in orders:
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [good for failed, good in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[0]]
                redundant = sum(name in failed for failed, _ in part_docs) - len(
                    removed
                )
                exclusive = sum(failed == name for failed, _ in part_docs)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    removed.count(True),
                )
                steps.append((name, (part, order, step, *counts)))
                totals[part, name] += len(removed)
    return sorted((*row, totals[row[0], name], name) for name, row in steps)


def run_audit(spark, docs: list[tuple], names: str, precedes=()):
    conflicting_columns = dict.fromkeys(
        ["documents", "edge", "good_lost"], F.lit("extra")
    )
    df = create_df(spark, OUTCOME_SCHEMA, docs).withColumns(conflicting_columns)
    failures = {name: F.col("failed").contains(name) for name in names}
    kinds = {"good": F.col("good")}
    return audit_filters(df, failures, part="part", kinds=kinds, precedes=precedes)


def random_outcomes(names: str) -> list[tuple]:
    rng = random.Random(len(names))
    return [
        (
            rng.choice(["en", "en", "fr", "", None]),
            "".join(name for name in names if rng.random() < 0.3) or None,
            rng.choice([True, False, None]),
        )
        for _ in range(300)
    ]


@pytest.mark.parametrize(
    "precedes", [[], ["AB"], ["AB", "BC", "EC"], ["AB", "BC", "CD", "DE"]]
)
def test_edge_weight_equals_number_of_orders_using_the_edge(precedes):
    lattice = OrderLattice("ABCDE", precedes)
    orders = allowed_orders("ABCDE", precedes)
    bit = {name: 1 << index for index, name in enumerate("ABCDE")}
    edge_counts = Counter(
        (sum(map(bit.get, o[:i])), bit[o[i]]) for o in orders for i in range(5)
    )
    assert (
        dict(zip(zip(lattice.states, 1 << lattice.filters), lattice.weights))
        == edge_counts
    )
    enumerated = [
        "".join("ABCDE"[f] for f in lattice.filters[path]) for path in lattice.orders()
    ]
    assert enumerated == orders and lattice.n_orders == len(orders)


def test_rejects_cyclic_constraints_and_empty_filter_list():
    with pytest.raises(ValueError, match="No order"):
        OrderLattice("ABC", ["AB", "BA"])
    with pytest.raises(ValueError, match="filters"):
        OrderLattice("")


@pytest.mark.parametrize(
    ("names", "precedes"), [("A", []), ("ABCD", []), ("ABCDEF", ["FA", "CB"])]
)
def test_steps_match_brute_force(spark, names, precedes):
    docs = [*random_outcomes(names), ("spotless", "", True), ("hopeless", names, True)]
    expected = run_every_order(docs, allowed_orders(names, precedes))
    assert rows(run_audit(spark, docs, names, precedes).steps("")) == expected


def test_computes_shapley_values_without_enumerating_orders(spark):
    names = "ABCDEFGHIJKLMN"
    docs = [("all", failed or "", good) for _, failed, good in random_outcomes(names)]
    result = run_audit(spark, docs, names)
    assert result.lattice.n_orders == factorial(14)
    for _, name, n_failed, n_exclusive, removed, good_lost in rows(
        result.shapley_values()
    ):
        shares = [(1 / len(failed), good) for _, failed, good in docs if name in failed]
        assert (n_failed, n_exclusive) == (
            len(shares),
            sum(share == 1 for share, _ in shares),
        )
        assert removed == pytest.approx(sum(share for share, _ in shares))
        assert good_lost == pytest.approx(sum(share for share, good in shares if good))
    with pytest.raises(ValueError, match="too many"):
        result.steps()


def test_empty_input_returns_empty_audit(spark):
    empty_df = compute_document_metrics(
        create_df(spark, "doc_id bigint, text string, lang string", [])
    )
    result = audit_filters(empty_df, rule_failure_conditions())
    assert rows(result.steps()) == rows(result.shapley_values()) == []


def test_metrics_cover_full_text_and_edge_cases(spark):
    long_text = " ".join(generate_words(random.Random(1), 200_000)) + " #"
    texts = [*EDGE_CASE_TEXTS, "a A\x0ba a a", long_text, long_text]
    docs = [
        *enumerate(texts),
        (4, "a"),
        (50, "a"),
        (50, "a"),
        (None, "a"),
        (None, "b"),
        (51, "b"),
    ]
    df = create_df(spark, "doc_id bigint, text string", docs).repartition(3)
    conflicting_columns = dict.fromkeys(
        ["lang", "part", "words", "digest", "is_first"], F.lit("x")
    )

    def expected_metrics(doc_id, text):
        words = text.encode().split()
        n_upper = sum("A" <= char <= "Z" for char in text)
        matching_ids = [
            i for i, other_text in docs if (other_text or "") == text and i is not None
        ]
        is_dup = doc_id is not None and min(matching_ids) < doc_id
        has_symbol = not set("#$%&*|").isdisjoint(text)
        return (
            doc_id,
            "x",
            len(words),
            len(set(words)),
            n_upper,
            len(text),
            has_symbol,
            is_dup,
        )

    actual = rows(compute_document_metrics(df.withColumns(conflicting_columns)))
    assert Counter(actual) == Counter(
        expected_metrics(doc_id, text or "") for doc_id, text in docs
    )


def test_duplicate_and_null_labels_do_not_duplicate_documents(spark):
    labels = [(1, 1, 0), (1, 1, 0), (1, 0, 1), (2, None, 0), (None, 1, 1), (9, 1, 1)]
    labelled_df = with_labels(
        create_df(spark, "doc_id bigint", [(1,), (2,), (3,)]),
        create_df(spark, "doc_id bigint, quality int, toxic int", labels),
    )
    assert rows(labelled_df) == [(1, True, True), (2, None, False), (3, None, None)]


def test_sample_matches_sql_without_shuffling_text(spark):
    folder = sample_folder("sf0.01")
    result = filter_interactions(spark, folder)
    assert "text#" not in get_physical_plan(result)
    assert_same_table(result.toArrow(), run_sql(folder, FILTER_INTERACTIONS))
