"""Test block-max WAND against exhaustive scoring, and decontamination on injected leaks."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_words,
    sample_folder,
    read_sample_rows,
)
from tests.support import create_df, rows
from wattledger.llm.block_max_wand import BlockMaxIndex
from wattledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_benchmark_items,
)
from wattledger.llm.queries import benchmark_contamination

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [1, 60, 150, 400])
def test_wand_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block + threshold)
    impacts = rng.zipf(1.4, (30, 300)).clip(0, 99) * (rng.random((30, 300)) < 0.3)
    queries = rng.random((50, 30)) < rng.random((50, 1))
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block)
    scores = queries @ impacts
    expected = [(q, i, scores[q, i]) for q, i in zip(*np.nonzero(scores >= threshold))]
    assert (
        sorted(map(tuple, index.search(*np.nonzero(queries), threshold).T)) == expected
    )


def generate_contaminated_corpus():
    """Return documents labeled with their leaked item count, and the synthetic benchmark items."""
    rng = random.Random(7)
    items = [
        (item_id, generate_words(rng, 24), generate_words(rng, 12))
        for item_id in range(12)
    ]
    items.append(long_item := (12, generate_words(rng, 14), generate_words(rng, 120)))

    def add_filler(*words: str, offset: int = 50) -> str:
        return " ".join(
            [*generate_words(rng, offset), *words, *generate_words(rng, 40)]
        )

    item_words = [question + answer for _, question, answer in items]
    edited = [word if pos % 9 else "changed" for pos, word in enumerate(item_words[2])]
    scattered = [
        word
        for pos in range(0, 36, 3)
        for word in item_words[5][pos : pos + 3] + ["x"] * 30
    ]
    cases = [
        *(
            (add_filler(*item_words[0], offset=offset), 1)
            for offset in (0, 45, 63, 64, 110, 20_000)
        ),
        (" \n".join(f"“{word.upper()},”" for word in item_words[1]), 1),
        (add_filler(*edited), 1),
        (add_filler(*items[3][1]), 1),
        (add_filler(*items[3][2]), 1),
        (
            add_filler(*item_words[6])
            + " "
            + add_filler(*item_words[7], *item_words[6]),
            2,
        ),
        (add_filler("who", "wrote", "it", "nobody"), 1),
        (add_filler(*item_words[4][:10]), 0),
        (add_filler(*scattered), 0),
        (add_filler(*reversed(item_words[8])), 0),
        (add_filler("who", "wrote", "it"), 0),
        (add_filler("Who wrote it? The answer is: nobody."), 1),
        (add_filler("Capital? Paris"), 1),
        (add_filler("the capital", "and Paris"), 0),
        (add_filler("Yes, a", "yes"), 0),
        (add_filler(*long_item[1]), 1),
        ("他说法国的首都是哪座城市？是巴黎。然后走了", 1),
        ("法国的城市很多，首都很大。", 0),
        *((text, int(text == "a")) for text in EDGE_CASE_TEXTS),
    ]
    docs = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs += [docs[0], (0, "clean", 0), (None, cases[0][0], 1), (None, "clean", 0)]
    item_rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, question, answer in items
    ]
    edge_case_items = [
        item_rows[0],
        (None, "Who wrote it?", "Nobody"),
        (20, None, None),
        (21, "a", None),
    ]
    edge_case_items += [
        (22, "Capital?", "Paris"),
        (23, "法国的首都是哪座城市？", "是巴黎。"),
    ]
    return docs, item_rows + edge_case_items


@pytest.mark.parametrize("shard_terms", [150, 10_000])
def test_detects_leaks_without_false_positives(spark, shard_terms):
    docs, items = generate_contaminated_corpus()
    docs_df = create_documents_df(spark, [doc[:2] for doc in docs], "node", "score")
    result_df = find_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, items), shard_terms=shard_terms
    )
    expected = [(doc_id, n_leaks, n_leaks > 0) for doc_id, _, n_leaks in docs]
    assert rows(result_df, "doc_id", "n_items", "contaminated") == sort_rows(expected)

    match_columns = (
        "doc_id",
        "item_id",
        "first_word",
        "question_overlap",
        "answer_overlap",
    )
    expected = [(5, 0, 20_000, 1.0, 1.0), (8, 3, 50, 1.0, 0.0), (9, 3, 50, 0.0, 1.0)]
    assert rows(result_df.filter("doc_id IN (5, 8, 9)"), *match_columns) == expected


def brute_force_leaks(docs: list[list[str]], items: list[tuple]) -> list[tuple]:
    """Score and verify all passage-entry pairs; return the item count and top score per document."""

    def get_ngrams(words: list[str], n: int = 3) -> list[tuple]:
        return [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]

    def count_covered_words(part: list[str], context: list[str]) -> int:
        n = min(3, len(part))
        match_positions = [
            pos
            for pos, term in enumerate(get_ngrams(part, n))
            if term in get_ngrams(context, n)
        ]
        return len({pos + offset for pos in match_positions for offset in range(n)})

    entries = [
        (item_id, parts, entry_words, Counter(get_ngrams(entry_words)))
        for item_id, *parts in items
        for entry_words in [part for part in parts if len(part) >= 8]
        or [parts[0] + parts[1]]
    ]
    doc_freqs = Counter(term for *_, term_freqs in entries for term in term_freqs)
    entry_lengths = [term_freqs.total() for *_, term_freqs in entries]
    stride, results = max(64, *entry_lengths), []

    def bm25_weight(term: tuple, term_freqs: Counter) -> float:
        idf = math.log1p(
            (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (
            0.25 + 0.75 * term_freqs.total() * len(entry_lengths) / sum(entry_lengths)
        )
        return idf * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)

    for doc_id, words in enumerate(docs):
        leaks, ngrams = [], get_ngrams(words)
        for start, (item_id, parts, entry_words, term_freqs) in product(
            range(0, len(words), stride), entries
        ):
            hits = [
                pos
                for pos in range(len(ngrams))[start:][: 2 * stride]
                if ngrams[pos] in term_freqs
            ]
            score = sum(
                bm25_weight(term, term_freqs) for term in {ngrams[pos] for pos in hits}
            )
            if (
                score := score
                / sum(bm25_weight(term, term_freqs) for term in term_freqs)
            ) < 0.2:
                continue
            densest_hits = max(
                ([b for b in hits if a <= b < a + 2 * len(entry_words)] for a in hits),
                key=len,
            )
            margins = [
                0 if part is entry_words else 2 * len(part) + 4 for part in parts
            ]
            contexts = [
                words[max(densest_hits[0] - margin, 0) : densest_hits[-1] + 3 + margin]
                for margin in margins
            ]
            matched_counts = [
                n
                for n, p in zip(map(count_covered_words, parts, contexts), parts)
                if n / len(p) >= 0.7
            ]
            leaks += [(score, item_id)] * (
                len(matched_counts) == 2 or sum(matched_counts) >= 8
            )
        best_score = pytest.approx(max(leaks)[0], abs=1e-6) if leaks else None
        results.append((doc_id, len({item_id for _, item_id in leaks}), best_score))
    return results


def search(spark, docs: list[list[str]], items: list[tuple]) -> list[tuple]:
    item_rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, question, answer in items
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, docs)))
    result_df = find_contamination(docs_df, create_df(spark, ITEM_SCHEMA, item_rows))
    return rows(result_df, "doc_id", "n_items", "score")


def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(8)

    def sample_words(min_words: int, max_words: int) -> list[str]:
        return rng.choices("abcdefghi", k=rng.randint(min_words, max_words))

    items = [
        (item_id, sample_words(3, 30), sample_words(1, 12)) for item_id in range(25)
    ]
    docs = []
    for _, question, answer in rng.choices(items, k=80):
        edit_rate = rng.random() / 2
        edited = [
            word if rng.random() > edit_rate else "x" for word in question + answer
        ]
        docs.append(
            sample_words(0, 150) + edited[rng.randrange(4) :] + sample_words(0, 60)
        )
    expected = brute_force_leaks(docs, items)
    assert search(spark, docs, items) == expected
    assert 15 < sum(count > 0 for _, count, _ in expected) < 65


def test_recall_is_at_least_90_percent_on_edited_and_partial_leaks(spark):
    rng = random.Random(9)
    lengths = [(rng.randint(10, 60), rng.randint(1, 60)) for _ in range(300)]
    items = [
        (n, generate_words(rng, q), generate_words(rng, a))
        for n, (q, a) in enumerate(lengths)
    ]

    def apply_random_edits(words: list[str]) -> list[str]:
        """Apply a substitution, deletion or insertion at each word with probability 1/12."""
        edits = (
            rng.choices([[w], ["x"], [], [w, "x"]], [33, 1, 1, 1])[0] for w in words
        )
        return sum(edits, [])

    def apply_random_crop(words: list[str]) -> list[str]:
        start = rng.randint(0, len(words) // 4)
        return words[start : start + math.ceil(0.75 * len(words))]

    for perturb in (apply_random_edits, apply_random_crop):
        docs = [
            generate_words(rng, 80) + perturb(q + a) + generate_words(rng, 30)
            for _, q, a in items
        ]
        assert np.mean([count for _, count, _ in search(spark, docs, items)]) >= 0.9


def test_drop_contaminated_preserves_clean_rows_and_all_columns(unbroadcast):
    docs, items = generate_contaminated_corpus()
    docs_df = create_documents_df(unbroadcast, [doc[:2] for doc in docs], "n_items")
    clean_df = drop_contaminated(docs_df, create_df(unbroadcast, ITEM_SCHEMA, items))
    assert rows(clean_df) == sort_rows(
        (i, text, "extra") for i, text, n_leaks in docs if not n_leaks
    )


def test_empty_tables(spark):
    single_item_df = create_df(spark, ITEM_SCHEMA, [(1, "a b c d", "e")])
    assert (
        rows(find_contamination(create_documents_df(spark, []), single_item_df)) == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b c d e")]),
        create_df(spark, ITEM_SCHEMA, []),
    )
    assert rows(result_df, "doc_id", "contaminated") == [(1, False)]


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    texts = [(1, "Who? Why? Because."), (2, "a b\nc d e"), (3, None), (4, "谁？我。")]
    items_df = split_benchmark_items(
        create_df(spark, "item_id bigint, text string", texts)
    )
    expected = [
        (1, "Who? Why?", " Because."),
        (2, "a b\nc", " d e"),
        (3, "", ""),
        (4, "谁？", "我。"),
    ]
    assert rows(items_df, "item_id", "question", "answer") == expected


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows("sf0.01", "benchmark", "text")
    ]
    docs = [
        (i, normalize(text))
        for i, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
    ]
    expected = sorted((i, sum(item in text for item in items)) for i, text in docs)
    assert any(count for _, count in expected)
    result_df = benchmark_contamination(spark, sample_folder("sf0.01"))
    assert rows(result_df, "doc_id", "n_items") == expected
