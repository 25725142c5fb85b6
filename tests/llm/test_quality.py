"""Tests for the label model on simulated votes and the quality classifier on held-out labels."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    sample_folder,
    read_sample_rows,
)
from tests.support import rows
from wattledger.llm.inputs import read_table
from wattledger.llm.quality import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    train_quality_model,
)
from wattledger.llm.text_signals import N_FEATURES, TextSignals


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(read_table(spark, sample_folder("sf0.01"), "documents"))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    fitted = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert fitted.accuracies == pytest.approx(accuracies, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((fitted.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


def test_rare_junk_is_labelled_negative_when_one_labeller_is_often_outvoted():
    votes = np.array(
        [[1, 1, 0, 0, 0], [1, 1, -1, 0, 0], [0, 0, -1, -1, 0], [0, 0, 0, 0, -1]]
    )
    fitted = fit_label_model(votes, np.array([900_000, 30_000, 20_000, 50_000]))
    assert (fitted.posterior(votes) > 0.5).tolist() == [True, True, False, False]


def test_label_model_matches_reference_expectation_maximisation():
    rng = random.Random(5)
    votes = [
        [rng.choice([label, label, 0, -label]) for _ in range(4)]
        for label in [1, 1, -1] * 40
    ]
    accuracies = [0.8] * 4

    def likelihood(row: list[int], label: int) -> float:
        return math.prod(
            a if vote == label else 1 - a for vote, a in zip(row, accuracies) if vote
        )

    for _ in range(200):
        likelihoods = [
            {label: likelihood(row, label) for label in (1, -1)} for row in votes
        ]
        correct_probs = [
            [
                p[row[n]] / sum(p.values())
                for row, p in zip(votes, likelihoods)
                if row[n]
            ]
            for n in range(4)
        ]
        accuracies = [
            max((sum(probs) + 8) / (len(probs) + 10), 0.5) for probs in correct_probs
        ]
    fitted = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.accuracies == pytest.approx(accuracies)


def test_batched_character_metrics_match_per_text_reference():
    texts = [*EDGE_CASE_TEXTS, *garbled_texts(3), "strengths " * 50, "b", "bb", "bbb"]
    signals = TextSignals(pa.array(texts))
    for row, data in enumerate((text or "").encode() for text in texts):
        cluster_pattern = rb"(?:(?i:[b-df-hj-np-tv-xz])|(?<=([A-Za-z]))\1){4}"
        letter_ngrams, clusters, runs = (
            len(re.findall(b"(?=%s)" % pattern, data))
            for pattern in (b"[A-Za-z]{4}", cluster_pattern, rb"([A-Za-z])\1\1")
        )
        ngrams = max(letter_ngrams, len(data) / 8, 40)
        size = max(len(data), 1)
        lag_matches = sum(
            a == b and a not in b" \t\n\v\f\r" for a, b in zip(data, data[6:])
        )
        actual = [signals.clustered[row], signals.drawn_out[row], signals.echoed[row]]
        assert actual == pytest.approx(
            [clusters / ngrams, runs / ngrams, lag_matches / size]
        )


def test_scores_match_per_document_logistic_regression(spark, model):
    docs = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    scores = dict(
        rows(
            score_quality(create_documents_df(spark, docs), model),
            "doc_id",
            "quality_score",
        )
    )
    for doc_id, text in docs:
        [features] = TextSignals(pa.array([text])).feature_matrix().tolist()
        log_odds = math.sumprod(features, model.weights.tolist())
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-5)


def garbled_texts(n_per_kind: int, seed: int = 0) -> list[str]:
    """Generate sentence-like gibberish from random consonants and single-character runs."""
    rng = random.Random(seed)
    consonants = "bcdfghjklmnpqrstvwxz"

    def make_sentences(make_word) -> str:
        words = (make_word(rng.randint(2, 9)) for _ in range(rng.randint(60, 300)))
        return " ".join(word + rng.choices(["", "."], [11, 1])[0] for word in words)

    factories = (
        lambda: make_sentences(
            lambda length: "".join(rng.choices(consonants, k=length))
        ),
        lambda: make_sentences(
            lambda length: rng.choice(string.ascii_lowercase) * length
        ),
        lambda: rng.choice("azéж漢") * rng.randint(200, 3000),
    )
    return [factory() for factory in factories for _ in range(n_per_kind)]


@pytest.mark.parametrize(("each", "training_rows"), [(50, 8192), (4, 800)])
def test_drops_garbled_text_even_if_sampling_would_miss_it(spark, each, training_rows):
    corpus_df = read_table(spark, sample_folder("sf0.1"), "documents").select(
        "doc_id", "text"
    )
    garbled_df = create_documents_df(
        spark, [(-1, text) for text in garbled_texts(each)]
    )
    trained_model = train_quality_model(
        corpus_df.union(garbled_df), training_rows=training_rows
    )
    held_out_df = create_documents_df(spark, enumerate(garbled_texts(30, seed=1)))
    assert drop_low_quality(garbled_df.union(held_out_df), trained_model).count() == 0
    labels_df = read_table(spark, sample_folder("sf0.1"), "labels")
    good_df = corpus_df.join(labels_df.filter("quality = 1"), "doc_id")
    assert drop_low_quality(good_df, trained_model).count() > 0.995 * good_df.count()


def test_scoring_and_training_use_same_features():
    signals = TextSignals(pa.array(EDGE_CASE_TEXTS))
    weights = np.random.default_rng(9).normal(size=N_FEATURES)
    assert signals.weighted_sums(weights) == pytest.approx(
        signals.feature_matrix() @ weights
    )


def test_held_out_predictions_match_labels(spark, model):
    train_df = read_table(spark, sample_folder("sf0.01"), "documents").select("text")
    held_out_df = read_table(spark, sample_folder("sf0.1"), "documents").join(
        train_df, "text", "left_anti"
    )
    predictions = dict(rows(score_quality(held_out_df, model), "doc_id", "keep"))
    labels = [
        row
        for row in read_sample_rows("sf0.1", "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) > 0.995
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.05
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    good_ids = {
        i
        for i, quality in read_sample_rows("sf0.01", "labels", "doc_id", "quality")
        if quality
    }
    docs = [
        row
        for row in read_sample_rows("sf0.01", "documents", "doc_id", "text")
        if row[0] in good_ids
    ]
    df = create_documents_df(spark, docs)
    assert drop_low_quality(df, train_quality_model(df)).count() == len(docs)


def test_keeps_prose_in_non_latin_scripts(spark):
    def convert_script(text: str, first_letter: str, full_stop: str) -> str:
        mapping = {
            ord(old): ord(first_letter) + n
            for n, old in enumerate(string.ascii_lowercase)
        }
        return text.lower().translate(mapping).replace(".", full_stop)

    # Simulate other languages by mapping high-quality texts to Cyrillic and Devanagari letters.
    texts = dict(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    good_texts = [
        texts[i]
        for i, quality in read_sample_rows("sf0.01", "labels", "doc_id", "quality")
        if quality
    ]
    non_latin_docs = [
        (-1, convert_script(text, *script))
        for text in good_texts
        for script in ("а.", "क।")
    ]
    df = create_documents_df(spark, [*texts.items(), *non_latin_docs])
    filtered_df = drop_low_quality(df, train_quality_model(df)).filter("doc_id = -1")
    assert filtered_df.count() >= 0.99 * len(non_latin_docs)


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    # Synthetic prose, plus a document whose spam only starts after a clean prefix.
    text = "The old mill by the river is quiet now. We went there in spring, and it rained all day."
    good_docs = [(1, text), (1, text), (None, text)]
    junk_docs = [(2, None), (3, ""), (4, " \n"), (5, text + " BUY$$$ NOW!!" * 30_000)]
    df = create_documents_df(spark, good_docs + junk_docs, "keep", "row")
    expected = sort_rows((*row, "extra", "extra") for row in good_docs)
    assert rows(drop_low_quality(df, model)) == expected


def test_training_on_empty_or_blank_corpus_returns_neutral_model(spark):
    df = create_documents_df(spark, [(1, "any text"), (2, None)])
    for training_docs in ([], [(1, None), (2, " ")]):
        scored = score_quality(
            df, train_quality_model(create_documents_df(spark, training_docs))
        )
        assert rows(scored, "doc_id", "quality_score", "keep") == [
            (1, 0.5, True),
            (2, 0.0, False),
        ]
