"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labellers vote or abstain on each document. Expectation-maximisation estimates
each labeller's accuracy from their agreement (Dawid and Skene, 1979; Ratner et al., 2016). The
resulting soft labels train a linear scorer on hashed features, which also generalizes to documents
on which the labellers disagree or abstain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    SMALL_BATCH_BYTES,
    Ragged,
    split_text_batches,
    text_slices,
)
from wattledger.llm.text_signals import LABELLERS, N_FEATURES, TextSignals

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_EM_STEPS = 200
_SGD_STEPS = 1000
_SGD_BATCH_SIZE = 128
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_L2_PENALTY = 1e-5
_VOTE_BATCH_ROWS = 4096
_FEATURE_BATCH_ROWS = 512
_EXAMPLES_PER_PATTERN = 16


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability):
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeller when it does not abstain."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes (1, -1 or 0)."""
        return _sigmoid(votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and the label model used to train them."""

    weights: np.ndarray
    labels: LabelModel


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit labeller accuracies by EM over the distinct vote patterns and their document counts.

    Each accuracy is smoothed with a few mostly correct pseudo-votes and floored at 0.5. The class
    prior is fixed as uniform: a fitted prior would let the majority class absorb any type of
    low-quality text that only a few labellers detect.
    """
    model = LabelModel(np.full(votes.shape[1], _PRIOR_ACCURACY))
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        good_counts = counts * model.posterior(votes)
        correct_votes = (
            good_counts @ (votes > 0)
            + (counts - good_counts) @ (votes < 0)
            + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        model = LabelModel(np.maximum(correct_votes / total_votes, 0.5))
    return model


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_bytes()


def _unpack_matrix(rows: pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    return Ragged.of_bytes(rows, dtype).values.reshape(-1, width)


def _compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _VOTE_BATCH_ROWS, SMALL_BATCH_BYTES):
        signals = TextSignals(batch["text"])
        vote_batch = pa.record_batch(
            {"votes": _pack_matrix(signals.votes()), "lot": batch["lot"]}
        )
        yield vote_batch.filter(signals.words > 0)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _FEATURE_BATCH_ROWS, SMALL_BATCH_BYTES):
        signals = TextSignals(batch["text"])
        features = signals.feature_matrix()[signals.words > 0].astype(np.float16)
        votes = signals.votes()[signals.words > 0]
        yield pa.record_batch(
            {"votes": _pack_matrix(votes), "features": _pack_matrix(features)}
        )


def _count_vote_patterns(texts: DataFrame) -> pa.Table:
    """Return each vote pattern's document ``count`` and a few example text hashes (``lots``)."""
    bucket = F.pmod("lot", F.lit(_EXAMPLES_PER_PATTERN))
    votes_df = texts.mapInArrow(_compute_votes, "votes binary, lot bigint")
    buckets_df = votes_df.groupBy("votes", bucket).agg(
        F.count("*").alias("n"), F.min("lot").alias("lot")
    )
    aggregations = (F.sum("n").alias("count"), F.collect_list("lot").alias("lots"))
    return buckets_df.groupBy("votes").agg(*aggregations).toArrow().sort_by("votes")


def _sample_training_rows(
    texts: DataFrame, vote_patterns: pa.Table, max_rows: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct texts and return their votes and features.

    Up to a quarter are examples of each vote pattern, so the scorer also sees types of low-quality
    text too rare to appear in a uniform sample. The rest are hash-sampled from all texts.
    """
    total = int(vote_patterns["count"].to_numpy().sum())
    example_hashes = np.sort(Ragged.of_lists(vote_patterns["lots"]).values)[
        : max_rows // 4
    ]
    is_example = F.expr(f"lot IN ({', '.join(map(str, example_hashes)) or 'NULL'})")
    sampled_df = texts.filter(
        is_example
        | (F.pmod("lot", F.lit(max(total, 1))) < max_rows - len(example_hashes))
    )
    features_df = sampled_df.mapInArrow(
        _extract_features, "votes binary, features binary"
    ).distinct()
    return features_df.orderBy(F.xxhash64("features")).limit(max_rows).toArrow()


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression to soft labels using SGD with momentum.

    Rows with rare target values are oversampled; otherwise they would barely affect the weights.
    """
    _, group_indices, group_sizes = np.unique(
        targets, return_inverse=True, return_counts=True
    )
    sampling_weights = np.maximum(_EXAMPLES_PER_PATTERN / group_sizes[group_indices], 1)
    weights, velocity = np.zeros((2, N_FEATURES), np.float32)
    rng = np.random.default_rng(0)
    for step in range(_SGD_STEPS if len(targets) else 0):
        rows = rng.choice(
            len(targets), _SGD_BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        )
        batch = features[rows].astype(np.float32)
        errors = _sigmoid(batch @ weights) - targets[rows].astype(np.float32)
        velocity = (
            _MOMENTUM * velocity
            + errors @ batch / _SGD_BATCH_SIZE
            + _L2_PENALTY * weights
        )
        weights = weights - _LEARNING_RATE * (1 - step / _SGD_STEPS) * velocity
    return weights


def train_quality_model(
    docs: DataFrame, *, text_col: str = "text", training_rows: int = 8192
) -> QualityModel:
    """Train a quality model from unlabelled texts.

    Labeller accuracies are estimated from the votes on all documents. The scorer is fitted on at
    most ``training_rows`` distinct texts, with 4 KB of features each. Texts without words are
    ignored; if no texts remain, the scorer predicts 0.5 for every text.
    """
    texts = docs.select(
        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("lot")
    )
    vote_patterns = _count_vote_patterns(texts)
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(
        _unpack_matrix(vote_patterns["votes"], np.int8, len(LABELLERS)), counts
    )

    sample = _sample_training_rows(texts, vote_patterns, training_rows)
    targets = label_model.posterior(
        _unpack_matrix(sample["votes"], np.int8, len(LABELLERS))
    )
    features = _unpack_matrix(sample["features"], np.float16, N_FEATURES)
    return QualityModel(_fit_weights(features, targets), label_model)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add each full text's ``quality_score`` (0 to 1) and a ``keep`` flag (score >= ``threshold``).

    Null or blank texts score 0. All rows, including duplicates, and all columns are preserved; an
    existing column with the same name as an added one is overwritten. No shuffle is required.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        signal_batches = (
            TextSignals(texts[rows]) for rows in text_slices(texts, SMALL_BATCH_BYTES)
        )
        scores = [
            (signals.words > 0) * _sigmoid(signals.weighted_sums(model.weights))
            for signals in signal_batches
        ]
        return pa.array(np.concatenate(scores))

    scored_df = docs.withColumn("quality_score", score(text_col))
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``keep``, with their original columns."""
    wrapped_df = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return score_quality(wrapped_df, model, threshold).filter("keep").select("row.*")
