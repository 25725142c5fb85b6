"""Quality classifier inputs for a batch of texts: labelling function votes and hashed features."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import Ragged
from wattledger.llm.words import (
    between,
    hash_spans,
    is_space,
    mix64,
    ngrams,
    word_spans,
)

GOOD, BAD = 1, -1
N_FEATURES = 2048

_LOWER, _UPPER, _DIGIT, _STOP, _SHOUT, _PAUSE, _SYMBOL, _INNER_UPPER = (
    1 << n for n in range(8)
)
_LONGEST_FUNCTION_WORD = 3
_LENGTH_CLASSES = 16
# Phonetic class of a byte: not an ASCII letter (0), vowel, consonant, or repeat of the last letter.
_VOWEL, _CONSONANT, _AGAIN = 1, 2, 3
_GRAM_BYTES = 4
_GRAM_PHONETIC_CLASSES = np.arange(256)[:, None] >> 2 * np.arange(_GRAM_BYTES) & 3
# Indicators per n-gram: all letters, only consonants or repeats, and ends in a tripled letter.
_GRAM_KINDS = np.column_stack(
    [
        (_GRAM_PHONETIC_CLASSES > 0).all(axis=1),
        (_GRAM_PHONETIC_CLASSES >= _CONSONANT).all(axis=1),
        (_GRAM_PHONETIC_CLASSES[:, :2] == _AGAIN).all(axis=1),
    ]
).astype(np.float32)
# A run of any 1-, 2- or 3-byte character repeats at this lag.
_REPEAT_WINDOW_BYTES = 6
_MIN_GRAMS = 40
_MOST_CLUSTERED = 0.3
_MOST_DRAWN_OUT = 0.25
_MOST_ECHOED = 0.8


def _build_byte_traits() -> bytes:
    """Build the lookup table of character class flags. Non-ASCII bytes count as lowercase."""
    all_bytes = np.arange(256, dtype=np.uint8)
    flags = np.full(256, _SYMBOL, np.uint8)
    flags[between(all_bytes, "a", "z") | (all_bytes > 0x7F)] = _LOWER
    flags[between(all_bytes, "A", "Z")] = _UPPER | _INNER_UPPER
    flags[between(all_bytes, "0", "9")] = _DIGIT
    flags[list(b".?")], flags[list(b"!")], flags[list(b",;:'\"()-")] = (
        _STOP,
        _SHOUT,
        _PAUSE,
    )
    flags[is_space(all_bytes)] = 0
    return flags.tobytes()


_BYTE_TRAITS = _build_byte_traits()


def _build_byte_phonetic_classes() -> bytes:
    classes = _CONSONANT * between(
        np.arange(256, dtype=np.uint8) | 0x20, "a", "z"
    ).astype(np.uint8)
    classes[list(b"aeiouyAEIOUY")] = _VOWEL
    return classes.tobytes()


_BYTE_PHONETIC_CLASSES = _build_byte_phonetic_classes()


def _lag_within_text(texts: Ragged, values: np.ndarray, lag: int) -> np.ndarray:
    """Shift per-byte values forward by ``lag`` within each text, padding with zeros."""
    shifted = np.zeros(len(values) + lag, values.dtype)
    shifted[lag:] = values
    shifted[texts.offsets[:, None] + np.arange(lag)] = 0
    return shifted[: len(values)]


def _count_ngrams(texts: Ragged) -> np.ndarray:
    """Count the n-grams of phonetic classes (vowel, consonant, repeat) in each text."""
    classes = np.frombuffer(
        bytearray(texts.values).translate(_BYTE_PHONETIC_CLASSES), np.uint8
    )
    is_repeat = (classes > 0) & (
        texts.values == _lag_within_text(texts, texts.values, 1)
    )
    classes |= is_repeat.view(np.uint8) * _AGAIN
    bigrams = classes + _lag_within_text(texts, classes, 1) * 4
    ngram_codes = Ragged(
        bigrams + _lag_within_text(texts, bigrams, 2) * 16, texts.offsets
    )
    counts = np.zeros((len(texts), len(_GRAM_PHONETIC_CLASSES)), np.float32)
    for row, codes in enumerate(ngram_codes):
        counts[row] = np.bincount(codes, minlength=len(_GRAM_PHONETIC_CLASSES))
    return counts


def _count_repeated_trigrams(words: Ragged) -> np.ndarray:
    """Count the duplicate word trigrams in each text, excluding first occurrences."""
    trigrams = ngrams(words, 3)
    for row in trigrams:
        row.sort()
    is_duplicate = np.zeros(len(trigrams.values) + 1, bool)
    is_duplicate[1:-1] = trigrams.values[1:] == trigrams.values[:-1]
    is_duplicate[trigrams.offsets] = False
    return trigrams.sums(is_duplicate[:-1])


class TextSignals:
    """Quality signals as arrays with one entry per text. Word fractions are computed per text."""

    def __init__(self, texts: pa.Array):
        self._data = data = Ragged.of_bytes(texts)
        flags = np.frombuffer(bytearray(data.values).translate(_BYTE_TRAITS), np.uint8)
        starts, self._lengths = word_spans(data, flags > 0)
        flags[starts.values] &= 0xFF ^ _INNER_UPPER
        self._traits = np.bitwise_or.reduceat(flags, starts.values)
        self._hashes = Ragged(
            hash_spans(data.values, starts.values, self._lengths), starts.offsets
        )

        is_repeated_word = np.zeros(len(self._lengths) + 1, bool)
        is_repeated_word[1:-1] = self._hashes.values[1:] == self._hashes.values[:-1]
        is_repeated_word[starts.offsets] = False
        self.words = starts.lengths
        self.stuttered = self._share(is_repeated_word[:-1])
        self.repeated = _count_repeated_trigrams(self._hashes) / np.maximum(
            self.words, 1
        )

        ngram_counts = _count_ngrams(data)
        n_bytes = np.maximum(data.lengths, 1)
        self._gram_shares = ngram_counts / n_bytes[:, None].astype(np.float32)
        letter_ngrams, consonant_clusters, letter_runs = (ngram_counts @ _GRAM_KINDS).T
        # Floor the denominator so a few abbreviations cannot dominate short or non-Latin texts.
        letter_ngrams = np.maximum(letter_ngrams, np.maximum(n_bytes / 8, _MIN_GRAMS))
        self.clustered = consonant_clusters / letter_ngrams
        self.drawn_out = letter_runs / letter_ngrams
        is_repeated_byte = (flags > 0) & (
            data.values == _lag_within_text(data, data.values, _REPEAT_WINDOW_BYTES)
        )
        self.echoed = data.sums(is_repeated_byte, np.int32) / n_bytes

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return self._hashes.sums(word_mask) / np.maximum(self.words, 1)

    def having(self, flags: int) -> np.ndarray:
        """Return the fraction of words with any of the given character class flags."""
        return self._share(self._traits & flags > 0)

    def plain(self) -> np.ndarray:
        """Estimate the fraction of words that contain only letters and ordinary punctuation."""
        return self.having(_LOWER | _UPPER) - self.having(
            _SYMBOL | _SHOUT | _INNER_UPPER
        )

    def is_latin(self) -> np.ndarray:
        """Flag mostly ASCII texts. Other scripts use multibyte letters and different punctuation."""
        return 2 * self._data.sums(self._data.values > 0x7F) < self._data.lengths

    def function_words(self) -> np.ndarray:
        """Return the fraction of words only a few bytes long, as a proxy for stop words."""
        has_letters = self._traits & (_LOWER | _UPPER) > 0
        return self._share(has_letters & (self._lengths <= _LONGEST_FUNCTION_WORD))

    def is_garbled(self) -> np.ndarray:
        """Flag texts whose character sequences indicate gibberish."""
        return np.logical_or.reduce(
            [predicate(self) for predicate in _SPELLING_LABELLERS.values()]
        )

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one column per labelling function and 0 for abstentions.

        Functions that vote ``GOOD`` only use word-level signals, so they abstain on garbled text.
        """
        votes = np.stack(
            [label * predicate(self) for label, predicate in LABELLERS.values()], axis=1
        )
        return np.minimum(votes, ~self.is_garbled()[:, None]).astype(np.int8)

    def _features(self) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
        """Return the hashed indices of the word, character n-gram and text-level features."""

        def hash_features(namespace: int, values: np.ndarray) -> np.ndarray:
            hashes = mix64(values.astype(np.uint64) + np.uint64(namespace << 32))
            return (hashes % np.uint64(N_FEATURES)).view(np.int64)

        word_shapes = self._traits + 256 * np.minimum(
            self._lengths, _LENGTH_CLASSES - 1
        )
        word_features = [
            (self._hashes.values % np.uint64(N_FEATURES)).view(np.int64),
            hash_features(1, np.arange(256 * _LENGTH_CLASSES))[word_shapes],
            hash_features(2, np.arange(256))[self._traits],
        ]
        signals = (
            4 * self.stuttered,
            5 * self.repeated,
            5 * self.clustered,
            self.is_garbled(),
        )
        text_features = [
            hash_features(namespace, signal)
            for namespace, signal in enumerate(signals, 4)
        ]
        return (
            word_features,
            hash_features(3, np.arange(len(_GRAM_PHONETIC_CLASSES))),
            text_features,
        )

    def feature_matrix(self) -> np.ndarray:
        """Build one row per text of word, word shape and n-gram frequencies, plus text signals."""
        word_features, ngram_features, text_features = self._features()
        rows = self._hashes.rows()
        matrix_size = len(self.words) * N_FEATURES
        counts = sum(
            np.bincount(rows * N_FEATURES + idx, minlength=matrix_size)
            for idx in word_features
        )
        matrix = counts.reshape(-1, N_FEATURES) / np.maximum(self.words, 1)[:, None]
        np.add.at(matrix.T, ngram_features, self._gram_shares.T)
        for idx in text_features:
            matrix[np.arange(len(matrix)), idx] += 1
        return matrix

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``feature_matrix() @ weights`` without materializing the matrix."""
        word_features, ngram_features, text_features = self._features()
        word_scores = self._hashes.sums(
            sum(weights[idx] for idx in word_features), np.float64
        )
        ngram_scores = self._gram_shares @ weights[ngram_features].astype(np.float64)
        return word_scores / np.maximum(self.words, 1) + sum(
            (weights[idx] for idx in text_features), ngram_scores
        )


def _in_range(values: np.ndarray, low: float, high: float) -> np.ndarray:
    return (low <= values) & (values <= high)


_SPELLING_LABELLERS: dict[str, Callable[[TextSignals], np.ndarray]] = {
    "unpronounceable": lambda s: s.clustered >= _MOST_CLUSTERED,
    "letters drawn out": lambda s: s.drawn_out >= _MOST_DRAWN_OUT,
    "one sound over and over": lambda s: s.echoed >= _MOST_ECHOED,
}
LABELLERS: dict[str, tuple[int, Callable[[TextSignals], np.ndarray]]] = {
    **{name: (BAD, predicate) for name, predicate in _SPELLING_LABELLERS.items()},
    "full of symbols": (BAD, lambda s: (s.words >= 4) & (s.having(_SYMBOL) > 0.3)),
    "in capitals": (BAD, lambda s: (s.words >= 4) & (s.having(_INNER_UPPER) > 0.5)),
    "exclaiming": (BAD, lambda s: (s.words >= 4) & (s.having(_SHOUT) > 0.4)),
    "few letters": (
        BAD,
        lambda s: (s.words >= 20) & (s.having(_LOWER | _UPPER) < 0.65),
    ),
    "few plain words": (BAD, lambda s: s.plain() < np.where(s.words >= 20, 0.4, 0.2)),
    "no function words": (
        BAD,
        lambda s: s.is_latin() & (s.words >= 40) & (s.function_words() < 0.05),
    ),
    "no sentences": (
        BAD,
        lambda s: s.is_latin() & (s.words >= 100) & (s.having(_STOP | _SHOUT) < 0.01),
    ),
    "stuttering": (BAD, lambda s: (s.words >= 8) & (s.stuttered > 0.3)),
    "repetitive": (BAD, lambda s: s.repeated > 0.6),
    "plain words": (GOOD, lambda s: (s.plain() > 0.85) & (s.stuttered < 0.1)),
    "varied": (
        GOOD,
        lambda s: (s.words >= 20) & (s.repeated < 0.3) & (s.plain() > 0.6),
    ),
    "sentences": (
        GOOD,
        lambda s: _in_range(s.having(_STOP), 0.02, 0.3)
        & (s.plain() > 0.6)
        & (s.stuttered < 0.1),
    ),
    "function words": (
        GOOD,
        lambda s: _in_range(s.function_words(), 0.15, 0.6) & (s.stuttered < 0.1),
    ),
}
