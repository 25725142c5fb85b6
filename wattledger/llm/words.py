"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Unicode scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def word_spans(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and lengths of the runs in ``word_mask``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask > continues_word[:-1])
    lengths = np.flatnonzero(word_mask > continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    chunk_offsets = Ragged(
        8 * concat_ranges(np.ones_like(counts), counts), lengths_to_offsets(counts)
    )
    remaining = np.repeat(lengths[long_idx], counts) - chunk_offsets.values
    chunks = uint64_view[np.repeat(starts[long_idx], counts) + chunk_offsets.values]
    chunks = (
        mix64(chunks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_idx] += chunk_offsets.sums(mix64(chunks), np.uint64)
    return mix64(hashes + lengths.view(np.uint64))


def _hash_words(texts: Ragged, word_mask: np.ndarray) -> Ragged:
    starts, lengths = word_spans(texts, word_mask)
    return Ragged(hash_spans(texts.values, starts.values, lengths), starts.offsets)


def hash_whitespace_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    return _hash_words(data, ~is_space(data.values))


def hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    """Hash each lowercased alphanumeric run. In unspaced scripts, each character is one word."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    data = Ragged.of_bytes(pc.utf8_lower(normalized))
    is_letter = between(data.values, "a", "z") | (data.values > 0x7F)
    return _hash_words(data, is_letter | between(data.values, "0", "9"))


def ngrams(words: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of ``width`` words, in order. Shorter rows produce no n-grams."""
    n_windows = max(0, len(words.values) - width + 1)
    hashes = words.values[:n_windows].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += words.values[shift : shift + n_windows]
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged(
        mix64(hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct n-gram hashes, based on :func:`hash_whitespace_words`.

    A text with fewer than ``width`` words is padded to one shingle; a text with no words has none.
    """
    words = hash_whitespace_words(texts)
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = ngrams(
        Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.keep(is_first_occurrence[:-1])
