"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy."""

import json
import re
import sys
from functools import cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from wattledger.llm.arrays import (
    Ragged,
    balanced_slices,
    find_sorted,
    lengths_to_offsets,
    run_offsets,
    text_slices,
)
from wattledger.llm.pieces import PIECE_BATCH_BYTES, PieceEncoder, split_into_pieces
from wattledger.llm.tasks import WorkerSingleton

_NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else a placeholder from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte) if is_visible[byte] else next(placeholders) for byte in range(256)
    ]


@cache
def _word_pattern() -> str:
    """Return the byte-level pre-tokenization regex that splits text into words.

    Character classes are expanded to the code point ranges used by the ``tokenizers`` library,
    since regex engines differ in their Unicode version.
    """
    characters = map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    chunks = list(map("".join, batched(characters, 4096)))

    def expand_char_class(char_class: str) -> str:
        remove_nonmatching = normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str
        matching_chars = "".join(map(remove_nonmatching, chunks))
        code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.int32)
        runs = Ragged(
            code_points, run_offsets(code_points - np.arange(len(code_points)))
        )
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letter, digit, space = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    words = f" ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    return f"'s|'t|'re|'ve|'m|'ll|'d|{words}|[{space}]+(?![^{space}])|[{space}]+"


def _read_vocabulary(tokenizer_path: str) -> dict:
    """Load a ``tokenizers`` JSON file and validate that it uses only plain byte-level BPE."""
    spec = json.loads(Path(tokenizer_path).read_text("utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    specials = pa.array(
        [token["content"] for token in spec["added_tokens"]], pa.string()
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or len(split_into_pieces(specials)[0]) != len(specials)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return spec


def _build_merge_table(model: dict) -> np.ndarray:
    """Return the left, right and merged token ids of every merge, ordered by rank."""
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    merges = np.array(merges, np.int32).reshape(-1, 3)
    creation_ranks = np.full(max(vocab.values()) + 1, -1)
    ranks = np.arange(len(merges))
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError("A merge ranks before one that makes its parts")
    return merges


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _seams(merges: np.ndarray) -> np.ndarray:
    """Return the sorted keys of the adjacent byte pairs that are joined by some merge."""
    first_byte, last_byte, byte_pairs = {}, {}, []
    for left, right, merged in merges.tolist():
        first_byte[merged], last_byte[merged] = first_byte.get(
            left, left
        ), last_byte.get(right, right)
        byte_pairs.append((last_byte.get(left, left), first_byte.get(right, right)))
    return np.unique(_pair_keys(*np.array(byte_pairs, np.int64).reshape(-1, 2).T))


class BpeMerger:
    """Applies a merge table to a batch of words whose symbols are stored in one flat array."""

    def __init__(self, merges: np.ndarray):
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._merged = merges[:, 2]
        self._seams = _seams(merges)

    def _rank_pairs(
        self, words: Ragged, ranks: np.ndarray, positions: np.ndarray
    ) -> None:
        """Update ``ranks`` in place for the pairs starting at ``positions``. Pairs never span words."""
        next_symbols = words.values.take(positions + 1, mode="clip")
        key_idx, found = find_sorted(
            self._keys, _pair_keys(words.values[positions], next_symbols)
        )
        ranks[positions] = _NO_MERGE
        ranks[positions[found]] = self._ranks[key_idx[found]]
        ranks[words.offsets[1:] - 1] = _NO_MERGE

    def apply(self, words: Ragged) -> Ragged:
        """Apply the BPE merges to words of byte symbols.

        Words are first split at boundaries that no merge can cross, since a very long word would
        otherwise need a pass over all its symbols for nearly every rank.
        """
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~find_sorted(
            self._seams, _pair_keys(words.values[:-1], words.values[1:])
        )[1]
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged = self._merge(Ragged(words.values, boundaries))
        return Ragged(
            merged.values, merged.offsets[np.searchsorted(boundaries, words.offsets)]
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Apply merges to non-empty words. Each pass merges the lowest-ranked pair in every word."""
        ranks = np.empty(len(words.values), np.int32)
        self._rank_pairs(words, ranks, np.arange(len(ranks)))
        word_ids = np.arange(len(words))
        finished = [words.take(word_ids[:0])]
        finished_ids = [word_ids[:0]]
        while len(word_ids):
            min_ranks = np.minimum.reduceat(ranks, words.offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            finished.append(words.take(np.flatnonzero(~can_merge)))
            finished_ids.append(word_ids[~can_merge])

            keep_mask = np.repeat(can_merge, words.lengths)
            positions = _select_non_overlapping_pairs(
                keep_mask & (ranks == np.repeat(min_ranks, words.lengths))
            )
            symbols = words.values.copy()
            is_merged = np.zeros(len(ranks), bool)
            symbols[positions], is_merged[positions] = (
                self._merged[ranks[positions]],
                True,
            )
            keep_mask[positions + 1] = False

            words = Ragged(
                symbols[keep_mask], lengths_to_offsets(words.sums(keep_mask)[can_merge])
            )
            word_ids = word_ids[can_merge]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(is_merged[keep_mask])
            self._rank_pairs(
                words, ranks, np.concatenate([positions, positions[positions > 0] - 1])
            )
        return Ragged.concatenate(finished).take(
            np.argsort(np.concatenate(finished_ids))
        )


def _select_non_overlapping_pairs(is_pair_start: np.ndarray) -> np.ndarray:
    """Return the positions to merge: in a run like ``aaaa``, every other pair from the left."""
    positions = np.flatnonzero(is_pair_start)
    offsets = run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[offsets[:-1]], np.diff(offsets))) % 2 == 0
    ]


class _BatchEncoder:
    """Caches the last encoded batch, since Spark re-evaluates a UDF for each function consuming it."""

    def __init__(self, pieces: PieceEncoder):
        self._pieces = pieces
        self._texts = None
        self._ids = None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._texts is None or not texts.equals(self._texts):
            slices = text_slices(texts, PIECE_BATCH_BYTES)
            ids = Ragged.concatenate(
                [self._pieces.encode(texts[row_slice]) for row_slice in slices]
            )
            self._texts, self._ids = texts, ids.to_lists()
        return self._ids


def _get_encoder(
    byte_ids: np.ndarray,
    merges: np.ndarray,
    specials: dict[str, int],
    word_pattern: str,
) -> _BatchEncoder:
    merger = BpeMerger(merges)
    find_words = re.compile(word_pattern).findall
    special_pattern = "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
    split_specials = re.compile(f"({special_pattern or '(?!)'})").split
    special_texts = pa.array(list(specials), pa.string())
    special_ids = np.array(list(specials.values()), np.int32)

    def encode_pieces(pieces: list[str]) -> Ragged:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in split_specials(piece):
                words += [part] if part in specials else find_words(part)
            piece_offsets.append(len(words))
        words = pa.array(words, pa.string()).dictionary_encode()
        word_bytes = Ragged.of_bytes(words.dictionary)
        special_idx = (
            pc.index_in(words.dictionary, special_texts).fill_null(-1).to_numpy()
        )
        special_starts = word_bytes.offsets[:-1][special_idx >= 0]
        symbols = byte_ids[word_bytes.values]
        keep_mask = np.repeat(special_idx < 0, word_bytes.lengths)
        symbols[special_starts], keep_mask[special_starts] = (
            special_ids[special_idx[special_idx >= 0]],
            True,
        )
        ids = merger.apply(Ragged(symbols, word_bytes.offsets).keep(keep_mask))
        ids = ids.take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[piece_offsets])

    return _BatchEncoder(PieceEncoder(encode_pieces, PIECE_BATCH_BYTES, list(specials)))


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, matching the ``tokenizers`` library.

    No extra tokens, truncation or padding are applied; a special token within a text maps to its
    single id. Null and empty texts produce an empty array. All rows, including duplicates, and all
    columns are preserved, except that an existing ``ids_col`` is overwritten. No shuffle is
    required. For small executors, see :func:`wattledger.llm.tasks.limit_arrow_batches`.
    """
    spec = _read_vocabulary(tokenizer_path)
    byte_ids = np.array(
        [spec["model"]["vocab"][char] for char in _byte_alphabet()], np.int32
    )
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    merges = _build_merge_table(spec["model"])
    encoder = WorkerSingleton(
        docs.sparkSession, _get_encoder, byte_ids, merges, specials, _word_pattern()
    )

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.get().encode(texts)

    return docs.withColumn(ids_col, encode(text_col))


def _token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes of each token id, followed by an empty entry used for all unknown ids."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = np.minimum(
        id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
    )
    tokens = Ragged.of_bytes(token_bytes.take(ids))
    texts = Ragged(tokens.values, tokens.offsets[Ragged.of_lists(id_lists).offsets])
    return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


def bpe_decode(
    tokens: DataFrame,
    tokenizer_path: str,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array decodes to an
    empty string. All rows and columns are preserved, except that an existing ``text_col`` is
    overwritten.
    """
    token_bytes = WorkerSingleton(
        tokens.sparkSession, pa.array, _token_bytes(_read_vocabulary(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = balanced_slices(
            Ragged.of_lists(id_lists).offsets, PIECE_BATCH_BYTES // 4
        )
        return pa.concat_arrays(
            [_decode(token_bytes.get(), id_lists[row_slice]) for row_slice in slices]
        )

    return tokens.withColumn(text_col, decode(F.col(ids_col).cast("array<int>")))
