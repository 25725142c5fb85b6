"""Tokenizing a batch of texts piece by piece, each distinct piece once.

A text is cut in front of ASCII white space that follows anything but white space, and in front of
punctuation that follows an ASCII letter. What is still long, as in scripts without spaces, is also
cut where a run of letters or digits of any script ends. Tokenizers that split into words first
never join across such places, so the pieces give the tokens of the whole.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattledger.llm.arrays import Ragged, balanced_slices, run_offsets
from wattledger.llm.words import between, is_space

PIECE_BATCH_BYTES = 3 * 1024 * 1024
_CACHE_BYTES = 48 * 1024 * 1024
_LONG_PIECE_BYTES = 256
_CHARS_BETWEEN_CUTS = 48
_PIECES_PER_INPUT = 64
_INPUTS_PER_CALL = 16
# Holds a place where texts are cut, so no piece can contain it.
_PIECE_SEPARATOR = "\0x!"

# The white space of Unicode beyond ASCII.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_BYTES = [
    int.from_bytes(chr(space).encode()) for space in _UNICODE_SPACES
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# The normalizers that treat a Latin letter the same whatever letters stand beside it.
_PER_CHAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PROBE_TEXT = (
    "It's 12 345  o'clock.\n\nOf the\tnew  (café) !\r\n in a  "
    + "漢字12、かな。x2=y;" * 60
)


def _compile_char_class_boundary() -> re.Pattern:
    """Where letters give way to digits or punctuation, or digits to letters or punctuation.

    A character counts only if neither its normal form, nor its lower case, nor a regular expression
    engine with an older Unicode could put it into another class.
    """
    classes = {"L": [], "N": [], "P": []}
    classes["S"] = classes["Z"] = classes["P"]
    for char in map(chr, range(0x10000)):
        forms = char.lower() + unicodedata.normalize("NFC", char)
        kinds = {
            unicodedata.ucd_3_2_0.category(char),
            *map(unicodedata.category, char + forms),
        }
        if len(initials := {kind[0] for kind in kinds}) == 1:
            classes.get(initials.pop(), []).append(ord(char))

    def spell(kind: str) -> str:
        codes = np.array(classes[kind])
        runs = Ragged(codes, run_offsets(codes - np.arange(len(codes))))
        return "".join(rf"\u{run[0]:04x}-\u{run[-1]:04x}" for run in runs)

    letter, digit, other = map(spell, "LNP")
    return re.compile(
        f"(?<=[{letter}])(?=[{digit}{other}])|(?<=[{digit}])(?=[{letter}{other}])"
    )


CHAR_CLASS_BOUNDARY = _compile_char_class_boundary()


def split_into_pieces(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """The bytes of the pieces of all texts, and the offsets of each text among the pieces."""
    data = Ragged.of_bytes(texts)
    spaces = is_space(data.values)
    is_cut = np.zeros(len(spaces) + 1, bool)
    np.greater(spaces[1:], spaces[:-1], out=is_cut[1:-1])

    doubtful = np.flatnonzero(is_cut[1:] & (data.values > 0x7F))
    last, second, third = (
        data.values.take(doubtful - back, mode="clip") for back in range(3)
    )
    two = second.astype(np.int64) << 8 | last
    three = third.astype(np.int64) << 16 | two
    is_cut[1 + doubtful] = ~(
        np.isin(two, _UNICODE_SPACE_BYTES) | np.isin(three, _UNICODE_SPACE_BYTES)
    )

    is_cut[1:-1] |= between(data.values[:-1] | 0x20, "a", "z") & between(
        data.values[1:], "!", "/"
    )
    is_cut[data.offsets] = True
    cuts = np.flatnonzero(is_cut)
    return Ragged(data.values, cuts), np.searchsorted(cuts, data.offsets)


def _find_split_offsets(piece: str, uncut: Sequence[str]) -> Iterator[int]:
    """Byte offsets of changes of class, some dozen characters apart, and in no ``uncut`` string."""
    start = 0
    offset = 0
    earliest = _CHARS_BETWEEN_CUTS
    while change := CHAR_CLASS_BOUNDARY.search(piece, earliest):
        cut = change.start()
        if any(
            text in piece[max(cut + 1 - len(text), 0) : cut - 1 + len(text)]
            for text in uncut
        ):
            earliest = cut + 1
            continue
        offset += len(piece[start:cut].encode())
        yield offset
        start, earliest = cut, cut + _CHARS_BETWEEN_CUTS


class PieceEncoder:
    """Encodes texts with a function from pieces to their ids, in batches of about equal bytes.

    A long text spans several batches. The ids of the pieces seen first, which include all frequent
    ones, are remembered within a fixed amount of memory. ``specials`` are the added tokens.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Ragged],
        batch_bytes: int,
        specials: Sequence[str],
    ):
        self._encode_pieces = encode_pieces
        self._batch_bytes = batch_bytes
        self._specials = specials
        self._known = self._known_ids = pa.chunked_array([], pa.binary())

    def _cut(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """As :func:`cut_pieces`, with the long pieces cut again at changes of class."""
        pieces, offsets = split_into_pieces(texts)
        more = [
            pieces.offsets[number] + cut
            for number in np.flatnonzero(pieces.lengths > _LONG_PIECE_BYTES)
            for cut in _find_split_offsets(str(pieces[number], "utf-8"), self._specials)
        ]
        if not more:
            return pieces, offsets
        cuts = np.insert(pieces.offsets, np.searchsorted(pieces.offsets, more), more)
        return Ragged(pieces.values, cuts), np.searchsorted(
            cuts, pieces.offsets[offsets]
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        places = pc.index_in(self._known, distinct)
        is_new = np.ones(len(distinct), bool)
        is_new[places.drop_null().to_numpy()] = False
        new = distinct.filter(is_new)
        strings = new.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        new_ids = self._encode_pieces(strings).to_bytes()
        ids = pa.concat_arrays(
            [*self._known_ids.filter(places.is_valid()).chunks, new_ids]
        )
        order = np.argsort(
            np.concatenate([places.drop_null().to_numpy(), np.flatnonzero(is_new)])
        )

        if len(new) and self._known.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known = pa.chunked_array([*self._known.chunks, new])
            self._known_ids = pa.chunked_array([*self._known_ids.chunks, new_ids])
        return ids.take(order)

    def _batches(self, pieces: Ragged) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Per batch, the packed ids of its distinct pieces, and which of these each piece is."""
        strings = pieces.to_bytes()
        for batch in balanced_slices(pieces.offsets, self._batch_bytes):
            coded = strings[batch].dictionary_encode()
            yield self._ids_of(coded.dictionary), coded.indices

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text. No text's ids are ever put together."""
        pieces, offsets = self._cut(texts)
        sizes = [
            pc.binary_length(ids).take(which) for ids, which in self._batches(pieces)
        ]
        sizes = pa.chunked_array(sizes, pa.int32()).to_numpy()
        return Ragged(sizes, offsets).sums(sizes) // 4

    def encode(self, texts: pa.Array) -> Ragged:
        """The 32-bit token ids of each text."""
        pieces, offsets = self._cut(texts)
        packed = [ids.take(which) for ids, which in self._batches(pieces)]
        ids = Ragged.of_bytes(pa.chunked_array(packed, pa.binary()), np.int32)
        return Ragged(ids.values, ids.offsets[offsets])


def _build_normalized_char_map(tokenizer: Tokenizer, spec: dict) -> dict[str, str]:
    """How the model gets to see each Latin letter of a word, and white space in front of one.

    Characters at which the tokenizer splits are left out. So are all, if a word could be more to
    it than its letters one by one.
    """

    def words(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if spec["normalizer"] else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    normalizer = spec["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    characters = {*_LATIN_LETTERS, *" \n"}
    if (
        not spec["pre_tokenizer"]
        or any(step not in _PER_CHAR_NORMALIZERS for step in steps)
        or any(
            characters.issuperset(token["content"]) for token in spec["added_tokens"]
        )
        or words("a") != ["a"]
    ):
        return {}
    letters = {char: words(f"a{char}a") for char in _LATIN_LETTERS}
    letters = {
        char: found[0][1:-1] for char, found in letters.items() if len(found) == 1
    }
    spaces = {
        char: found[0][:-1] for char in " \n" if len(found := words(f"{char}a")) == 1
    }
    return (
        letters | spaces
        if words("".join(letters)) == ["".join(letters.values())]
        else {}
    )


def _encode_pieces_separately(tokenizer: Tokenizer, pieces: list[str]) -> Ragged:
    """The ids of each piece. An input costs much, so many go in as one, each with an end token."""
    inputs = (
        _PIECE_SEPARATOR.join([*some, ""])
        for some in batched(pieces, _PIECES_PER_INPUT)
    )
    encoded = (
        encoding.ids
        for call in batched(inputs, _INPUTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(call, add_special_tokens=False)
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    ends = np.flatnonzero(ids == tokenizer.token_to_id(_PIECE_SEPARATOR))
    return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(pieces))))


def library_encoder(
    definition: str, batch_bytes: int = PIECE_BATCH_BYTES
) -> PieceEncoder:
    """An encoder that calls the ``tokenizers`` library, adding, cutting and padding nothing.

    Normalizing and splitting take most of the library's time, so a piece that is one plain word
    goes straight to its model.
    """
    # A task has one core, and each of the library's threads would hold memory of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = list(map(str, tokenizer.get_added_tokens_decoder().values()))
    probe = _PROBE_TEXT + " ".join(specials)
    uncut = tokenizer.encode(probe, add_special_tokens=False).ids

    spellings = _build_normalized_char_map(tokenizer, json.loads(definition))
    spaces, letters = (
        list(filter(is_kind, spellings)) for is_kind in (str.isspace, str.isalpha)
    )
    plain_word = re.compile(
        f"(?:{'|'.join(spaces)})?[{''.join(letters)}]+" if letters else "(?!)"
    )
    model = Tokenizer(tokenizer.model)
    table = str.maketrans(spellings)
    for each in (tokenizer, model):
        each.add_special_tokens([_PIECE_SEPARATOR])

    def encode_pieces(pieces: list[str]) -> Ragged:
        is_plain = np.fromiter(map(bool, map(plain_word.fullmatch, pieces)), bool)
        words = [piece.translate(table) for piece in compress(pieces, is_plain)]
        others = list(compress(pieces, ~is_plain))
        ids = Ragged.concatenate(
            [
                _encode_pieces_separately(tokenizer, others),
                _encode_pieces_separately(model, words),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    encoder = PieceEncoder(encode_pieces, batch_bytes, specials)
    if encoder.encode(pa.array([probe]))[0].tolist() != uncut:
        raise ValueError(
            "This tokenizer gives other tokens when a text is cut between words"
        )
    return encoder


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """The text of a ``tokenizers`` file, after a trial that it can be applied piece by piece."""
    definition = Path(tokenizer_path).read_text("utf-8")
    library_encoder(definition)
    return definition
