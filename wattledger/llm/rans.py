"""Block compression of token ids with static rANS (range asymmetric numeral systems; Duda, 2013).

Token ``i`` of a block is assigned to lane ``i % lanes``. All lanes advance in lockstep and share
one interleaved stream of 32-bit words (Giesen, 2014), so each step is a few vectorized operations.
The block layout is as follows, with all integers little-endian:

    header      magic, CRC-32 of the frequency table, CRC-32 of the token ids, and the document,
                lane and word counts
    documents   per document: id (8 bytes), id validity flag (1), token count (4)
    states      the initial 64-bit decoder state of each lane
    words       the interleaved stream
    checksum    CRC-32 of all the above
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import Ragged, lengths_to_offsets

_SCALE_BITS = 20
_STATE_LOWER_BOUND = 1 << 31
_TOKENS_PER_LANE = 512
_MAGIC = b"RAN1"
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that are each at least 1 and sum to the coder's range."""
    spare_slots = (1 << _SCALE_BITS) - len(counts)
    if spare_slots < 0:
        raise ValueError(
            f"A frequency table holds at most {1 << _SCALE_BITS} different ids"
        )
    boundaries = np.floor(
        lengths_to_offsets(counts) / max(1, counts.sum()) * spare_slots
    )
    return 1 + np.diff(boundaries).astype(np.int64)


class BlockCoder:
    """Encodes and decodes blocks using a fixed table of ascending ``ids`` and ``frequencies``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self._table_crc = zlib.crc32(np.concatenate([ids, frequencies]).astype("<u4"))
        self._frequency, self._first_slot = np.zeros(
            (2, ids.max(initial=0) + 1), np.uint64
        )
        self._frequency[ids], self._first_slot[ids] = (
            frequencies,
            lengths_to_offsets(frequencies)[:-1],
        )
        self._id_at = np.repeat(ids.astype("<u4"), frequencies)

    def _encode_lanes(
        self, ids: np.ndarray, n_lanes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes].astype(np.intp)
            state = states[: len(step_ids)]
            frequency = self._frequency[step_ids]
            renorm_lanes = np.flatnonzero(state >> (63 - _SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _SCALE_BITS) + remainder + self._first_slot[step_ids]
            )
        return states, np.concatenate(words[::-1])

    def _decode_lanes(
        self, states: np.ndarray, words: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        ids, words_read = np.empty(n_tokens, "<u4"), 0
        for start in range(0, n_tokens, len(states)):
            state = states[: n_tokens - start]
            slot = state & (1 << _SCALE_BITS) - 1
            step_ids = ids[start : start + len(state)] = self._id_at[
                slot.view(np.int64)
            ]
            step_ids = step_ids.astype(np.intp)
            remainder = slot - self._first_slot[step_ids]
            state[:] = (state >> _SCALE_BITS) * self._frequency[step_ids] + remainder
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return ids

    def encode(self, doc_ids: pa.Array, tokens: Ragged) -> bytes:
        """Encode complete documents into a single block."""
        documents = np.empty(len(tokens), _DOCUMENT_DTYPE)
        documents["id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        documents["n_tokens"] = tokens.lengths
        ids = tokens.values.astype("<u4")
        states, words = self._encode_lanes(ids, 1 + len(ids) // _TOKENS_PER_LANE)
        sections = (documents, states, words)
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self._table_crc,
            zlib.crc32(ids),
            *map(len, sections),
        )
        body = b"".join([header, *(section.tobytes() for section in sections)])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def decode(self, block: bytes) -> tuple[pa.Array, Ragged]:
        """Decode a block into document ids and token ids, verifying its checksums."""
        body = block[:-4]
        checksum = int.from_bytes(block[-4:], "little")
        if not block.startswith(_MAGIC) or zlib.crc32(body) != checksum:
            raise CorruptBlockError("The bytes of a block do not match their checksum")
        _, table_crc, ids_crc, n_documents, n_lanes, n_words = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if table_crc != self._table_crc:
            raise CorruptBlockError("A block was written with another frequency table")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
        states = np.frombuffer(
            body, "<u8", n_lanes, _HEADER_BYTES + documents.nbytes
        ).copy()
        words = np.frombuffer(body, "<u4", n_words, len(body) - 4 * n_words).copy()
        offsets = lengths_to_offsets(documents["n_tokens"])
        ids = self._decode_lanes(states, words, offsets[-1])
        if zlib.crc32(ids) != ids_crc:
            raise CorruptBlockError("The decoded ids do not match their checksum")
        return pa.array(documents["id"].copy(), mask=~documents["has_id"]), Ragged(
            ids, offsets
        )
