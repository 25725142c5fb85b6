"""Ragged arrays backed by flat NumPy buffers, for vectorized processing of whole batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 1024 * 1024
# For operations that hold many per-word arrays in memory.
SMALL_BATCH_BYTES = 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys``, returning each target's index and whether it was found."""
    if not len(keys):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets


def balanced_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Return row slices of similar size, each at most ``limit`` plus the size of its last row."""
    num_slices = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(
        offsets, np.arange(num_slices) * offsets[-1] // num_slices
    )
    boundaries = np.unique(np.append(boundaries, len(offsets) - 1)).tolist()
    return map(slice, boundaries, boundaries[1:])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View the bytes of a string or binary array as ``dtype``. Nulls become empty rows."""
        strings = _combine_chunks(strings).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        lists = _combine_chunks(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def concatenate(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, data: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Return the per-row sums of ``data``, which must be aligned with ``values``."""
        sums = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            data, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of ``texts`` of similar byte size, to bound the memory used per slice."""
    return balanced_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), limit
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch],
    most_rows: int = 1 << 16,
    limit: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches by row count and by the byte size of their ``text`` column."""
    for batch in batches:
        for start in range(0, len(batch), most_rows):
            chunk = batch[start : start + most_rows]
            yield from (
                chunk[row_slice] for row_slice in text_slices(chunk["text"], limit)
            )
