"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which every input bit affects every output bit."""
    mixed = values + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        binary_array = texts.cast(pa.large_binary()).fill_null(b"")
        if len(binary_array) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = binary_array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_binary(
        cls, binary_array: pa.Array, dtype: np.typing.DTypeLike
    ) -> RaggedArray:
        """Deserialize the output of :meth:`to_binary`."""
        byte_rows = cls.of_bytes(binary_array)
        return cls(
            byte_rows.values.view(dtype), byte_rows.offsets // np.dtype(dtype).itemsize
        )

    @classmethod
    def of_owned(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices. The values must be sorted by row index."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer or boolean array aligned with ``values``."""
        return np.diff(lengths_to_offsets(addends)[self.offsets])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order. Values must fit in 31 bits."""
        pairs = np.sort(self.owners.astype(np.int64) << 32 | self.values)
        pairs = pairs[is_run_start(pairs)]
        return RaggedArray.of_owned(pairs.astype(np.int32), pairs >> 32, len(self))

    def to_binary(self) -> pa.Array:
        """Serialize to an Arrow binary array with one element per row."""
        offsets_buffer = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )
