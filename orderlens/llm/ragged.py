"""Ragged arrays backed by a flat NumPy array, used by the kernels to represent text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row `i` is `values[offsets[i]:offsets[i + 1]]`; rows cover all `values`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build from the bytes of a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> Ragged:
        """Build from the Unicode code points of a string array. Nulls become empty rows."""
        utf32_bytes = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).fill_null(0)
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build from a numeric list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Return one row per slice of the flat values."""
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def take(self, rows: np.ndarray) -> Ragged:
        return self.slices(self.offsets[rows], self.lengths[rows])

    def joined(self, row_offsets: np.ndarray) -> Ragged:
        """Concatenate rows `row_offsets[i]:row_offsets[i + 1]` into output row `i`."""
        return Ragged(self.values, self.offsets[row_offsets])

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's sorted distinct values and their counts. Values must be below 2**32."""
        keys, counts = np.unique(self.rows << 32 | self.values, return_counts=True)
        return (
            Ragged(
                keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, range(len(self) + 1))
            ),
            counts,
        )

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flat start and end indices for runs of the same non-zero class within each row."""
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def is_duplicate_key(is_run_start: np.ndarray) -> np.ndarray:
    """Flag rows whose key occurs more than once, given the `changes` mask of the sorted keys."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each position."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(MIX_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def slice_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit hash of each `values[start:end]` that depends only on its content.

    Each slice's polynomial hash is computed from prefix sums, then normalised to a common power.
    """
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.add(values, 1, out=prefix_sums[1:], dtype=np.uint64)
    prefix_sums *= powers
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_power = np.uint64(pow(GOLDEN_GAMMA, -len(values), 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )
