"""Word shingles, circulant MinHash signatures (Li and Li, 2022) and exact Jaccard comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    changes,
    mix64,
    concat_ranges,
    slice_hashes,
)

CELLS = 1 << 16
MAX_BAND_ROWS = 16


def _words(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the ASCII-lower-cased bytes and word start/end offsets."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    is_space = (data.values == 0x20) | ((data.values >= 0x09) & (data.values <= 0x0D))
    return data, *data.runs(~is_space)


def _shingle_counts(words: Ragged, size: int) -> np.ndarray:
    return np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)


def _shingle_columns(words: Ragged, size: int) -> Iterator[np.ndarray]:
    """Yield the first, second, ... word of every shingle, zero-padding short texts."""
    counts = _shingle_counts(words, size)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    for offset in range(size):
        yield words.values.take(starts + offset, mode="clip") * (starts + offset < ends)


def shingle_hashes(texts: pa.Array, size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    data, starts, ends = _words(texts)
    words = Ragged(
        slice_hashes(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )
    hashes = np.uint64(0)
    for column in _shingle_columns(words, size):
        hashes = hashes * np.uint64(GOLDEN_GAMMA) + column
    shingles = Ragged.of_lengths(mix64(hashes), _shingle_counts(words, size))
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(changes(shingles.rows, shingles.values))


def shingle_numbers(texts: pa.Array, size: int) -> Ragged:
    """Dictionary-encode each text's distinct shingles as collision-free, batch-local ids."""
    data, starts, ends = _words(texts)
    encoded = data.slices(starts, ends - starts).to_binary().dictionary_encode()
    words = Ragged(
        encoded.indices.to_numpy() + 1, np.searchsorted(starts, data.offsets)
    )
    shingles, *remaining_columns = _shingle_columns(words, size)
    for column in remaining_columns:
        packed_ids = pa.array(shingles.astype(np.int64) << 32 | column)
        shingles = packed_ids.dictionary_encode().indices.to_numpy()
    return Ragged.of_lengths(shingles, _shingle_counts(words, size)).tally()[0]


class CirculantMinHash:
    """MinHash that derives the whole signature from two permutations of `CELLS` hash cells.

    The first shuffles the cells. The second, shifted circularly by k, ranks them for coordinate k.
    Each coordinate is the smallest full shingle hash in the lowest-ranked cell, so the probability
    that two sets agree on it is exactly their Jaccard similarity, whatever the number of cells.

    The number of LSH bands is chosen so that a pair at `threshold` has a false negative probability
    of at most `miss_rate`.
    """

    def __init__(self, threshold: float, miss_rate: float, seed: int):
        valid_band_sizes = [
            rows for rows in range(1, MAX_BAND_ROWS + 1) if threshold**rows >= 0.3
        ]
        self.band_rows = max(valid_band_sizes, default=1)
        band_miss_rate = max(1 - threshold**self.band_rows, miss_rate)
        self.bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        rng = np.random.default_rng(seed)
        self.scatter, self.order = (
            rng.permutation(CELLS).astype(np.uint16) for _ in range(2)
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature per sorted set of hashes; an empty set gets all zeros."""
        shifts = np.arange(self.bands * self.band_rows)
        shifted_ranks = sliding_window_view(
            np.append(self.order, self.order[shifts]), len(shifts)
        )
        inv_scatter = _invert_permutation(self.scatter)
        inv_order = _invert_permutation(self.order)
        signatures = np.zeros((len(sets), len(shifts)), np.uint64)
        cells = sets.with_values(self.scatter[(sets.values >> 48).astype(np.intp)])
        cells = cells.where(changes(cells.rows, cells.values))
        for row in np.flatnonzero(sets.lengths):
            min_ranks = shifted_ranks[cells[row]].min(axis=0)
            min_cells = inv_scatter[(inv_order[min_ranks] - shifts) % CELLS].astype(
                np.uint64
            )
            signatures[row] = sets[row][np.searchsorted(sets[row], min_cells << 48)]
        return signatures

    def band_keys(self, sets: Ragged) -> Ragged:
        """Return one LSH bucket key per band for each set."""
        bands = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(keys + bands[:, :, row])
        return Ragged.of_lengths(
            keys.ravel().view(np.int64), np.full(len(sets), self.bands)
        )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.intp)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


class JaccardLinker:
    """Exact Jaccard comparison of the non-empty texts in one batch."""

    def __init__(self, texts: pa.Array, size: int, threshold: Fraction):
        self.sets = shingle_numbers(texts, size)
        self.threshold = threshold
        self.marked = np.zeros(self.sets.values.max(initial=0) + 1, bool)

    def similar(self, row: int, row_slice: slice) -> np.ndarray:
        """Return a mask of the rows in `row_slice` that meet the Jaccard threshold with `row`."""
        offsets = self.sets.offsets[row_slice.start : row_slice.stop + 1]
        shingles = self.sets[row]
        self.marked[shingles] = True
        is_shared = self.marked[self.sets.values[offsets[0] : offsets[-1]]]
        self.marked[shingles] = False
        intersection = np.add.reduceat(
            is_shared, offsets[:-1] - offsets[0], dtype=np.int64
        )
        union = np.diff(offsets) + len(shingles) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def links(
        self, row_slice: slice, groups: np.ndarray, is_probe: np.ndarray
    ) -> Iterator[tuple]:
        """Yield spanning forest edges joining each probe's group to the groups of similar rows."""
        groups = groups[row_slice].copy()
        for row in np.flatnonzero(is_probe[row_slice]):
            if (groups == groups[row]).all():
                return
            min_group, *other_groups = np.unique(
                groups[self.similar(row_slice.start + row, row_slice)]
            ).tolist()
            if other_groups:
                groups[np.isin(groups, other_groups)] = min_group
                yield from ((min_group, group) for group in other_groups)
