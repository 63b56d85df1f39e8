"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from orderlens.llm.ragged import changes, is_duplicate_key, run_start_indices

INITIAL_GRAM = 8


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted on the first `depth` bytes, and bucket pointers.

    A suffix's pointer is the start index of its bucket in the suffix array. Two suffixes of at
    least `depth` bytes share a pointer if and only if their first `depth` bytes are equal.

    Suffixes are initially bucketed by q-gram. Each bucket with multiple suffixes is then sorted by
    the pointers at a later offset and split where they differ. Each iteration reads the pointers
    updated by the previous one, doubling the sorted depth. Singleton buckets are skipped.
    """
    size = len(data)
    sorted_depth = min(INITIAL_GRAM, depth)
    padded = np.concatenate([data, np.zeros(INITIAL_GRAM, np.uint8)])
    qgrams = np.ndarray(size, ">u8", padded, strides=1) >> np.uint64(
        8 * (INITIAL_GRAM - sorted_depth)
    )
    suffixes, positions = np.arange(size), np.arange(size)
    pointers = np.full(size + depth, -1)

    def refine_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at `positions` by `keys` and return the positions still tied."""
        order = np.argsort(keys)
        suffixes[positions] = active_suffixes = suffixes[positions[order]]
        is_bucket_start = changes(keys[order])
        pointers[active_suffixes] = positions[run_start_indices(is_bucket_start)]
        return positions[is_duplicate_key(is_bucket_start)]

    positions = refine_buckets(positions, qgrams)
    while sorted_depth < depth and len(positions):
        offset, active_suffixes = (
            min(sorted_depth, depth - sorted_depth),
            suffixes[positions],
        )
        positions = refine_buckets(
            positions,
            pointers[active_suffixes] * (size + 1) + pointers[active_suffixes + offset],
        )
        sorted_depth += offset
    return suffixes, pointers[:size]
