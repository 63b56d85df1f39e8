"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 15
BITS = 4
GRID_DEVIATIONS = 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given its coordinates along axis 0.

    The coordinates are reflected and swapped from the coarsest level down, their bits are
    interleaved, and the result is decoded as a Gray code (Skilling, 2004).
    """
    axes = cells.astype(np.int16)
    for level in range(bits - 1, 0, -1):
        low_mask = np.int16((1 << level) - 1)
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def project_to_sphere(
    matrix: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors, reducing maximum inner product search to nearest neighbour search.

    Queries are normalised. Candidates are divided by `max_norm`. One extra component is appended
    to bring each vector to unit length.
    """
    norms = np.linalg.norm(matrix, axis=1)
    scales = np.where(is_query, norms, max_norm)
    extra_component = np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
    return np.column_stack([matrix / scales[:, None], extra_component])


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with a projection onto `AXES` directions and a randomly shifted grid."""

    directions: np.ndarray
    origins: np.ndarray
    longest: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_curves: int, seed: int
    ) -> Curves:
        """Centre and scale each grid on a sample of the candidates."""
        rng = np.random.default_rng(seed)
        points = project_to_sphere(sample, np.zeros(len(sample), bool), max_norm)
        dim = points.shape[1]
        bases = np.linalg.qr(rng.normal(size=(num_curves, max(dim, AXES), AXES))).Q[
            :, :dim
        ]
        directions = bases.transpose(2, 0, 1)
        stddevs = (directions @ points.T).std(axis=2, keepdims=True)
        directions = (
            directions * (1 << BITS) / (GRID_DEVIATIONS * np.maximum(stddevs, 1e-9))
        )
        centres = (directions @ points.mean(axis=0))[:, :, None]
        shifts = rng.uniform(-0.5, 0.5, centres.shape)
        return cls(directions, centres - (1 << BITS) / 2 + shifts, max_norm)

    @property
    def width(self) -> int:
        return self.directions.shape[2] - 1

    def keys(self, matrix: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return Hilbert keys by curve and row, clipping points outside a grid to its edge."""
        coordinates = (
            self.directions @ project_to_sphere(matrix, is_query, self.longest).T
            - self.origins
        )
        return hilbert_keys(np.clip(coordinates, 0, (1 << BITS) - 1), BITS)
