"""Randomly shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

AXES = 10
BITS_PER_AXIS = 6
# Extra grid width, as a fraction of the data range, that leaves room for the random shift.
_RANGE_MARGIN = 0.5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits

    keys, parity = np.zeros((2, len(coords)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


def project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray | bool, max_norm: float | None
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product search to nearest neighbour search.

    See Neyshabur and Srebro, "On symmetric and asymmetric LSHs for inner product search", 2015. If ``max_norm`` is
    None, every vector is normalised, so only its direction matters.
    """
    with np.errstate(all="ignore"):
        norms = np.linalg.norm(vectors, axis=1)
        scaled = (
            vectors
            / (norms if max_norm is None else np.where(is_query, norms, max_norm))[
                :, None
            ]
        )
    scaled = np.nan_to_num(scaled, posinf=0, neginf=0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
    )


@dataclass(frozen=True)
class Curve:
    """Maps vectors to Hilbert keys.

    Applies :func:`project_to_unit_sphere` and a random projection, then spreads the points evenly over a shifted grid.
    """

    max_norm: float | None
    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float | None, rng: np.random.Generator
    ) -> "Curve":
        points = project_to_unit_sphere(sample, False, max_norm)
        projection = np.linalg.qr(rng.standard_normal((points.shape[1], AXES)))[0]
        projection /= np.maximum((points @ projection).std(axis=0), 1e-6)
        shift = rng.uniform(0, _RANGE_MARGIN, projection.shape[1])
        return cls(max_norm, projection, (points @ projection).mean(axis=0), shift)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        standardised = (
            project_to_unit_sphere(vectors, is_query, self.max_norm) @ self.projection
            - self.centre
        )
        # Approximate the standard normal CDF.
        cdf = (1 + np.tanh(0.85 * standardised)) / 2
        return hilbert_keys(
            (cdf + self.shift) / (1 + _RANGE_MARGIN) * (1 << BITS_PER_AXIS),
            BITS_PER_AXIS,
        )
