"""Quantised sketches of unit vectors, an eighth of their size, for pruning dissimilar pairs.

A sketch stores four bits per component, followed by a one-byte error bound on the distance between the vector and
its quantised direction. By the triangle inequality, the distance between two vectors is at least the distance between
their sketches minus both error bounds, so filtering by sketch has no false negatives.
"""

import math

import numpy as np

# Components are quantised to integers from -7 to 7.
_QUANTIZATION_LEVELS = 7

# The distance between unit vectors is at most 2, which fits in one byte at this step size.
_ERROR_BOUND_STEP = 1 / 127
_ROUNDING_MARGIN = 1e-6


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sketch(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantise each unit vector into a row of bytes."""
    padded = np.pad(unit_vectors, [(0, 0), (0, unit_vectors.shape[1] % 2)])
    quantised = np.rint(
        padded * _QUANTIZATION_LEVELS / np.abs(padded).max(axis=1, keepdims=True)
    )
    error_bounds = (
        np.linalg.norm(padded - _l2_normalise(quantised), axis=1) + _ROUNDING_MARGIN
    )
    high_nibbles, low_nibbles = np.hsplit(quantised + _QUANTIZATION_LEVELS, 2)
    return np.column_stack(
        [16 * high_nibbles + low_nibbles, np.ceil(error_bounds / _ERROR_BOUND_STEP)]
    ).astype(np.uint8)


def may_reach_cosine_threshold(
    sketches: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a pairwise mask that is false only where cosine similarity is guaranteed to be below ``threshold``."""
    directions = _l2_normalise(
        np.hstack(np.divmod(sketches[:, :-1], 16)) - float(_QUANTIZATION_LEVELS)
    )
    radii = sketches[:, -1] * _ERROR_BOUND_STEP + math.sqrt(2 - 2 * threshold) / 2
    # Evaluate 2 - 2 x.y <= (r + s)^2 as a single matrix product.
    augmented = np.column_stack([directions, radii])
    offsets = (1 - radii**2) / 2
    return (
        augmented[left_indices] @ augmented[right_indices].T - offsets[right_indices]
        >= offsets[left_indices, None]
    )
