"""4-bit scalar quantization of unit vectors, with a distance bound that prunes pairs without false negatives."""

import math

import numpy as np
import pyarrow as pa

from doiweave.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets
from doiweave.llm.multi_index import normalize_rows

_QUANTIZATION_LEVELS = 7
_ZERO_POINT = 8

# Well above the float32 rounding error of a squared distance.
_ROUNDING_TOLERANCE = 1e-3


def encode(
    unit_vectors: np.ndarray, dimensions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each row's packed code and L2 quantization error. Rows must be zero-padded beyond their dimension."""
    levels = np.rint(
        unit_vectors
        * (_QUANTIZATION_LEVELS / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    nibbles = (
        np.pad(levels, [(0, 0), (0, unit_vectors.shape[1] % 2)]) + _ZERO_POINT
    ).astype(np.uint8)
    packed = nibbles[:, 0::2] << 4 | nibbles[:, 1::2]
    n_bytes = (dimensions + 1) // 2
    codes = unflatten_bytes(
        packed[np.arange(packed.shape[1]) < n_bytes[:, None]],
        lengths_to_offsets(n_bytes),
    )
    return codes, np.linalg.norm(normalize_rows(levels) - unit_vectors, axis=1).astype(
        np.float32
    )


def decode(codes: pa.Array) -> np.ndarray:
    """Decode equal-length codes into float32 unit vectors, one per row."""
    packed = flatten_bytes(codes)[0].reshape(len(codes), -1)
    levels = (
        np.dstack([packed >> 4, packed & 15]).reshape(len(codes), -1).astype(np.float32)
        - _ZERO_POINT
    )
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


def may_meet_cosine_threshold(
    left: np.ndarray, right: np.ndarray, error_sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag decoded pairs whose originals could meet the cosine threshold, given their summed quantization errors."""
    return (
        2 - 2 * left @ right.T
        <= (math.sqrt(2 - 2 * threshold) + error_sums) ** 2 + _ROUNDING_TOLERANCE
    )
