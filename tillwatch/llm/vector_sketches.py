"""4-bit scalar quantization of unit vectors, with an upper bound on each vector's quantization error."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwatch.llm.texts import TextArray

# Components are quantized to integers in [-7, 7]; each vector's largest-magnitude component maps to -7 or 7.
_MAX_QUANTIZATION_LEVEL = 7
# Covers the rounding of the error bound itself to single precision.
_ERROR_MARGIN = 1e-6


def quantize_vectors(vectors: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return each unit vector as packed bytes, and an upper bound on its L2 error after :func:`dequantize_vectors`."""
    levels = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _MAX_QUANTIZATION_LEVEL
    )
    error_bounds = (
        np.linalg.norm(vectors - _l2_normalize(levels), axis=1) + _ERROR_MARGIN
    )
    nibbles = (
        np.pad(levels, [(0, 0), (0, levels.shape[1] % 2)]) + _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    packed = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
    offsets = np.arange(len(packed) + 1) * packed.shape[1]
    return TextArray(packed.ravel(), offsets).to_arrow(), pa.array(
        error_bounds.astype(np.float32)
    )


def dequantize_vectors(sketches: pa.Array) -> np.ndarray:
    """Reconstruct unit vectors from sketches of equal dimension. Odd-length vectors are padded with a zero."""
    packed = TextArray.of(sketches).data
    return _l2_normalize(
        np.stack([packed >> 4, packed & 15], axis=1).reshape(len(sketches), -1)
        - float(_MAX_QUANTIZATION_LEVEL)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
