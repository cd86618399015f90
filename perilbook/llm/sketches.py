"""Int8 scalar quantization of vectors, with a bound on the angular error."""

import math

import numpy as np
import pyarrow as pa

_QUANTIZATION_LEVELS = 127


def sketch(vectors: np.ndarray) -> pa.Array:
    """Quantize each row to int8, scaling by its maximum absolute value. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True) * _QUANTIZATION_LEVELS
    quantized = pa.FixedSizeListArray.from_arrays(
        np.rint(scaled).astype(np.int8).ravel(), len(scaled.T)
    )
    return quantized.cast(pa.list_(pa.int8()))


def least_sketch_cosine(cosine: float, size: int) -> float:
    """Return a lower bound on the sketch cosine of two vectors whose cosine is at least ``cosine``.

    Rounding changes each of the ``size`` components by at most half a quantization level, and the
    scaled vector's norm is at least its largest component. This bounds each vector's angular error.
    """
    relative_error = math.sqrt(size) / 2 / _QUANTIZATION_LEVELS
    max_angle = math.acos(np.clip(cosine, -1, 1)) + 2 * math.asin(
        min(relative_error, 1)
    )
    return math.cos(max_angle) if max_angle < math.pi else -math.inf
