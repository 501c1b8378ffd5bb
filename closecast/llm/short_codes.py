"""Int8 scalar quantization of vectors, with guaranteed bounds on their true inner products."""

import math

import numpy as np
import pyarrow as pa

from closecast.llm.arrays import from_binary, to_binary

MAX_QUANTIZED_VALUE = 127

# Each vector's quantization step is 2**(level / 8), with a minimum of 2**-1000.
LEVELS_PER_OCTAVE, LOWEST_LEVEL = 8, -8000

# The norm of the quantization error is stored in units of 1/LOSS_SCALE of its maximum.
LOSS_SCALE = 255


def encode(vectors: np.ndarray) -> pa.Array:
    """Quantize each row to integer multiples of a per-row step size. Rows must be non-zero."""
    n_rows, dimensions = vectors.shape
    log2_steps = np.log2(np.abs(vectors).max(axis=1)) - math.log2(MAX_QUANTIZED_VALUE)
    codes = np.zeros(n_rows, _code_dtype(dimensions))
    codes["level"] = np.maximum(np.ceil(log2_steps * LEVELS_PER_OCTAVE), LOWEST_LEVEL)
    scaled = vectors / _steps(codes)[:, None]
    codes["digits"] = quantized = np.rint(scaled)
    error_ratios = np.linalg.norm(scaled - quantized, axis=1) / (
        math.sqrt(dimensions) / 2
    )
    codes["loss"] = np.minimum(np.ceil(error_ratios * LOSS_SCALE), LOSS_SCALE)
    return to_binary(codes.view(np.uint8), np.arange(n_rows + 1) * codes.itemsize)


class QuantizedVectors:
    """Quantized vectors, unpacked for scoring against queries."""

    def __init__(self, encoded: pa.Array | pa.ChunkedArray, dimensions: int) -> None:
        codes = from_binary(encoded)[0].view(_code_dtype(dimensions))
        self.digits = codes["digits"].copy()
        self.steps = _steps(codes)
        float32_error = MAX_QUANTIZED_VALUE * dimensions**1.5 * 2.0**-21
        self.errors = (
            codes["loss"] * (math.sqrt(dimensions) / 2 / LOSS_SCALE) + float32_error
        )

    def bounds(
        self, query: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the query's inner product with each selected vector.

        By Cauchy-Schwarz, the error is at most the query norm times the quantization error norm.
        """
        query_norm = math.hypot(*query.tolist())
        estimates = np.float32(self.digits.take(indices, axis=0)) @ np.float32(
            query / query_norm
        )
        errors = self.errors.take(indices)
        scales = self.steps.take(indices) * query_norm
        return (estimates - errors) * scales, (estimates + errors) * scales


def _code_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("level", "<i2"), ("loss", "u1"), ("digits", "i1", (dimensions,))])


def _steps(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes["level"] / LEVELS_PER_OCTAVE)
