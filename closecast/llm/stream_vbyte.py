"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode unsigned 32-bit integers in 1 to 4 bytes.

The data stream stores each integer's significant bytes in little-endian order. Each control byte
stores four 2-bit length codes (byte length minus one), starting at the least significant bits.
Every sequence starts on a new control byte, so sequences can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from closecast.llm.arrays import (
    LOW_BYTE_MASKS,
    from_binary,
    sliding_integers,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)

SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup table from a control byte to the four byte lengths it encodes.
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> SHIFTS & 3) + 1


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence and return its control bytes and data bytes."""
    values = values.astype("<u4")
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    data = values.view(np.uint8).reshape(-1, 4)[
        np.arange(4, dtype=np.uint8) <= codes[:, None]
    ]

    counts = np.diff(offsets)
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    padded_codes = np.zeros(4 * control_offsets[-1], np.uint8)
    padded_codes[_non_padding_mask(counts, control_offsets)] = codes
    control = sum(padded_codes[slot::4] << shift for slot, shift in enumerate(SHIFTS))
    data_offsets = lengths_to_offsets(segment_sums(codes, offsets) + counts)
    return to_binary(control, control_offsets), to_binary(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode sequences of ``counts`` values each into one flat array."""
    control_bytes, control_offsets = from_binary(control)
    data_bytes, data_offsets = from_binary(data)
    if not np.array_equal(np.diff(control_offsets), (counts + 3) // 4):
        raise ValueError("The control bytes do not match the number of values.")
    lengths = LENGTHS.take(control_bytes, axis=0).ravel()[
        _non_padding_mask(counts, control_offsets)
    ]
    value_offsets = lengths_to_offsets(lengths)
    if not np.array_equal(value_offsets[lengths_to_offsets(counts)], data_offsets):
        raise ValueError("The data bytes do not match the control bytes.")
    words = sliding_integers(data_bytes, "<u4").take(value_offsets[:-1])
    return words & LOW_BYTE_MASKS.astype(np.uint32).take(lengths)


def _non_padding_mask(counts: np.ndarray, control_offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is False for the padding slots in each sequence's last control byte."""
    mask = np.ones(4 * control_offsets[-1], bool)
    mask[concat_ranges(4 * control_offsets[:-1] + counts, -counts % 4)] = False
    return mask
