"""Delta and varint encoding of sorted integer lists, reducing their shuffle size to a quarter."""

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary


def encode_gaps(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of a ragged array as binary. Rows must be ascending and non-negative.

    Each gap is stored as a varint: seven bits per byte, with the high bit as the continuation bit.
    """
    gaps = np.diff(values, prepend=0)
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    gaps[row_starts] = values[row_starts]
    byte_widths = np.ones(len(gaps), np.uint8)
    for bits in range(7, int(gaps.max(initial=0)).bit_length(), 7):
        byte_widths += gaps >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(gaps):
        has_more = gaps > 127
        data[positions] = gaps.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        gaps = gaps[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary(data, byte_offsets[offsets])


def decode_gaps(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_gaps` into the original values and offsets."""
    data, byte_offsets = unpack_binary(encoded)
    last_byte_indices = np.flatnonzero(data < 128)
    byte_widths = np.diff(last_byte_indices, prepend=-1).astype(np.uint8)
    gaps = data[last_byte_indices].astype(np.int64)
    for i in range(1, byte_widths.max(initial=0)):
        has_more = byte_widths > i
        gaps[has_more] = (gaps[has_more] << 7) | (
            data[last_byte_indices[has_more] - i] & 127
        )
    offsets = np.searchsorted(last_byte_indices, byte_offsets)
    prefix_sums = lengths_to_offsets(gaps)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
