"""Varint encoding of integer lists as binary columns. Seven data bits per byte reduce shuffle size for small values."""

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import sizes_to_offsets

_MAX_VARINT_BYTES = 9


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode non-negative ``values`` into one binary value per slice between consecutive ``offsets``."""
    sizes = np.searchsorted(128 ** np.arange(1, _MAX_VARINT_BYTES), values, "right") + 1
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1] + _MAX_VARINT_BYTES, np.uint8)
    # Write high-order bytes first, so that writes past the end of a varint are overwritten by subsequent values.
    for byte_idx in reversed(range(sizes.max(initial=0))):
        data[byte_idx:][starts[:-1]] = (values >> 7 * byte_idx).astype(np.uint8) | 128
    data[starts[1:] - 1] &= 127
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack` into one flat integer array, preserving order."""
    data = np.frombuffer(
        b"".join([*packed.to_pylist(), bytes(_MAX_VARINT_BYTES)]), np.uint8
    )
    sizes = np.diff(np.flatnonzero(data[:-_MAX_VARINT_BYTES] < 128), prepend=-1).astype(
        np.uint8
    )
    starts = sizes_to_offsets(sizes)[:-1]
    values = np.zeros(len(sizes), np.int64)
    for byte_idx in range(sizes.max(initial=0)):
        values |= ((data[byte_idx:].take(starts) & 127) * (sizes > byte_idx)).astype(
            np.int64
        ) << 7 * byte_idx
    return values
