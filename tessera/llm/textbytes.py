"""Vectorised work on the joined UTF-8 bytes of many texts: layout, hashes, sliding extremes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd multiplier: it has an inverse modulo 2**64, so no byte is lost from a hash.
MULTIPLIER = 0x9E3779B97F4A7C15


def joined_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column laid end to end, and the n + 1 offsets of its values.

    The column must hold no nulls.
    """
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks)
    width = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    _, offsets, data = array.buffers()
    at = np.frombuffer(offsets, width)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary Arrow column from joined bytes and offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``length`` bytes, built by doubling lengths."""
    power, size = data.astype(np.uint64) + np.uint64(1), 1
    out, have = None, 0
    while True:
        if length & size:
            if out is None:
                out, have = power, size
            else:
                # The shorter, earlier pieces stand in front of the next one.
                tail = power[have:]
                n = min(len(tail), len(out))
                out = out[:n] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + tail[:n]
                have += size
        if size * 2 > length:
            break
        power = power[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + power[size:]
        size *= 2
    return mix(out)


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``extreme`` (np.minimum or np.maximum) over every run of ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = extreme(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return extreme(values[: len(values) - rest], values[rest:]) if rest else values
