"""Varint encoding of non-negative integer sequences as Arrow binary arrays (7 bits per byte)."""

import numpy as np
import pyarrow as pa

from innledger.llm.batches import sizes_to_offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    byte_offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each slice of ``values`` between consecutive ``offsets`` as a binary value."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode(encoded: bytes) -> np.ndarray:
    """Decode the varints in one binary value, or in several concatenated ones."""
    data = np.frombuffer(encoded, np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return values
