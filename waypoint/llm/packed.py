"""Arrays of integers as compressed bytes."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte by byte: their high bytes are mostly equal."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def packed_size(data: bytes) -> int:
    """How many integers ``data`` holds."""
    return int.from_bytes(data[:4], "little")


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = packed_size(data), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def release() -> None:
    """Give freed memory back to the system, as idle Python workers keep it while others start beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
