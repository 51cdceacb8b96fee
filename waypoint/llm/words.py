"""Words of whole texts as 64-bit hashes, a column of texts at a time.

A word is a run of bytes other than space and the control characters from
tab to carriage return; A-Z count as lower case. Hashing every word of a
batch at once keeps Python out of the inner loop. Two different words share
a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds the
# working memory (some 40 bytes for each byte of text) and stays in cache.
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps)
    return known[:n]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, hashes, starts)`` for successive slices of ``texts``.

    ``hashes`` holds the words of texts ``first`` to ``last - 1`` in order and
    ``starts[i]`` the position of the first word of text ``first + i``; its
    last entry is the number of words. Null and blank texts have no words.
    """
    offsets, data = _buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        cut = offsets[first: last + 1] - offsets[first]
        raw = data[offsets[first]: offsets[last]]
        n = len(raw)
        inside = np.zeros(n + 2, bool)
        inside[1: n + 1] = ~_SPACE[raw]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        begins[cut] |= inside[cut + 1]
        ends[cut] |= inside[cut]
        begin, end = np.flatnonzero(begins[:n]), np.flatnonzero(ends)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[raw] * _power(_FACTOR, n), out=total[1:])
        hashes = mix((total[end] - total[begin]) * _power(_INVERSE, n)[begin]) if n else np.zeros(0, np.uint64)
        yield first, last, hashes, np.searchsorted(begin, cut)
        first = last
