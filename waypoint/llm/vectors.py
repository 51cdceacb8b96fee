"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, values)``: the positions of usable vectors and their components as doubles.

    Null vectors and vectors with a null or non-finite component are left
    out. Vectors shorter than ``width`` are padded with zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    fit = np.isfinite(out).all(1) & pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(fit)
    return rows, out[rows]
