"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwood.llm.texts import ranges


def is_finite(vector: Column | str) -> Column:
    """Check that no component is null, NaN or infinite; return null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the maximum length)."""
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(dtype)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    col_idx = ranges(0 * sizes, sizes)
    in_bounds = col_idx < width
    matrix = np.zeros((len(sizes), width), dtype)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix
