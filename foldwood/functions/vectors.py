"""Conversions between array columns and MLlib vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def sparse_vector(
    size: int, indices: Column, values: Column, vocabulary: Broadcast | None = None
) -> Column:
    """Build a sparse vector from ascending ``indices`` and their ``values``.

    If ``vocabulary`` (a sorted array) is given, each index is remapped to its position in it, and
    out-of-vocabulary entries are dropped. Spark has no column function for constructing sparse
    vectors, so they are built from Arrow batches in a UDF.
    """
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    @F.arrow_udf(VectorUDT())
    def as_vectors(batch_indices: pa.Array, batch_values: pa.Array) -> pa.Array:
        if vocabulary is not None:
            flat_indices = batch_indices.values.to_numpy()
            vocab_indices = np.searchsorted(vocabulary.value, flat_indices)
            in_vocab = vocab_indices < len(vocabulary.value)
            in_vocab[in_vocab] = (
                vocabulary.value[vocab_indices[in_vocab]] == flat_indices[in_vocab]
            )
            offsets = np.r_[0, np.cumsum(in_vocab)][batch_indices.offsets.to_numpy()]
            batch_indices = pa.ListArray.from_arrays(offsets, vocab_indices[in_vocab])
            batch_values = pa.ListArray.from_arrays(
                offsets, batch_values.values.filter(in_vocab)
            )
        arrays = [
            np.zeros(len(batch_indices), np.int8),
            np.full(len(batch_indices), size),
            batch_indices,
            batch_values,
        ]
        columns = [
            pa.array(array).cast(field.type) for array, field in zip(arrays, fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    return as_vectors(indices, values)


def stored_entries(vector: Column) -> Column:
    """Return the ``(position, value)`` entries stored in a sparse or dense vector."""
    vector_struct = F.unwrap_udt(vector)
    indices = F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )
    return F.arrays_zip(indices, vector_struct["values"]).cast(
        "array<struct<position:int,value:double>>"
    )
