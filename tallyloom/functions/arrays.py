"""Column expressions for numeric arrays, and executor-side conversion to and from NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    expr,
    lit,
    sqrt,
    transform,
    when,
)

from tallyloom.frames import ColumnLike, column, quoted

# Unrolling arithmetic on longer arrays generates methods too large for the JVM to compile, which
# is several times slower than passing the arrays to NumPy.
_MAX_UNROLLED_LENGTH = 16


def to_double_array(col_names: Iterable[str]) -> Column:
    """Combine the named columns, in order, into an array of doubles."""
    return expr(f"array({', '.join(map(quoted, col_names))})").cast("array<double>")


def is_finite_vector(col: ColumnLike, length: int) -> Column:
    """Return true if the array consists of exactly ``length`` finite numbers, otherwise false."""
    array = column(col)
    # When there is no match, array_contains returns null instead of false if and only if an element is null.
    no_nulls = array_contains(array.cast("array<double>"), math.inf).isNotNull()
    is_finite = (array_min(array) > -math.inf) & (array_max(array) < math.inf)
    return coalesce((array_size(array) == length) & is_finite & no_nulls, lit(False))


def is_nonzero_vector(col: ColumnLike, length: int) -> Column:
    """Return true if the array passes :func:`is_finite_vector` and is not all zeros, so cosine similarity is defined."""
    array = column(col)
    return is_finite_vector(array, length) & (
        (array_min(array) != 0) | (array_max(array) != 0)
    )


def l2_normalize(col: ColumnLike) -> Column:
    """Cast an array to doubles and scale it to unit L2 norm. The array must pass :func:`is_nonzero_vector`."""
    array = column(col).cast("array<double>")
    l2_norm = sqrt(aggregate(array, lit(0.0), lambda acc, x: acc + x * x))
    # Bind the norm in the outer lambda so it is not recomputed for every element.
    return transform(
        F.array(l2_norm), lambda norm: transform(array, lambda x: x / norm)
    )[0]


def take_first(col: ColumnLike, count: int) -> Column:
    """Return the first ``count`` elements, or the whole array if it is shorter."""
    return F.slice(column(col), 1, count)


def reshape(col: ColumnLike, height: int, width: int) -> Column:
    """Reshape a flat array into ``height`` rows of ``width`` values; return null on a length mismatch."""
    array = column(col)
    rows = [F.slice(array, i * width + 1, width) for i in range(height)]
    return when(array_size(array) == height * width, F.array(*rows))


def slice_matrix(
    matrix: ColumnLike, height: int, width: int, top: int = 0, left: int = 0
) -> Column:
    """Extract a submatrix from an array of rows."""
    rows = F.slice(column(matrix), top + 1, height)
    return transform(rows, lambda row: F.slice(row, left + 1, width))


def dot(col_name: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column with fixed weights. Arrays must be finite and match them in length."""
    vector = np.asarray(weights, dtype=np.float64)
    if len(vector) <= _MAX_UNROLLED_LENGTH:
        return expr(
            " + ".join(
                f"{quoted(col_name)}[{i}] * {weight!r}D"
                for i, weight in enumerate(vector.tolist())
            )
        )

    def product(arrays: pa.Array) -> pa.Array:
        # Unlike a BLAS call, this gives identical rows identical sums regardless of their position in the batch.
        return pa.array((to_matrix(arrays) * vector).sum(axis=1))

    return arrow_udf(product, "double")(column(col_name))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    flat = _combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each matrix row into an Arrow binary column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(matrix).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Rebuild a matrix from a non-empty binary column produced by :func:`pack_rows`."""
    rows = _combine_chunks(packed)
    _, offsets, values = rows.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(rows.type) else np.int32
    start, stop = np.frombuffer(offsets, offset_type, rows.offset + len(rows) + 1)[
        [rows.offset, -1]
    ]
    return np.frombuffer(memoryview(values).toreadonly()[start:stop], dtype).reshape(
        len(rows), -1
    )


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, copying only if it has multiple chunks."""
    if not isinstance(array, pa.ChunkedArray):
        return array
    return array.chunk(0) if array.num_chunks == 1 else array.combine_chunks()
