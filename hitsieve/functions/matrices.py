"""Convert between Arrow list columns and NumPy matrices without creating a Python object per element."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MatrixReader = Callable[[pa.Array], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert lists or :func:`pack_vectors` output to float64 rows. Vectors must be non-null and of equal length."""
    if pa.types.is_large_binary(vectors.type) or pa.types.is_binary(vectors.type):
        return _unpack_vectors(vectors)
    size = _common_length(pc.list_value_length(vectors))
    elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return elements.astype(np.float64, copy=False).reshape(len(vectors), size)


def pack_vectors(vectors: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Serialize each list to binary so Spark can copy it in bulk: the elements, then the element size in bytes."""
    if pa.types.is_large_binary(vectors.type) or pa.types.is_binary(vectors.type):
        return vectors
    matrix = to_matrix(vectors).astype(
        np.float32 if vectors.type.value_type == pa.float32() else np.float64
    )
    return rows_as_bytes(
        np.column_stack(
            [matrix.view(np.uint8), np.full(len(matrix), matrix.itemsize, np.uint8)]
        )
    )


def rows_as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def _unpack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    size = _common_length(pc.binary_length(vectors))
    chunked = pa.chunked_array(
        vectors if isinstance(vectors, pa.ChunkedArray) else [vectors]
    ).cast(pa.binary(size))
    buffer = pa.concat_arrays(chunked.chunks).buffers()[1]
    rows = np.frombuffer(buffer, np.uint8, len(vectors) * size).reshape(-1, size)
    return rows[:, :-1].copy().view(f"f{rows[0, -1]}").astype(np.float64, copy=False)


def _common_length(lengths: pa.Array | pa.ChunkedArray) -> int:
    bounds = pc.min_max(lengths).as_py()
    if lengths.null_count or bounds["min"] != bounds["max"]:
        raise ValueError(
            "Vectors must not be null and must all have the same number of elements."
        )
    return bounds["max"] or 0


def to_lists(elements: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), elements
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def restore_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Align results computed on non-null inputs with the original array, reinserting the nulls."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def row_dot_products(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute ``rows @ directions.T`` without BLAS, whose results can depend on a row's position in the batch."""
    return np.einsum("ij,kj->ik", rows, directions)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
