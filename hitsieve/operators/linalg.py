"""Linear algebra on tall-and-skinny matrices. Only width-by-width aggregates are collected to the driver."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitsieve.functions.matrices import MatrixReader, to_matrix
from hitsieve.functions.vectors import elementwise_sum
from hitsieve.operators.joins import lookup_join

SINGULAR_VALUE_TOLERANCE = 1e-6


class SvdBasis(NamedTuple):
    """Singular values in descending order, with the corresponding right singular vectors as rows."""

    singular_values: np.ndarray
    components: np.ndarray


def second_moments(
    df: DataFrame, vector: Column, size: int, reader: MatrixReader = to_matrix
) -> DataFrame:
    """Return the Gram matrix's upper triangle as ``dimension_a``, ``dimension_b``, ``total`` and ``row_count``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size, size)), 0
        for batch in batches:
            vectors = reader(batch.column(0))
            total += vectors.T @ vectors
            count += len(vectors)
        a, b = np.triu_indices(size)
        yield pa.record_batch(
            {
                "a": a + 1,
                "b": b + 1,
                "total": total[a, b],
                "rows": np.full(len(a), count),
            }
        )

    return (
        df.select(vector.alias("vector"))
        .mapInArrow(sum_partition, "a long, b long, total double, rows long")
        .groupBy(
            col("a").cast("int").alias("dimension_a"),
            col("b").cast("int").alias("dimension_b"),
        )
        .agg(F.sum("total").alias("total"), F.sum("rows").alias("row_count"))
    )


def compute_gram_matrix(
    df: DataFrame, vector: Column, size: int, reader: MatrixReader = to_matrix
) -> np.ndarray:
    """Compute the ``size`` by ``size`` Gram matrix of the vectors after converting them with ``reader``."""
    matrix = np.zeros((size, size))
    for a, b, total, _ in second_moments(df, vector, size, reader).collect():
        matrix[a - 1, b - 1] = matrix[b - 1, a - 1] = total
    return matrix


def compute_truncated_svd(gram_matrix: np.ndarray, num_components: int) -> SvdBasis:
    """Compute the truncated singular value decomposition of a matrix from its Gram matrix.

    Each component's largest-magnitude element is positive. Components beyond the matrix's rank are all zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    singular_values = np.sqrt(np.maximum(eigenvalues[::-1], 0.0))
    basis = SvdBasis(
        np.zeros(num_components), np.zeros((num_components, len(gram_matrix)))
    )
    for index, (value, vector) in enumerate(
        zip(singular_values[:num_components], eigenvectors.T[::-1])
    ):
        if value > SINGULAR_VALUE_TOLERANCE * singular_values[0]:
            max_abs_idx = np.argmax(np.abs(vector) >= np.abs(vector).max() - 1e-12)
            basis.singular_values[index] = value
            basis.components[index] = vector * np.sign(vector[max_abs_idx])
    return basis


def orthonormalizer(gram_matrix: np.ndarray) -> np.ndarray:
    """Return a projection that orthonormalises a matrix's columns. Its row count equals the matrix's rank."""
    values, components = compute_truncated_svd(gram_matrix, len(gram_matrix))
    return components[values > 0] / values[values > 0, None]


def sparse_product(
    entries: DataFrame, vectors: DataFrame, size: int, hot_keys: Sequence | None = None
) -> DataFrame:
    """Multiply a sparse matrix ``(id, other, weight)`` by a tall-and-skinny matrix ``(id, vector)``."""
    joined = lookup_join(
        entries,
        vectors.select(col("id").alias("other"), "vector"),
        "other",
        hot_keys=hot_keys,
    )
    return joined.groupBy("id").agg(
        elementwise_sum("vector", size, "weight").alias("vector")
    )
