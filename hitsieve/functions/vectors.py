"""Vector expressions on array columns. Element-wise aggregates take column names and are generated as SQL."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    expr,
    get,
    lit,
    sqrt,
)

from hitsieve.functions.matrices import (
    MatrixReader,
    from_matrix,
    row_dot_products,
    to_matrix,
    normalize_rows,
)

SENTENCE_VECTOR_SIZE = 48
AFFINITY_SHARPNESS = 10.0


def is_usable(vector: Column, size: int = SENTENCE_VECTOR_SIZE) -> Column:
    """Check that a vector has ``size`` finite elements, not all zero. Never returns null."""
    # These built-ins support codegen, unlike higher-order functions. Spark orders NaN above all other
    # numbers, and a null element makes array_contains return null.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (max_value < float("inf")) & ~array_contains(vector, float("-inf"))
    is_nonzero = (min_value != 0) | (max_value != 0)
    return coalesce((array_size(vector) == size) & is_finite & is_nonzero, lit(False))


def euclidean_length(vector: Column) -> Column:
    """Return the L2 norm of an array of doubles."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def element_names(prefix: str, count: int) -> list[str]:
    """Generate the column names ``prefix01``, ``prefix02`` and so on."""
    return [f"{prefix}{number:02}" for number in range(1, count + 1)]


def element_columns(vector: Column, prefix: str, count: int) -> dict[str, Column]:
    """Return the first ``count`` elements as named double columns for ``withColumns``. Missing elements are null."""
    return {
        name: get(vector, index).cast("double")
        for index, name in enumerate(element_names(prefix, count))
    }


def elementwise_sum(vector_col: str, size: int, weight: str = "1d") -> Column:
    """Aggregate vectors by element-wise sum, optionally weighted. Supports map-side partial aggregation."""
    return expr(
        f"array({', '.join(f'sum({weight} * double({vector_col}[{index}]))' for index in range(size))})"
    )


def elementwise_mean(vector_col: str, size: int) -> Column:
    """Aggregate vectors by element-wise mean in double precision."""
    return expr(
        f"array({', '.join(f'avg({vector_col}[{index}])' for index in range(size))})"
    )


def dot_products(
    vector: Column, directions: np.ndarray, reader: MatrixReader = to_matrix
) -> Column:
    """Decode the vector with ``reader`` and return its dot product with each row of a small matrix."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return from_matrix(row_dot_products(reader(vectors), directions))

    return project(vector)


def unit_vector(vector: Column) -> Column:
    """L2-normalize the vector in double precision."""

    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return from_matrix(normalize_rows(to_matrix(vectors)))

    return normalize(vector)


def affinities(vector: Column, targets: np.ndarray, background: np.ndarray) -> Column:
    """Return a probability per target: a sigmoid of the similarity to the target minus that to the background.

    Uses cosine similarity, defined as 0 for an all-zero vector, which therefore scores 0.5.
    """
    contrasts = normalize_rows(targets) - normalize_rows(background)

    @arrow_udf("array<double>")
    def compute_affinities(vectors: pa.Array) -> pa.Array:
        margins = row_dot_products(normalize_rows(to_matrix(vectors)), contrasts)
        return from_matrix(1.0 / (1.0 + np.exp(-AFFINITY_SHARPNESS * margins)))

    return compute_affinities(vector)
