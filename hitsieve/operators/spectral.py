"""The leading eigenvectors of a weighted graph, by Chebyshev-filtered subspace iteration.

The method follows Zhou, Saad, Tiago and Chelikowsky (2006). A block of trial vectors is a DataFrame
with one row per vertex, and each matrix multiplication is a join and a sum. Iteration uses the
random-walk matrix ``W / d``, whose trivial eigenvector is constant, and converts to the symmetric form
``W / sqrt(d d')`` at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)

from hitsieve.functions.keys import random_vector
from hitsieve.functions.vectors import dot_products
from hitsieve.operators.joins import find_hot_keys, lookup_join
from hitsieve.operators.linalg import (
    compute_gram_matrix,
    orthonormalizer,
    sparse_product,
)
from hitsieve.sources.scratch import materialize

OVERSAMPLING_VECTORS = 5
FILTER_DEGREE = 5
INIT_NOISE_SCALE = 0.01


def spectral_embedding(
    graph: DataFrame,
    size: int,
    guess: DataFrame | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return the ``size`` leading non-trivial eigenvectors as the orthonormal columns of an ``(id, vector)`` matrix.

    ``graph`` has ``low_id``, ``high_id`` and ``weight``. An initial ``(id, vector)`` ``guess`` with similar
    values for neighbours speeds up convergence. Iteration stops when the mean eigenvalue improves by less than
    ``tolerance``, or can no longer improve that much. Eigenvalues are at most 1, which guarantees termination.
    """
    edges = graph.filter(col("weight") > 0)
    arcs = edges.select(
        expr("stack(2, low_id, high_id, high_id, low_id)").alias("id", "other"),
        "weight",
    )
    degrees = materialize(
        arcs.groupBy("id").agg(F.sum("weight").alias("degree")), "degrees"
    )
    transitions = lookup_join(arcs, degrees, "id").select(
        "id", "other", (col("weight") / col("degree")).alias("weight")
    )
    # Null weights on the diagonal are placeholders for each multiplication's shift.
    walk_matrix = materialize(
        transitions.union(degrees.select("id", "id", lit(None))), "walk"
    )
    hot_keys = find_hot_keys(walk_matrix, "other")

    width = size + OVERSAMPLING_VECTORS
    block = _initialize_block(degrees, guess, width)
    mean_eigenvalue = -np.inf
    while True:
        materialized = materialize(block.join(degrees, "id"), "eigenvectors")
        product = sparse_product(
            walk_matrix.fillna({"weight": 0.0}), materialized, width, hot_keys
        ).toDF("id", "stepped")
        augmented = concat(array(lit(1.0)), "vector", "stepped")
        eigenvalues, coeffs = _rayleigh_ritz(
            compute_gram_matrix(
                materialized.join(product, "id"),
                _scale_by_sqrt_degree(augmented),
                2 * width + 1,
            ),
            width,
        )
        if len(eigenvalues) < size:
            raise ValueError(
                f"The graph has fewer than {size} non-trivial eigenvectors."
            )
        improvement = eigenvalues[:size].mean() - mean_eigenvalue
        mean_eigenvalue = eigenvalues[:size].mean()
        if min(improvement, 1.0 - mean_eigenvalue) < tolerance:
            break
        block = materialized.select("id", _linear_combinations(coeffs).alias("vector"))
        width = len(eigenvalues)
        for shift in _chebyshev_roots(-1.0, np.clip(eigenvalues[-1], -0.5, 0.9)):
            block = sparse_product(
                walk_matrix.fillna({"weight": -shift}), block, width, hot_keys
            )
    return materialized.select(
        "id", _scale_by_sqrt_degree(_linear_combinations(coeffs[:size])).alias("vector")
    )


def _initialize_block(
    vertices: DataFrame, guess: DataFrame | None, width: int
) -> DataFrame:
    noise = random_vector(col("id"), width)
    if guess is None:
        return vertices.select("id", noise.alias("vector"))
    jittered = zip_with(
        noise,
        F.slice("vector", 1, width),
        lambda a, b: INIT_NOISE_SCALE * a + coalesce(b, lit(0.0)),
    )
    return guess.select("id", jittered.alias("vector"))


def _scale_by_sqrt_degree(vector: Column) -> Column:
    return transform(vector, lambda element: element * sqrt("degree"))


def _linear_combinations(coeffs: np.ndarray) -> Column:
    return dot_products(concat(array(lit(1.0)), "vector"), coeffs)


def _rayleigh_ritz(moments: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and each Ritz vector's coefficients for the constant and the block.

    ``moments`` is the degree-weighted Gram matrix of the constant, the block, and the block after one random-walk step.
    """
    means = moments[0, 1:] / moments[0, 0]
    centred = moments[1:, 1:] - np.outer(moments[0, 1:], means)
    basis = orthonormalizer(centred[:width, :width])
    eigenvalues, rotation = np.linalg.eigh(basis @ centred[:width, width:] @ basis.T)
    coeffs = rotation.T[::-1] @ basis
    return eigenvalues[::-1], np.column_stack([-coeffs @ means[:width], coeffs])


def _chebyshev_roots(low: float, high: float) -> list[float]:
    """Return the roots of the Chebyshev polynomial that damps the unwanted spectral interval ``[low, high]``."""
    angles = (np.arange(FILTER_DEGREE) + 0.5) * np.pi / FILTER_DEGREE
    return ((low + high) / 2 + (high - low) / 2 * np.cos(angles)).tolist()
