"""Locally scaled neighbor weights, as defined for UMAP by McInnes, Healy and Melville (2018).

A point's nearest neighbor has weight 1. Other weights decay exponentially with the additional
distance, using the bandwidth ``sigma`` that makes the ``k`` weights sum to ``log2(k)``. If at least
that many neighbors tie for nearest, ``sigma`` is 0 and the others have weight 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hitsieve.functions.matrices import from_matrix, to_matrix, restore_nulls

TOLERANCE = 1e-12


def membership(distances: Column) -> Column:
    """Compute ``struct<sigma, weights>`` per distance list. Lists must be sorted ascending and of equal length."""

    @arrow_udf("struct<sigma:double,weights:array<double>>")
    def compute_membership(batch: pa.Array) -> pa.Array:
        sigma, weights = _solve_weights(to_matrix(batch))
        return pa.StructArray.from_arrays(
            [pa.array(sigma), from_matrix(weights)], ["sigma", "weights"]
        )

    return compute_membership(distances)


def weighted_position(neighbors: Column, snap: bool = False) -> Column:
    """Return the weighted mean ``position`` of a list of neighbors, or null for a null list.

    With ``snap``, a neighbor at distance 0 is treated as the point itself and its position is used directly.
    """

    @arrow_udf("array<double>")
    def compute_mean_position(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), pa.list_(pa.float64()))
        flat_neighbors = batch.flatten()
        distances = (
            flat_neighbors.field("distance")
            .to_numpy()
            .reshape(len(batch) - batch.null_count, -1)
        )
        positions = to_matrix(flat_neighbors.field("position")).reshape(
            *distances.shape, -1
        )
        _, weights = _solve_weights(distances)
        if snap:
            weights[distances[:, 0] == 0, 1:] = 0.0
        means = (weights[:, :, None] * positions).sum(axis=1) / weights.sum(axis=1)[
            :, None
        ]
        means = np.clip(means, positions.min(axis=1), positions.max(axis=1))
        return restore_nulls(batch, from_matrix(means))

    return compute_mean_position(neighbors)


def _solve_weights(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve for ``1 / sigma`` by Newton's method. The weight sum is convex in it, so steps from 0 never overshoot."""
    gaps = distances - distances[:, :1]
    target = np.log2(max(distances.shape[1], 1))
    is_solvable = (gaps == 0).sum(axis=1) < target
    rate = np.zeros(len(gaps))
    unconverged = np.flatnonzero(is_solvable)
    while len(unconverged):
        weights = np.exp(-gaps[unconverged] * rate[unconverged, None])
        residual = weights.sum(axis=1) - target
        rate[unconverged] += residual / (gaps[unconverged] * weights).sum(axis=1)
        unconverged = unconverged[residual > TOLERANCE]
    sigma = np.divide(1.0, rate, out=np.zeros(len(rate)), where=is_solvable)
    return sigma, np.where(
        is_solvable[:, None], np.exp(-gaps * rate[:, None]), gaps == 0
    )
