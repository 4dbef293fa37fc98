"""A low-dimensional layout that keeps graph neighbours close, optimised block by block.

The objective is UMAP's cross-entropy (McInnes, Healy and Melville, 2018). Points are partitioned into
blocks of nearby points. In each sweep, every block is optimised for several epochs with neighbours
in other blocks held fixed; a join then propagates the new positions for the next sweep. Blocks and
seeds depend only on the points and the arguments, so the layout is independent of cluster size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, transform, zip_with

from hitsieve.functions.keys import random_vector, hash_to_uniform
from hitsieve.functions.matrices import from_matrix, to_matrix, normalize_rows
from hitsieve.functions.vectors import dot_products
from hitsieve.operators.cell_trees import build_trees
from hitsieve.operators.cells import EUCLIDEAN, chunk_slices, squared_norms
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.linalg import compute_gram_matrix, compute_truncated_svd
from hitsieve.operators.spectral import spectral_embedding
from hitsieve.sources.scratch import materialize

BLOCKS_PER_TASK = 4
SWEEPS = 4
EPOCHS_PER_SWEEP = 50
FIRST_STEP = 0.5
NEGATIVE_SAMPLES = 5
MAX_FORCE = 4.0
LANDMARKS = 512
# Sized so that the forces for one batch of edges fit in the CPU cache.
ARCS_AT_ONCE = 2048
START_SPREAD = 5.0
START_NOISE = 1e-3
# Floating-point sums vary slightly with the task count, and gradient descent would amplify the difference.
START_DECIMALS = 6


def pca_layout(points: DataFrame, input_dim: int, size: int) -> DataFrame:
    """Compute an initial layout by PCA on the normalised ``input_dim``-element vectors."""
    moments = compute_gram_matrix(
        points, col("vector"), input_dim + 1, _normalize_with_intercept
    )
    moments /= max(moments[0, 0], 1.0)
    mean = moments[0, 1:]
    std_devs, components = compute_truncated_svd(
        moments[1:, 1:] - np.outer(mean, mean), size
    )
    components *= START_SPREAD / max(std_devs[0], 1e-6)
    projection = np.column_stack([-components @ mean, components]).round(START_DECIMALS)
    return _add_jitter(
        points, dot_products(col("vector"), projection, _normalize_with_intercept), size
    )


def _normalize_with_intercept(vectors: pa.Array) -> np.ndarray:
    """Normalise the vectors and prepend an intercept column of ones.

    Doing this in a separate Spark column would start a second Python worker per core, which outlives the step.
    """
    return np.column_stack([np.ones(len(vectors)), normalize_rows(to_matrix(vectors))])


def spectral_layout(graph: DataFrame, size: int, guess: DataFrame) -> DataFrame:
    """Compute an initial layout from the graph's leading eigenvectors, which also unfolds curved manifolds."""
    embedding = spectral_embedding(graph, size, guess)
    scale = START_SPREAD * embedding.count() ** 0.5
    return _add_jitter(
        embedding, transform("vector", lambda value: scale * value), size
    )


def _add_jitter(points: DataFrame, position: Column, size: int) -> DataFrame:
    """Add slight noise to each position, since coincident points exert no force on each other."""
    jittered = zip_with(
        position,
        random_vector(col("id"), size),
        lambda value, noise: value + START_NOISE * noise,
    )
    return points.select("id", jittered.alias("vector"))


def optimize_layout(
    graph: DataFrame, start: DataFrame, min_dist: float, block_size: int, seed: int
) -> DataFrame:
    """Refine ``(id, vector)`` positions against a graph from :func:`hitsieve.operators.fuzzy.fuzzy_union`."""
    start = materialize(start, "first-layout")
    if (point_count := start.count()) < 2:
        return start
    blocks = build_trees(start, point_count, EUCLIDEAN, block_size).assign(start)
    positions = materialize(
        blocks.select("id", col("cell").alias("block"), "vector"), "layout"
    )
    arcs = materialize(
        _to_directed_edges(graph).join(positions.select("id", "block"), "id"),
        "layout-arcs",
    )

    # Blocks are small but CPU-heavy, so Spark must not coalesce these partitions based on their size.
    num_tasks = max(
        start.sparkSession.sparkContext.defaultParallelism,
        point_count // (BLOCKS_PER_TASK * block_size),
    )
    optimize = partial(
        _optimize_block, curve=_fit_curve(min_dist), point_count=point_count
    )
    learning_rates = np.linspace(
        FIRST_STEP, 0.0, SWEEPS * EPOCHS_PER_SWEEP, endpoint=False
    )
    for sweep, steps in enumerate(np.split(learning_rates, SWEEPS)):
        landmarks = positions.filter(
            hash_to_uniform(col("id"), lit(sweep)) < LANDMARKS / point_count
        ).toArrow()
        run_sweep = partial(
            optimize, landmarks=landmarks.sort_by("id"), steps=steps, seed=[seed, sweep]
        )
        ends = lookup_join(
            arcs,
            positions.select(col("id").alias("other"), col("vector").alias("end")),
            "other",
        )
        left, right = (
            df.repartition(num_tasks, "block").groupBy("block")
            for df in (positions, ends)
        )
        updated = left.cogroup(right).applyInArrow(
            lambda points, edges: run_sweep(points, edges), positions.schema
        )
        positions = materialize(updated, "layout")
    return positions.select("id", "vector")


def _to_directed_edges(graph: DataFrame) -> DataFrame:
    """Emit each edge from the endpoints that listed it, so a point has no more rows than it has neighbours."""
    is_mutual = col("weight_up").isNotNull() & col("weight_down").isNotNull()
    directions = expr(
        "stack(2, low_id, high_id, weight_up, high_id, low_id, weight_down)"
    )
    arcs = graph.select(
        directions.alias("id", "other", "listed"),
        "weight",
        is_mutual.alias("is_mutual"),
    )
    return arcs.filter(col("listed").isNotNull()).drop("listed")


def _fit_curve(min_dist: float) -> tuple[float, float]:
    """Fit ``a`` and ``b`` in ``1 / (1 + a d^2b)`` to a target that is 1 up to ``min_dist`` and then decays."""
    distances = np.linspace(0.0, 3.0, 61)
    target = np.exp(-np.maximum(distances - min_dist, 0.0))
    a, b = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(np.linspace(0.05, 2.0, 79), np.linspace(0.7, 2.0, 131))
    )
    best = (
        np.square(1.0 / (1.0 + a * distances ** (2 * b)) - target).sum(axis=1).argmin()
    )
    return float(a[best, 0]), float(b[best, 0])


def _optimize_block(
    points: pa.Table,
    arcs: pa.Table,
    landmarks: pa.Table,
    steps: np.ndarray,
    curve: tuple[float, float],
    point_count: int,
    seed: list[int],
) -> pa.Table:
    """Run a sweep's epochs on one block. The landmarks represent all other blocks in negative sampling."""
    points, arcs = points.sort_by("id"), arcs.sort_by(
        [("id", "ascending"), ("other", "ascending")]
    )
    num_local, block = len(points), points["block"][0]
    rng = np.random.default_rng([*seed, block.as_py()])
    landmarks = landmarks.filter(pc.not_equal(landmarks["block"], block))
    # One column per point: local points (the only ones updated), then landmarks, then each edge's destination.
    parts = [
        to_matrix(part)
        for part in (points["vector"], landmarks["vector"], arcs["end"])
        if len(part)
    ]
    coords = np.ascontiguousarray(np.vstack(parts).T, dtype=np.float32)

    head, tail = (
        pc.index_in(arcs[name], points["id"]).fill_null(-1).to_numpy()
        for name in ("id", "other")
    )
    # An edge within the block attracts both endpoints, even if only one of them listed it.
    needs_reverse = (tail >= 0) & ~arcs["is_mutual"].to_numpy()
    tail = np.where(tail >= 0, tail, num_local + len(landmarks) + np.arange(len(arcs)))
    head, tail = np.append(head, tail[needs_reverse]), np.append(
        tail, head[needs_reverse]
    )
    weight = np.append(
        arcs["weight"].to_numpy(), arcs["weight"].to_numpy()[needs_reverse]
    )
    local_fraction = num_local / point_count if len(landmarks) else 1.0

    for step in steps:
        sampled = np.flatnonzero(rng.random(len(weight)) < weight)
        src, dst, forces = (
            head[sampled],
            tail[sampled],
            np.empty((len(coords), len(sampled))),
        )
        for chunk in chunk_slices(len(sampled), 1, ARCS_AT_ONCE):
            src_pos = _take_columns(coords, src[chunk])
            draws = rng.random((src_pos.shape[1], NEGATIVE_SAMPLES))
            offsets = _take_columns(
                coords,
                _sample_negatives(draws, num_local, len(landmarks), local_fraction).T,
            )
            np.subtract(src_pos[:, None], offsets, out=offsets)
            repulsion = _compute_forces(
                offsets.reshape(len(coords), -1), curve, attracts=False
            ).reshape(offsets.shape)
            repulsion.sum(axis=1, dtype=float, out=forces[:, chunk])
            # Double the attraction because the objective counts each edge from both endpoints.
            forces[:, chunk] += 2 * _compute_forces(
                src_pos - _take_columns(coords, dst[chunk]), curve, attracts=True
            )
        coords[:, :num_local] += step * np.stack(
            [np.bincount(src, axis, minlength=num_local) for axis in forces]
        )
    return pa.table(
        [
            points["id"],
            points["block"],
            from_matrix(coords[:, :num_local].T.astype(float)),
        ],
        schema=points.schema,
    )


def _take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select columns by index. All indices are in range, and wrap mode is faster than bounds checking."""
    return matrix.take(indices, axis=1, mode="wrap")


def _sample_negatives(
    draws: np.ndarray, num_local: int, landmarks: int, local_fraction: float
) -> np.ndarray:
    """Map uniform draws to negative sample indices: a local point below ``local_fraction``, otherwise a landmark."""
    if not landmarks:
        return (num_local * draws).astype(int)
    landmark_offsets = np.maximum(draws - local_fraction, 0.0) * (
        landmarks / (1 - local_fraction)
    )
    return (
        np.minimum(draws * (num_local / local_fraction), num_local) + landmark_offsets
    ).astype(int)


def _compute_forces(
    offsets: np.ndarray, curve: tuple[float, float], attracts: bool
) -> np.ndarray:
    """Convert each column of offsets between two points into the force on the first, in place."""
    a, b = curve
    dist_sq = squared_norms(offsets.T) + 1e-12
    power_term = a * dist_sq**b
    offsets *= (
        2
        * b
        / (1 + power_term)
        * (-power_term / dist_sq if attracts else 1 / (dist_sq + 1e-3))
    )
    return np.clip(offsets, -MAX_FORCE, MAX_FORCE, out=offsets)
