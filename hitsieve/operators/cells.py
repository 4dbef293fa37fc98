"""Voronoi cell geometry for bounded point arrays within a single task."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from hitsieve.functions.matrices import to_matrix, normalize_rows

COSINE, EUCLIDEAN = "cosine", "euclidean"

SAMPLES_PER_CELL = 32
PAIRS_PER_BATCH = 250_000
ROUNDING_MARGIN = 1e-12
COSINE_DECIMALS = 9
# Cosine distances that differ by more than this cannot tie after rounding.
TIE_TOLERANCE = 2 * 10.0**-COSINE_DECIMALS


def embed(vectors: pa.Array | pa.ChunkedArray, metric: str) -> np.ndarray:
    """Convert vectors to points whose Euclidean distances preserve the distance ordering of ``metric``."""
    if metric not in (COSINE, EUCLIDEAN):
        raise ValueError(f"Unknown metric {metric!r}.")
    return (
        normalize_rows(to_matrix(vectors)) if metric == COSINE else to_matrix(vectors)
    )


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def to_squared_radii(
    distances: np.ndarray, points: np.ndarray, metric: str
) -> np.ndarray:
    """Convert each embedded point's distance under ``metric`` to a squared Euclidean radius that includes ties."""
    return add_rounding_margin(
        2 * (distances + TIE_TOLERANCE) if metric == COSINE else distances**2,
        squared_norms(points),
    )


def add_rounding_margin(squared_radii: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
    """Pad squared radii to allow for floating-point error, given the points' squared norms."""
    squared_radii = np.maximum(squared_radii, 0.0)
    return squared_radii + ROUNDING_MARGIN * (squared_radii + sq_norms)


def relative_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances minus each query's squared norm.

    Results are accurate to within ``ROUNDING_MARGIN`` relative to the squared norms.
    """
    return (
        np.column_stack([queries, np.ones(len(queries))])
        @ np.column_stack([-2.0 * candidates, squared_norms(candidates)]).T
    )


def chunk_slices(
    row_count: int, column_count: int, max_pairs: int = PAIRS_PER_BATCH
) -> list[slice]:
    """Return row slices that split a matrix into chunks of up to ``max_pairs`` entries, with at least one row each."""
    step = max(1, max_pairs // max(column_count, 1))
    return [slice(start, start + step) for start in range(0, row_count, step)]


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest pivot, which identifies its Voronoi cell."""
    chunks = chunk_slices(len(points), len(pivots))
    return np.concatenate(
        [relative_distances(points[chunk], pivots).argmin(axis=1) for chunk in chunks]
    )


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return up to ``max_pivots`` centroids, ordered by descending cell size.

    Runs a few k-means iterations so that cell boundaries tend to fall between clusters.
    """
    pivots = np.random.default_rng(0).permutation(sample)[: max(max_pivots, 1)]
    for _ in range(4):
        labels = nearest_pivot(sample, pivots)
        sizes = np.bincount(labels)
        order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
        pivots = (
            np.stack([np.bincount(labels, values) for values in sample.T], axis=1)[
                order
            ]
            / sizes[order, None]
        )
    return pivots


def pivots_within_radius(
    points: np.ndarray, squared_radii: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return a mask of each point's own cell and the cells whose boundary with it is within the point's radius."""
    distance_gaps = relative_distances(points, pivots)
    pivot_sq_norms = squared_norms(pivots)
    nearest_cells, inverse = np.unique(
        distance_gaps.argmin(axis=1), return_inverse=True
    )
    distance_gaps -= (
        distance_gaps.min(axis=1)
        + ROUNDING_MARGIN
        * (squared_norms(points) + pivot_sq_norms[nearest_cells][inverse])
    )[:, None]
    margins = (
        ROUNDING_MARGIN * (pivot_sq_norms + pivot_sq_norms[nearest_cells, None])
        + np.finfo(float).tiny
    )
    pivot_distances = np.sqrt(
        relative_distances(pivots[nearest_cells], pivots)
        + pivot_sq_norms[nearest_cells, None]
        + margins
    )
    return (
        distance_gaps - ROUNDING_MARGIN * pivot_sq_norms
        <= 2.0 * np.sqrt(squared_radii)[:, None] * pivot_distances[inverse]
    )


def choose_split_pivots(
    sample: np.ndarray, max_pivots: int, min_points: int
) -> np.ndarray | None:
    """Return up to ``max_pivots`` centroids with at least ``min_points`` samples each, or None if fewer than two."""
    if (
        squared_norms(sample - sample[0]).max()
        <= ROUNDING_MARGIN * squared_norms(sample).max()
    ):
        return None
    pivots = choose_pivots(sample, max_pivots)
    pivots = pivots[
        np.bincount(nearest_pivot(sample, pivots), minlength=len(pivots)) >= min_points
    ]
    return pivots if len(pivots) > 1 else None


def rows_by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group row indices by cell, returning ``(cell_id, row_indices)`` pairs."""
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return zip(cell_ids.tolist(), np.split(order, starts[1:]))


def route_to_leaves(
    points: np.ndarray,
    cells: np.ndarray,
    levels: Sequence[Mapping[int, np.ndarray]],
    squared_radii: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route points down from their starting cells and yield each leaf's id and point indices.

    Each point is routed to the nearest child or, given ``squared_radii``, to every child within its radius.
    A cell with no pivots in any of the ``levels`` is a leaf. Child ids are random, seeded by the parent id.
    """
    pivots_by_cell = ChainMap(*levels)
    stack = [(cell, rows, slice(None)) for cell, rows in rows_by_cell(cells)]
    while stack:
        # Large radii match nearly all children, so defer building a child's row indices until it is popped.
        cell, parent_rows, selector = stack.pop()
        rows = parent_rows[selector]
        if (pivots := pivots_by_cell.get(cell)) is None:
            yield cell, rows
            continue
        children = np.random.default_rng(cell).integers(2**63, size=len(pivots))
        if squared_radii is None:
            nearest = children[nearest_pivot(points[rows], pivots)]
            stack += [
                (child, rows, indices) for child, indices in rows_by_cell(nearest)
            ]
            continue
        in_radius = np.empty((len(pivots), len(rows)), bool)
        for chunk in chunk_slices(len(rows), len(pivots)):
            in_radius[:, chunk] = pivots_within_radius(
                points[rows[chunk]], squared_radii[rows[chunk]], pivots
            ).T
        stack += [
            (child, rows, mask)
            for child, mask in zip(children.tolist(), in_radius)
            if mask.any()
        ]
