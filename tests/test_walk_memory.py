"""Test that row indices are materialized one leaf at a time when queries are routed to every leaf."""

import tracemalloc

import numpy as np

from hitsieve.operators.cell_trees import MAX_CHILDREN, ROWS_AT_ONCE
from hitsieve.operators.cells import route_to_leaves


def test_routing_with_large_radii_yields_leaves_lazily():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(ROWS_AT_ONCE, 48))
    centroids = rng.normal(size=(MAX_CHILDREN, 48))
    leaves = route_to_leaves(
        points, np.zeros(len(points), int), [{0: centroids}], np.full(len(points), 1e6)
    )
    tracemalloc.start()
    try:
        has_all_rows = {
            cell: np.array_equal(row_indices, np.arange(len(points)))
            for cell, row_indices in leaves
        }
        peak_mb = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert list(has_all_rows.values()) == [True] * MAX_CHILDREN
    assert peak_mb < 15
