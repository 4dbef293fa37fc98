"""Tests that per-task memory for neighbor search stays bounded regardless of the number of candidate pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from hitsieve.functions.matrices import from_matrix
from hitsieve.operators.cells import COSINE, EUCLIDEAN, embed
from hitsieve.operators.point_block import PointBlock
from tests import brute_force


def measure_nearest_memory(points, queries, metric):
    block = PointBlock(
        pa.table({"id": np.arange(len(points)), "vector": from_matrix(points)}), metric
    )
    tracemalloc.start()
    try:
        neighbors, _ = block.nearest(embed(from_matrix(queries), metric), 10)
        return (
            neighbors.flatten().field("id").to_numpy().reshape(-1, 10),
            tracemalloc.get_traced_memory()[1] / 1e6,
        )
    finally:
        tracemalloc.stop()


def test_search_with_many_near_ties_is_exact_without_materializing_all_pairs():
    vectors = 1.0 + 2e-5 * np.random.default_rng(0).normal(size=(2000, 8))
    neighbor_ids, peak_mb = measure_nearest_memory(vectors, vectors, COSINE)
    expected = np.argsort(
        brute_force.cosine_distances(vectors[:50], vectors), axis=1, kind="stable"
    )[:, :10]
    np.testing.assert_array_equal(neighbor_ids[:50], expected)
    assert peak_mb < 80


def test_large_block_search_is_exact_with_bounded_memory():
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(210_000, 5)), [200_000]
    )
    neighbor_ids, peak_mb = measure_nearest_memory(points, queries, EUCLIDEAN)
    expected = np.argsort(
        brute_force.euclidean_distances(queries[:10], points), axis=1, kind="stable"
    )[:, :10]
    np.testing.assert_array_equal(neighbor_ids[:10], expected)
    assert peak_mb < 40
