"""Tests that a leaf's points are unpacked without extra full copies of the data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hitsieve.functions.matrices import from_matrix, pack_vectors, normalize_rows
from hitsieve.operators.approximate import LEAF_POINTS
from hitsieve.operators.cells import COSINE
from hitsieve.operators.point_block import PointBlock


def test_unpacking_full_leaf_has_low_memory_overhead():
    rng = np.random.default_rng(0)
    ids = rng.permutation(LEAF_POINTS)
    vectors = rng.normal(size=(LEAF_POINTS, 48)).astype(np.float32)
    leaf = pa.table({"id": ids, "vector": pack_vectors(from_matrix(vectors))})
    tracemalloc.start()
    try:
        block = PointBlock(leaf, COSINE)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(block.details["id"], np.arange(LEAF_POINTS))
    np.testing.assert_array_equal(
        block.points, normalize_rows(vectors[np.argsort(ids)].astype(float))
    )
    assert peak_bytes < 1.4 * block.points.nbytes


def test_rejects_dimension_mismatch_in_last_vector():
    leaf = pa.table(
        {
            "id": np.arange(LEAF_POINTS + 1),
            "vector": [[1.0, 2.0]] * LEAF_POINTS + [[1.0]],
        }
    )
    with pytest.raises(ValueError, match="same number of elements"):
        PointBlock(leaf, COSINE)
