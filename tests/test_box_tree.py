"""Tests that the per-task Euclidean index is exact at any size and has a nearly constant cost per query."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from hitsieve.functions.matrices import from_matrix
from hitsieve.operators.cells import EUCLIDEAN
from hitsieve.operators.point_block import PointBlock
from tests import brute_force


def make_point_block(points):
    return PointBlock(
        pa.table({"id": np.arange(len(points)), "vector": from_matrix(points)}),
        EUCLIDEAN,
    )


@pytest.mark.parametrize("count", [1, 9, 33, 1025])
@pytest.mark.parametrize("width", [1, 5])
def test_nearest_neighbors_match_brute_force_with_ties(count, width):
    points, queries = np.split(
        np.random.default_rng(0).integers(4, size=(count + 50, width)).astype(float),
        [count],
    )
    neighbors, _ = make_point_block(points).nearest(queries, 10)
    expected = np.argsort(
        brute_force.euclidean_distances(queries, points), axis=1, kind="stable"
    )[:, :10]
    np.testing.assert_array_equal(neighbors.flatten().field("id"), expected.ravel())


def test_returns_no_neighbors_when_all_points_are_outside_radius():
    neighbors, radii = make_point_block(np.eye(40)).nearest(
        np.full((2, 40), 9.0), 3, np.ones(2)
    )
    assert neighbors.to_pylist() == [[], []] and radii.tolist() == [1, 1]


def test_comparisons_per_query_stay_nearly_constant_as_index_grows():
    def count_comparisons(num_points):
        points, queries = np.split(
            np.random.default_rng(0).random((num_points + 200, 5)), [num_points]
        )
        block = make_point_block(points)
        with patch.object(
            block.index, "_squared_distances", wraps=block.index._squared_distances
        ) as distance_spy:
            block.nearest(queries, 10)
        return sum(
            block.index.members[call.args[1]].size
            for call in distance_spy.call_args_list
        )

    assert count_comparisons(256_000) < 1.5 * count_comparisons(16_000)
