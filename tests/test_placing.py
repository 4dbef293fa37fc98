"""Test projection of unseen vectors when the fitted points are at or above the broadcast limit."""

import numpy as np
import pyarrow as pa
import pytest

from hitsieve import limits
from hitsieve.functions.matrices import from_matrix
from hitsieve.operators import approximate
from hitsieve.operators.cell_trees import build_trees
from hitsieve.operators.cells import COSINE
from hitsieve.operators.fitted_points import FittedPoints
from hitsieve.stages import ManifoldModel
from tests.support import get_physical_plan, settings

COUNT, WIDTH = 300, 48


@pytest.fixture
def points(spark):
    vectors = np.random.default_rng(0).normal(size=(COUNT, WIDTH))
    ids = np.arange(COUNT)
    point_columns = {
        "id": ids,
        "vector": from_matrix(vectors),
        "position": from_matrix(vectors[:, :5]),
    }
    cluster_columns = {
        "core_distance": np.full(COUNT, 0.5),
        "cluster_id": ids % 3,
        "max_reach": np.ones(COUNT),
    }
    return spark.createDataFrame(pa.table(point_columns | cluster_columns)).coalesce(2)


@pytest.fixture
def unseen(spark):
    vectors = from_matrix(np.random.default_rng(1).normal(size=(40, WIDTH)))
    return spark.createDataFrame(
        pa.table({"id": np.arange(40), "vector": vectors})
    ).coalesce(2)


def test_points_within_limit_are_tree_indexed_and_broadcast(spark, points, monkeypatch):
    monkeypatch.setattr(approximate, "LEAF_POINTS", 120)
    fitted = FittedPoints.approximate(points, 10)
    with settings(
        spark, {limits.BROADCAST_BYTES_KEY: limits.measure_bytes(fitted.points)}
    ):
        assert fitted.trees is not None and fitted.is_shipped


def test_cluster_assignment_avoids_join_when_positions_fit_broadcast_limit(
    spark, points, unseen
):
    expected = sorted(
        ManifoldModel(points, inputCol="vector")
        .transform(unseen)
        .drop("vector")
        .collect()
    )
    with settings(
        spark, {limits.BROADCAST_BYTES_KEY: limits.measure_bytes(points.drop("vector"))}
    ):
        projected_df = ManifoldModel(points)._place_by_joins(unseen)
    assert (
        "Join" not in get_physical_plan(projected_df)
        and sorted(projected_df.collect()) == expected
    )


def test_multi_tree_model_without_search_radius_matches_with_and_without_broadcast(
    spark, points, unseen
):
    trees = build_trees(points, COUNT, COSINE, 250, least_points=11, roots=range(2))
    levels = {f"level{depth}": level.table for depth, level in enumerate(trees.levels)}

    def project_unseen():
        return sorted(
            ManifoldModel(points, inputCol="vector", treeCount=2, **levels)
            .transform(unseen)
            .collect()
        )

    expected = project_unseen()
    with settings(
        spark, {limits.BROADCAST_BYTES_KEY: limits.measure_bytes(points.drop("vector"))}
    ):
        assert project_unseen() == expected
