"""Tests that the number of Python workers per task does not grow with cell tree depth."""

import numpy as np
import pyarrow as pa

from hitsieve import limits
from hitsieve.functions.matrices import from_matrix
from hitsieve.operators import cell_trees
from hitsieve.operators.cell_trees import CellTrees, TreeLevel, build_trees
from hitsieve.operators.cells import EUCLIDEAN
from tests.support import get_physical_plan, settings


def test_multilevel_tree_traversal_uses_one_python_operator(spark, monkeypatch):
    monkeypatch.setattr(cell_trees, "MAX_CHILDREN", 3)
    vectors = from_matrix(np.random.default_rng(0).normal(size=(600, 3)))
    points = spark.createDataFrame(
        pa.table({"id": np.arange(600), "vector": vectors})
    ).coalesce(1)
    tree = build_trees(points, 600, EUCLIDEAN, cell_points=60)
    broadcast_result = tree.assign(points)
    assert (
        len(tree.levels) >= 3
        and get_physical_plan(broadcast_result).count("MapInArrow") == 1
    )
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 0}):
        join_result = CellTrees(
            tree.roots, [TreeLevel(level.table, EUCLIDEAN) for level in tree.levels]
        ).assign(points)
        assert sorted(join_result.collect()) == sorted(broadcast_result.collect())
