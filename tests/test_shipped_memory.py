"""Test that each task holds only one copy of the broadcast fitted points in memory."""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hitsieve.functions.matrices import from_matrix
from hitsieve.operators.cells import EUCLIDEAN
from hitsieve.operators.fitted_points import FittedPoints


def test_broadcast_points_are_deserialized_without_copying(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 5))
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(5000), "vector": from_matrix(vectors)})
    )
    pickled, buffers = FittedPoints(points_df, 10, EUCLIDEAN)._shipped.value
    (block,) = cloudpickle.loads(pickled, buffers=buffers).blocks.values()
    np.testing.assert_array_equal(block.points, vectors)
    for array in (block.points, block.index.leaves, block.details["id"].to_numpy()):
        assert any(
            np.shares_memory(array, np.frombuffer(buffer, np.uint8))
            for buffer in buffers
        )
