"""Test that peak memory is bounded by the batch size when searching a full tile of queries."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from hitsieve.functions.matrices import from_matrix, pack_vectors
from hitsieve.operators import neighbors
from hitsieve.operators.cells import COSINE
from tests import brute_force


def test_full_tile_search_is_exact_with_bounded_memory(spark):
    vectors = np.random.default_rng(0).normal(size=(50_000, 48))
    tile = pa.table(
        {
            "id": np.arange(50_000),
            "vector": pack_vectors(from_matrix(vectors)),
            "cell": np.zeros(50_000, int),
        }
    )
    df = spark.createDataFrame(tile[:1])
    with patch.object(neighbors, "meet_in_tiles") as mock_tile_join:
        neighbors.search_cells(df, df, 10, COSINE)
    tracemalloc.start()
    try:
        result = mock_tile_join.call_args.args[2](tile, tile[:2000])
        peak_mb = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    ids = (
        result["neighbors"]
        .combine_chunks()
        .flatten()
        .field("id")
        .to_numpy()
        .reshape(50_000, 10)
    )
    distances = brute_force.cosine_distances(vectors[::999], vectors[:2000])
    np.testing.assert_array_equal(
        ids[::999], np.argsort(distances, axis=1, kind="stable")[:, :10]
    )
    assert peak_mb < 50
