"""Tests that each task stores its graph partition in arrays rather than per-edge Python objects."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from hitsieve.operators import hierarchy
from hitsieve.operators.components import connected_components
from hitsieve.operators.trees import climb

NUM_EDGES = 50_000
MAX_BYTES_PER_EDGE = 300
EDGE_INDICES = np.arange(NUM_EDGES)


def pieces(sizes, ids):
    return pa.StructArray.from_arrays(
        [array.copy() for array in np.broadcast_arrays(sizes, ids)], ["size", "id"]
    )


def measure_bytes_per_edge(func):
    tracemalloc.start()
    try:
        return func().flatten(), tracemalloc.get_traced_memory()[1] / NUM_EDGES
    finally:
        tracemalloc.stop()


def capture_first_task_function(operator, df):
    """Capture the first function the operator passes to mapInArrow and wrap it to accept and return an Arrow table."""
    with patch.object(
        type(df), "mapInArrow", side_effect=InterruptedError
    ) as mock_map, pytest.raises(InterruptedError):
        operator(df)
    return lambda table: pa.Table.from_batches(
        mock_map.call_args.args[0](iter(table.to_batches(10_000)))
    )


def test_ordered_edge_merge_stays_within_memory_limit():
    edges = pa.table(
        {
            "reach": 1.0 + EDGE_INDICES,
            "a": pieces(1, EDGE_INDICES),
            "b": pieces(1, EDGE_INDICES + 1),
        }
    )
    merges, bytes_per_edge = measure_bytes_per_edge(
        lambda: hierarchy._merge_in_order(edges, 5)
    )
    assert set(merges["whole.size"].to_pylist()) == {NUM_EDGES + 1}
    assert merges["role"].to_pylist().count(hierarchy.ROLE_FALLS_OUT) == NUM_EDGES - 2
    assert bytes_per_edge < MAX_BYTES_PER_EDGE


def test_path_compression_stays_within_memory_limit(spark):
    edges = pa.table(
        {"node": pieces(EDGE_INDICES + 1, 0), "parent": pieces(EDGE_INDICES + 2, 0)}
    )
    compress_paths = capture_first_task_function(
        climb, spark.createDataFrame(edges[:1])
    )
    hops = np.ones(NUM_EDGES, np.int32)
    marks = pa.nulls(NUM_EDGES, pa.bool_())
    paths = pa.table([*edges.columns, hops, marks], ["node", "top", "hops", "mark"])
    actual, bytes_per_edge = measure_bytes_per_edge(lambda: compress_paths(paths))
    assert set(actual["top.size"].to_pylist()) == {NUM_EDGES + 1}
    np.testing.assert_array_equal(
        actual["hops"].take(np.argsort(actual["node.size"].to_numpy())),
        NUM_EDGES - EDGE_INDICES,
    )
    assert bytes_per_edge < MAX_BYTES_PER_EDGE


def test_path_contraction_stays_within_memory_limit(spark):
    hashes = np.random.default_rng(0).integers(2**62, size=NUM_EDGES + 1)
    edges = pa.table(
        {
            "a_hash": hashes[:-1],
            "a": pieces(1, EDGE_INDICES),
            "b_hash": hashes[1:],
            "b": pieces(1, EDGE_INDICES + 1),
        }
    )
    contract = capture_first_task_function(
        connected_components, spark.createDataFrame(edges.select(["a", "b"])[:1])
    )
    stars, bytes_per_edge = measure_bytes_per_edge(lambda: contract(edges))
    assert sorted(stars["vertex.id"].to_pylist()) == list(range(NUM_EDGES + 1))
    assert set(stars["centre.id"].to_pylist()) == {hashes.argmin()}
    assert bytes_per_edge < MAX_BYTES_PER_EDGE


def test_hash_collisions_do_not_merge_vertices(spark):
    edges = pa.table(
        {"a_hash": [7, 7], "a": ["p", "r"], "b_hash": [7, 7], "b": ["q", "s"]}
    )
    stars = capture_first_task_function(
        connected_components, spark.createDataFrame(edges.select(["a", "b"]))
    )(edges)
    assert stars.sort_by("vertex")["centre"].to_pylist() == ["p", "p", "r", "r"]
