"""Tests that a layout epoch processes edges in bounded batches, regardless of the number of edges in a block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from hitsieve.functions.matrices import from_matrix
from hitsieve.operators import layout

POINTS, ARCS = 4000, 40_000


def measure_relax_block_memory():
    rng = np.random.default_rng(0)
    key_columns = {
        "id": np.arange(POINTS + 50),
        "block": np.arange(POINTS + 50) // POINTS,
    }
    points = pa.table(
        key_columns | {"vector": from_matrix(rng.normal(size=(POINTS + 50, 5)))}
    )
    endpoints = {
        "id": np.arange(ARCS) % POINTS,
        "other": rng.integers(POINTS, size=ARCS),
    }
    edge_attributes = {"weight": np.ones(ARCS), "is_mutual": np.zeros(ARCS, bool)}
    edges = pa.table(
        endpoints | edge_attributes | {"end": points["vector"].take(endpoints["other"])}
    )
    tracemalloc.start()
    try:
        result = layout._optimize_block(
            points[:POINTS],
            edges,
            points[POINTS:],
            np.full(3, 0.5),
            (1.6, 0.9),
            9000,
            [0],
        )
        return result, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_epoch_stays_within_memory_limit():
    assert measure_relax_block_memory()[1] < 25


def test_layout_is_independent_of_edge_batch_size(monkeypatch):
    expected, _ = measure_relax_block_memory()
    monkeypatch.setattr(layout, "ARCS_AT_ONCE", 2 * ARCS)
    assert measure_relax_block_memory()[0] == expected
