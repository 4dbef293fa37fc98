"""Operations on the bounded subgraph held by one task, using vertex index arrays rather than Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize_columns(*columns: pa.ChunkedArray) -> np.ndarray:
    """Concatenate the columns and encode each value as its zero-based dense rank."""
    codes = None
    for fields in zip(*map(_flatten_fields, columns)):
        ranks = _dense_ranks(
            pa.concat_arrays([field.combine_chunks() for field in fields])
        )
        codes = (
            ranks
            if codes is None
            else _dense_ranks(pa.array(codes * len(ranks) + ranks))
        )
    return codes


def _dense_ranks(values: pa.Array) -> np.ndarray:
    return pc.rank(values, tiebreaker="dense").to_numpy().view(np.int64) - 1


def _flatten_fields(column: pa.ChunkedArray) -> Iterator[pa.ChunkedArray]:
    if not pa.types.is_struct(column.type):
        yield column
        return
    yield column.is_valid()
    for field in column.flatten():
        yield from _flatten_fields(field)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each vertex's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component, given edges ``(src, dst)``."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        labels = find_roots(labels)
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels
