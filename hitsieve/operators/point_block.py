"""Task-local nearest-neighbour search for a batch of queries against bounded blocks of points."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitsieve.functions.matrices import to_lists
from hitsieve.operators.box_tree import BoxTree
from hitsieve.operators.cells import (
    COSINE,
    COSINE_DECIMALS,
    PAIRS_PER_BATCH,
    TIE_TOLERANCE,
    embed,
    chunk_slices,
    rows_by_cell,
    to_squared_radii,
    route_to_leaves,
)

POINTS_PER_GROUP = 16
POINT_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 10_000
COSINE_BATCH_SIZE = 2_000_000
EXACT_PAIR_BATCH_SIZE = 1024

# Parallel arrays of query indices and point indices; matches also include distances.
Pairs = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class PointBlock:
    """Searchable points with an ``id`` and a ``vector``. Any extra columns are returned with each match.

    An index generates candidates in bounded batches. Distances are then computed
    per pair, so a pair gets the same distance regardless of which task processes it.
    """

    def __init__(self, points: pa.Table, metric: str):
        order = pc.sort_indices(points, [("id", "ascending")]).to_numpy()
        self.metric = metric
        self.details = points.drop_columns("vector").take(order)
        self.points = _embed_in_order(points["vector"], order, metric)
        self.index = (
            _CosineScan(self.points) if metric == COSINE else BoxTree(self.points)
        )

    def nearest(
        self, queries: np.ndarray, k: int, radii: np.ndarray | None = None
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's ``k`` nearest points and its radius (the ``k``-th distance, if ``k`` are found).

        Ties are broken by id. Points beyond a given radius may be omitted. Duplicate queries are searched once.
        """
        row_bytes = np.ascontiguousarray(queries).view(f"V{queries[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        radii = np.full(len(unique_idx), np.inf) if radii is None else radii[unique_idx]
        chunks = chunk_slices(len(unique_idx), 1, QUERY_BATCH_SIZE)
        matches = [
            self._best(queries[unique_idx[chunk]], k, radii[chunk]) for chunk in chunks
        ]
        counts, point_idx, distances = map(np.concatenate, zip(*matches))

        has_k_matches = counts == k
        radii[has_k_matches] = distances[np.cumsum(counts)[has_k_matches] - 1]
        neighbors = self.details.take(point_idx).add_column(
            0, "distance", pa.array(distances)
        )
        fields = [column.combine_chunks() for column in neighbors.columns]
        neighbor_lists = to_lists(
            pa.StructArray.from_arrays(fields, neighbors.column_names), counts
        )
        return neighbor_lists.take(inverse_idx), radii[inverse_idx]

    def _best(
        self, queries: np.ndarray, k: int, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the match count per query, and the point index and distance of each match in sorted order."""
        buffered = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        unsorted_count = 0
        for query_idx, point_idx in self.index.shortlist(queries, k, radii):
            distances = np.empty(len(query_idx))
            for chunk in chunk_slices(len(query_idx), 1, EXACT_PAIR_BATCH_SIZE):
                distances[chunk] = self._distances(
                    queries[query_idx[chunk]], self.points[point_idx[chunk]]
                )
            buffered.append((query_idx, point_idx, distances))
            if (unsorted_count := unsorted_count + len(query_idx)) > PAIRS_PER_BATCH:
                buffered = [_top_k_matches(buffered, k)]
                unsorted_count = 0
        query_idx, point_idx, distances = _top_k_matches(buffered, k)
        return np.bincount(query_idx, minlength=len(queries)), point_idx, distances

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.metric == COSINE:
            return np.round(
                np.abs(1.0 - np.einsum("ij,ij->i", left, right)), COSINE_DECIMALS
            )
        return np.sqrt(np.square(left - right).sum(axis=1))


def _embed_in_order(
    vectors: pa.ChunkedArray, order: np.ndarray, metric: str
) -> np.ndarray:
    """Unpack the vectors into a matrix in the given order, in batches because unpacking makes several copies."""
    points = np.empty((len(vectors), embed(vectors[:1], metric).shape[1]))
    target_rows = np.argsort(order)
    for chunk in chunk_slices(len(vectors), 1, POINT_BATCH_SIZE):
        unpacked = embed(vectors[chunk], metric)
        if unpacked.shape[1] != points.shape[1]:
            raise ValueError("Vectors must all have the same number of elements.")
        points[target_rows[chunk]] = unpacked
    return points


def _top_k_matches(batches: Sequence[Matches], k: int) -> Matches:
    query_idx, point_idx, distances = map(np.concatenate, zip(*batches))
    # The smallest integer type sorts several times faster.
    order = np.lexsort(
        (point_idx, distances, query_idx.astype(np.min_scalar_type(QUERY_BATCH_SIZE)))
    )
    counts = np.bincount(query_idx)
    top_k = order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


class _CosineScan:
    """Brute-force cosine candidate search over unit vectors, since trees prune very little in high dimensions.

    Uses single precision with an error margin, falling back to double when there are too many near-duplicates.
    """

    def __init__(self, points: np.ndarray):
        self.points = points

    def shortlist(
        self, queries: np.ndarray, k: int, radii: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield candidate pairs covering each query's ``k`` nearest points within its radius, including ties."""
        count, width = self.points.shape
        num_groups = max(POINTS_PER_GROUP * k, -(-count // POINTS_PER_GROUP))
        padded_count = num_groups * -(-count // num_groups)
        points_by_precision = self.points.astype(np.float32), self.points
        for chunk in chunk_slices(len(queries), padded_count, COSINE_BATCH_SIZE):
            for points in points_by_precision:
                cosines = np.empty((len(queries[chunk]), padded_count), points.dtype)
                np.matmul(
                    queries[chunk].astype(points.dtype),
                    points.T,
                    out=cosines[:, :count],
                )
                cosines[:, count:] = -np.inf
                cosines = cosines.reshape(len(cosines), -1, num_groups)
                # The top k group maxima come from k distinct points, so they bound the distance to the k nearest.
                group_max = cosines.max(axis=1)
                threshold = np.maximum(
                    np.partition(group_max, -k)[:, -k],
                    1.0 - np.minimum(radii[chunk], 2.0),
                )
                threshold -= (
                    TIE_TOLERANCE + 2 * (width + 2) * np.finfo(points.dtype).eps
                )
                row, group = np.divmod(
                    np.flatnonzero(group_max >= threshold[:, None]), num_groups
                )
                if len(row) <= 4 * k * len(group_max):
                    break
            for batch in chunk_slices(max(len(row), 1), POINTS_PER_GROUP):
                pair_idx, member_idx = np.nonzero(
                    cosines[row[batch], :, group[batch]] >= threshold[row[batch], None]
                )
                yield chunk.start + row[batch][
                    pair_idx
                ], member_idx * num_groups + group[batch][pair_idx]


class BlockForest:
    """Cell trees with one ``PointBlock`` per leaf, for point sets small enough to broadcast to every task."""

    def __init__(
        self,
        points: pa.Table,
        metric: str,
        roots: range,
        levels: Sequence[Mapping[int, np.ndarray]],
        reach: float,
    ):
        self.metric = metric
        self.roots = roots
        self.levels = levels
        self.reach = reach
        members = points.drop_columns("cell").combine_chunks()
        self.blocks = {
            cell: PointBlock(members.take(rows), metric)
            for cell, rows in rows_by_cell(points["cell"].to_numpy())
        }

    def nearest(self, queries: np.ndarray, k: int) -> pa.ListArray:
        """Return each query's ``k`` nearest points, searching its own leaves and those within ``reach``."""
        query_indices, matches = [], []

        def search(cell: int, query_idx: np.ndarray, radii: np.ndarray) -> np.ndarray:
            neighbor_lists, radii = self.blocks[cell].nearest(
                queries[query_idx], k, radii
            )
            query_indices.append(np.repeat(query_idx, neighbor_lists.value_lengths()))
            matches.append(neighbor_lists.flatten())
            return radii

        for root in self.roots:
            start_cells = np.full(len(queries), root)
            home_cells, radii = np.empty_like(start_cells), np.full(
                len(queries), np.inf
            )
            for cell, query_idx in route_to_leaves(queries, start_cells, self.levels):
                home_cells[query_idx], radii[query_idx] = cell, search(
                    cell, query_idx, radii[query_idx]
                )
            if self.levels and self.reach:
                squared_radii = self.reach**2 * to_squared_radii(
                    radii, queries, self.metric
                )
                for cell, query_idx in route_to_leaves(
                    queries, start_cells, self.levels, squared_radii
                ):
                    if len(probe_idx := query_idx[home_cells[query_idx] != cell]):
                        search(cell, probe_idx, radii[probe_idx])
        return _top_k_distinct(
            np.concatenate(query_indices), pa.concat_arrays(matches), k
        )


def _top_k_distinct(
    query_idx: np.ndarray, matches: pa.StructArray, k: int
) -> pa.ListArray:
    ids = pc.rank(matches.field("id"), tiebreaker="dense").to_numpy()
    order = np.lexsort((ids, matches.field("distance").to_numpy(), query_idx))
    order = order[
        np.append(True, (np.diff(ids[order]) != 0) | (np.diff(query_idx[order]) != 0))
    ]
    counts = np.bincount(query_idx[order])
    top_k = order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
    return to_lists(matches.take(top_k), np.minimum(counts, k))
