"""A k-d tree over the points of a single task, with vectorised traversal for batches of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hitsieve.operators.cells import chunk_slices, squared_norms, add_rounding_margin

POINTS_PER_LEAF = 32
HOME_POINTS_PER_NEIGHBOR = 32
VALUES_PER_BATCH = 100_000


class BoxTree:
    """Finds Euclidean neighbour candidates in low dimensions, at a per-query cost that barely grows with point count.

    Each level splits every node in half along its widest axis. Node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray):
        count = len(points)
        self.depth = ((count - 1) // POINTS_PER_LEAF).bit_length()
        # Pad with duplicate points so that all leaves have the same size.
        indices = np.append(
            np.arange(count),
            np.linspace(0, count - 1, -count % 2**self.depth).astype(int),
        )
        slots = np.arange(len(indices))[None]
        self.cuts = []
        for _ in range(self.depth):
            members = indices[slots]
            half = slots.shape[1] // 2
            axes = np.ptp(
                points[members[:, :: max(1, half // POINTS_PER_LEAF)].T], axis=0
            ).argmax(axis=1)
            slots = np.take_along_axis(
                slots, points[members, axes[:, None]].argpartition(half), axis=1
            )
            self.cuts.append((axes, points[indices[slots[:, half]], axes]))
            slots = slots.reshape(-1, half)

        self.members = indices[slots]
        self.leaves = np.stack([axis[self.members] for axis in points.T], axis=1)
        self.boxes = [(self.leaves.min(axis=2), self.leaves.max(axis=2))]
        for _ in range(self.depth):
            low, high = self.boxes[0]
            self.boxes.insert(
                0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]))
            )
        # NaN sorts last and fails every radius check, so padding is never returned.
        self.leaves[:, 0][slots >= count] = np.nan

    def shortlist(
        self, queries: np.ndarray, k: int, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and point indices covering each query's ``k`` nearest within its radius, including ties."""
        max_sq_dists = add_rounding_margin(
            np.fmin(radii**2, self._home_radii(queries, k)), 0.0
        )
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries), int))]
        while stack:
            level, rows, nodes = stack.pop()
            (low, high), query_batch = self.boxes[level], queries.take(rows, axis=0)
            closest = np.minimum(
                np.maximum(query_batch, low.take(nodes, axis=0)),
                high.take(nodes, axis=0),
            )
            in_range = np.flatnonzero(
                squared_norms(closest - query_batch) <= max_sq_dists[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
            if level < self.depth:
                rows, nodes = np.tile(rows, 2), np.append(2 * nodes, 2 * nodes + 1)
                chunks = chunk_slices(len(rows), queries.shape[1], VALUES_PER_BATCH)
                stack += [(level + 1, rows[chunk], nodes[chunk]) for chunk in chunks]
                continue
            for chunk in chunk_slices(len(rows), self.leaves[0].size, VALUES_PER_BATCH):
                sq_dists = self._squared_distances(
                    queries[rows[chunk]], nodes[chunk, None]
                )
                row, slot = np.divmod(
                    np.flatnonzero(sq_dists <= max_sq_dists[rows[chunk], None]),
                    sq_dists.shape[1],
                )
                yield rows[chunk][row], self.members[nodes[chunk][row], slot]

    def _home_radii(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's squared distance to the ``k``-th nearest point in its subtree; NaN if there are fewer."""
        leaf_size = self.members.shape[1]
        radii = np.full(len(queries), np.nan)
        height = min(
            self.depth, (HOME_POINTS_PER_NEIGHBOR * k // leaf_size).bit_length()
        )
        if leaf_size << height < k:
            return radii
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), int)
        for axes, thresholds in self.cuts[: self.depth - height]:
            nodes = 2 * nodes + (queries[rows, axes[nodes]] >= thresholds[nodes])
        for chunk in chunk_slices(
            len(queries), self.leaves[0].size << height, VALUES_PER_BATCH
        ):
            sq_dists = self._squared_distances(
                queries[chunk], (nodes[chunk, None] << height) + np.arange(2**height)
            )
            radii[chunk] = np.partition(sq_dists, k - 1)[:, k - 1]
        return radii

    def _squared_distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Compute the squared distances from each query to all points in its row of ``leaves``."""
        offsets = self.leaves.take(leaves, axis=0)
        offsets -= queries[:, None, :, None]
        return np.einsum("qlap,qlap->qlp", offsets, offsets).reshape(len(queries), -1)
