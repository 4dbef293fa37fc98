"""An R-tree over count vectors for set similarity search within a single task.

Each set is mapped to a point by hashing its tokens into buckets and counting them. The overlap of two sets is
at most the sum of their points' element-wise minima. The same sum against a bounding box's upper corner bounds
the overlap with any set in that box. Nodes and pairs whose bound is too low are pruned, and the remaining
candidates are verified against the original sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

LEAF_POINTS = 16
FIRST_VERIFIED = 4


@dataclass(frozen=True)
class TreeNode:
    """The bounding box of the points from ``start`` to ``stop`` in tree order."""

    start: int
    stop: int
    upper_corner: np.ndarray
    smallest_size: int
    children: tuple[TreeNode, ...]


class CountTree:
    """An R-tree for a fixed Jaccard threshold, bulk-loaded from non-empty sorted arrays of distinct hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self.sets, self.threshold = sets, threshold
        self.sizes = np.array([len(tokens) for tokens in sets])
        # Scale the dimension with the mean set size: with fewer buckets than tokens, all points look alike.
        n_dims = 1 << int(self.sizes.mean()).bit_length()
        counts = np.stack(
            [
                np.bincount(tokens.view(np.int64) & (n_dims - 1), minlength=n_dims)
                for tokens in sets
            ]
        )
        self.points = counts.astype(np.min_scalar_type(counts.max()))
        self.order = np.arange(len(sets))
        self.root = self._load(0, len(sets))
        self.places = np.argsort(self.order)

    def _load(self, start: int, stop: int) -> TreeNode:
        members, children = self.order[start:stop], ()
        points = self.points[members]
        sizes = self.sizes[members]
        if len(members) > LEAF_POINTS:
            split_by_size = int(sizes.min()) < self.threshold * int(sizes.max())
            sort_keys = (
                sizes if split_by_size else points[:, points.var(axis=0).argmax()]
            )
            self.order[start:stop] = members[np.argsort(sort_keys, kind="stable")]
            children = self._load(start, (start + stop) // 2), self._load(
                (start + stop) // 2, stop
            )
        return TreeNode(start, stop, points.max(axis=0), int(sizes.min()), children)

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield each pair of sets that meets the threshold exactly once."""
        for point, candidates in self._candidates(np.arange(len(self.sets))):
            yield from ((point, other) for other in self._verified(point, candidates))

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, given known component ``labels``.

        Already connected sets are not compared, so ``n`` near-duplicates cost about ``n`` verifications.
        """
        labels = labels.copy()
        for point, candidates in self._candidates(labels):
            batch_size = FIRST_VERIFIED
            while len(candidates):
                for other in self._verified(point, candidates[:batch_size]):
                    if labels[other] != labels[point]:
                        labels[labels == labels[point]] = labels[other]
                        yield point, other
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                candidates = candidates[labels[candidates] != labels[point]]

    def _candidates(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each point with the earlier points in other components that pass the bound, most likely first."""
        stack = [(self.root, self.order)]
        while stack:
            node, queries = stack.pop()
            members = self.order[node.start : node.stop]
            queries = queries[self.places[queries] < node.stop]
            if (labels[members] == labels[members[0]]).all():
                queries = queries[labels[queries] != labels[members[0]]]
            queries = queries[
                self._bound_slack(queries, node.upper_corner, node.smallest_size) >= 0
            ]
            if len(queries) and node.children:
                stack += [(child, queries) for child in reversed(node.children)]
                continue
            for point in members.tolist() if len(queries) else ():
                others = queries[
                    (self.places[queries] < self.places[point])
                    & (labels[queries] != labels[point])
                ]
                slack = self._bound_slack(others, self.points[point], self.sizes[point])
                if num_candidates := np.count_nonzero(slack >= 0):
                    yield point, others[np.argsort(-slack)[:num_candidates]]

    def _bound_slack(
        self, queries: np.ndarray, corner: np.ndarray, size: int
    ) -> np.ndarray:
        return self._slack(
            np.minimum(self.points[queries], corner).sum(axis=1, dtype=np.int64),
            queries,
            size,
        )

    def _slack(self, overlaps: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
        """Return a margin that is non-negative where the overlap meets the threshold. Integers keep ties exact."""
        union_sizes = self.sizes[others] + size - overlaps
        return (
            self.threshold.denominator * overlaps
            - self.threshold.numerator * union_sizes
        )

    def _verified(self, point: int, others: np.ndarray) -> list[int]:
        query = self.sets[point]
        tokens = np.concatenate([self.sets[i] for i in others])
        sizes = self.sizes[others]
        is_shared = query.take(np.searchsorted(query, tokens), mode="clip") == tokens
        overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return others[self._slack(overlaps, others, len(query)) >= 0].tolist()
