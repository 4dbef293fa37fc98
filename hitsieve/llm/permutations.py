"""Pivot permutations and their inverted file for one bounded-size segment of vectors within a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hitsieve.functions.matrices import normalize_rows

_CHUNK_ROWS = 1024


def build_orthogonal_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Build unit pivots from sampled vectors, using random vectors if the sample is too small.

    Parallel pivots are redundant, so they are orthogonalized in groups as large as the dimension allows.
    """
    dim = sample.shape[1]
    pivots = np.random.default_rng(0).normal(size=(pivot_count, dim)) / (10 * dim**0.5)
    pivots[: len(sample)] += normalize_rows(sample)
    qr_factors = (
        np.linalg.qr(pivots[start : start + dim].T)
        for start in range(0, pivot_count, dim)
    )
    return np.vstack([(q * np.sign(np.diag(r))).T for q, r in qr_factors])


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of each vector's ``length`` nearest pivots, nearest first."""
    chunks = (
        vectors[start : start + _CHUNK_ROWS]
        for start in range(0, len(vectors), _CHUNK_ROWS)
    )
    return np.vstack(
        [
            np.argsort(-(chunk @ pivots.T), axis=1)[:, :length].astype(np.uint16)
            for chunk in chunks
        ]
    )


@dataclass(frozen=True)
class InvertedFile:
    """One posting list per pivot, delimited by the offsets in ``edges``.

    ``members`` holds the vector indices, and ``ranks`` the pivot's rank in each vector's permutation.
    """

    edges: np.ndarray
    members: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, permutations: np.ndarray, pivot_count: int) -> InvertedFile:
        """Build the posting lists from the output of :func:`find_nearest_pivots`."""
        members, ranks = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), permutations.shape[1]
        )
        offsets = np.append(
            0, np.cumsum(np.bincount(permutations.ravel(), minlength=pivot_count))
        )
        return cls(
            offsets.astype(np.int32), members.astype(np.int32), ranks.astype(np.int16)
        )

    def footrule(self, permutations: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from each query permutation to each indexed permutation.

        A missing pivot has rank ``length``, so disjoint permutations are ``length * (length + 1)`` apart. Each
        shared pivot subtracts ``2 * (length - r)``, where ``r`` is the larger of its two ranks. Only the posting
        lists of the queries' pivots therefore need to be read.
        """
        query_count, length = permutations.shape
        query_weights = np.zeros((len(self.edges) - 1, query_count), np.int16)
        query_weights[permutations, np.arange(query_count)[:, None]] = (
            length - np.arange(length)
        )
        overlap = np.zeros((len(self.members) // length, query_count), np.int16)
        for weights, (start, stop) in zip(query_weights, pairwise(self.edges)):
            if weights.any():
                overlap[self.members[start:stop]] += np.minimum(
                    length - self.ranks[start:stop, None], weights
                )
        return np.ascontiguousarray(length * (length + 1) - 2 * overlap.T)
