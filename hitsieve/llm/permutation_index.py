"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is encoded as a permutation of its nearest pivots and added to their posting lists. A query ranks
vectors by the footrule distance between permutations, then reranks the closest fraction by exact inner
product. That fraction is calibrated against brute-force search on a sample of the queries, so recall holds
across data distributions.

The index is a table of bounded-size segments, each with its own inverted file. Every query block is joined
to every segment. Permutations ignore magnitude, so segments are range-partitioned by vector norm; identical
vectors may span many segments.

Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite element.
Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
A query's own id is excluded from its results. Only ``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hitsieve.llm.numbering import with_row_index
from hitsieve.llm.permutations import (
    InvertedFile,
    find_nearest_pivots,
    build_orthogonal_pivots,
)
from hitsieve.operators.ranking import top_per_group
from hitsieve.sources.scratch import materialize

# Footrule distances must fit in int16.
MAX_ORDER_LENGTH = 180
QUERY_BLOCK_SIZE = 4096
QUERY_BATCH_SIZE = 512

# Maps one query's footrule distances within a segment to the indices of the vectors to score exactly.
Shortlist = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PermutationIndex:
    """A ``pivots`` matrix and a materialized ``segments`` table with one row per segment."""

    pivots: np.ndarray
    order_length: int
    segments: DataFrame
    segment_count: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        calibration_queries: int = 200,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Ties are broken by ascending id.
        """
        queries = materialize(select_usable_vectors(queries), "queries")
        sample = queries.orderBy(xxhash64("vec_id")).limit(calibration_queries)
        rerank_fraction = self.share_for_recall(sample, k, target_recall)

        def select_candidates(distances: np.ndarray) -> np.ndarray:
            cutoff = min(
                len(distances) - 1, max(k, math.ceil(rerank_fraction * len(distances)))
            )
            return np.flatnonzero(distances <= np.partition(distances, cutoff)[cutoff])

        return self._nearest(queries, k, select_candidates).drop("depth")

    def share_for_recall(self, sample: DataFrame, k: int, recall: float) -> float:
        """Estimate the fraction of each segment to rerank, in footrule order, to reach ``recall`` on the sample."""
        ground_truth = self._nearest(
            sample, k, lambda distances: np.arange(len(distances))
        )
        return ground_truth.agg(percentile("depth", recall)).first()[0] or 0.0

    def _nearest(self, queries: DataFrame, k: int, shortlist: Shortlist) -> DataFrame:
        """Return the top ``k`` shortlisted vectors for each query.

        ``depth`` is the fraction of a result's segment with a smaller footrule distance to the query.
        """
        pivots = self.pivots
        order_length = self.order_length

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (row for batch in batches for row in batch.to_struct_array()):
                ids = pair["ids"].values.to_numpy()
                query_ids = pair["query_ids"].values.to_numpy()
                vectors, query_vectors = (
                    _to_padded_matrix(pair[name].values, pivots.shape[1])
                    for name in ("vectors", "queries")
                )
                postings = InvertedFile(
                    *(
                        pair[name].values.to_numpy()
                        for name in ("edges", "members", "ranks")
                    )
                )
                permutations = find_nearest_pivots(query_vectors, pivots, order_length)
                results = []
                distance_batches = map(
                    postings.footrule,
                    np.split(
                        permutations,
                        range(QUERY_BATCH_SIZE, len(permutations), QUERY_BATCH_SIZE),
                    ),
                )
                for query_id, query, distances in zip(
                    query_ids, query_vectors, chain.from_iterable(distance_batches)
                ):
                    indices = shortlist(distances)
                    indices = indices[ids[indices] != query_id]
                    # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
                    scores = np.einsum("ij,j->i", vectors[indices], query)
                    top_k = _best(scores, ids[indices], k)
                    depths = np.searchsorted(
                        np.sort(distances, kind="stable"), distances[indices[top_k]]
                    ) / len(ids)
                    results.append(
                        (
                            np.full(len(top_k), query_id),
                            ids[indices[top_k]],
                            scores[top_k],
                            depths,
                        )
                    )
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*results))),
                    ["query_id", "vec_id", "score", "depth"],
                )

        candidates = self._meetings(queries).mapInArrow(
            search_segments, "query_id long, vec_id long, score double, depth double"
        )
        ranked = top_per_group(
            candidates, "query_id", [desc("score"), col("vec_id")], k
        )
        return ranked.select(
            "query_id", col("place").alias("rank"), "vec_id", "score", "depth"
        )

    def _meetings(self, queries: DataFrame) -> DataFrame:
        """Return one row per (segment, query block) pair."""
        block_count = max(1, math.ceil(queries.count() / QUERY_BLOCK_SIZE))
        blocks = queries.groupBy(
            pmod(xxhash64("vec_id"), block_count).cast("int").alias("block")
        )
        blocks = blocks.agg(
            collect_list(struct("vec_id", "embedding")).alias("rows")
        ).select(
            "block",
            explode(sequence(lit(0), lit(self.segment_count - 1))).alias("segment"),
            col("rows.vec_id").alias("query_ids"),
            col("rows.embedding").alias("queries"),
        )
        segments = self.segments.withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        return segments.hint("merge").join(blocks, ["segment", "block"])


def build_index(
    vectors: DataFrame,
    pivot_count: int = 512,
    order_length: int = 64,
    segment_vectors: int = 4096,
) -> PermutationIndex:
    """Index every usable row, fitting the pivots on a hash-based sample of ``pivot_count`` rows."""
    if not 0 < order_length <= min(pivot_count, MAX_ORDER_LENGTH):
        raise ValueError(
            f"order_length must be from 1 to pivot_count, and at most {MAX_ORDER_LENGTH}."
        )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    indexed = with_row_index(
        select_usable_vectors(vectors), "position", [squared_norm, "vec_id"]
    )
    count, dim = indexed.agg(
        F.count("*"), coalesce(F.max(array_size("embedding")), lit(1))
    ).first()
    sample = (
        indexed.orderBy(xxhash64("vec_id"))
        .limit(pivot_count)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots = build_orthogonal_pivots(
        _to_padded_matrix(sample.combine_chunks(), dim), pivot_count
    )
    segment_count = max(1, math.ceil(count / segment_vectors))

    def index_segment(segment: pa.Table) -> pa.Table:
        embeddings = segment["embedding"].combine_chunks()
        postings = InvertedFile.of(
            find_nearest_pivots(
                _to_padded_matrix(embeddings, dim), pivots, order_length
            ),
            pivot_count,
        )
        nullable_embeddings = embeddings.cast(pa.list_(embeddings.type.value_type))
        columns = {
            "ids": segment["vec_id"].combine_chunks(),
            "vectors": nullable_embeddings,
        }
        columns |= {name: pa.array(values) for name, values in vars(postings).items()}
        segment_row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"segment": segment["segment"][:1], **segment_row})

    vector_type = indexed.schema["embedding"].dataType.simpleString()
    schema = f"segment int, ids array<long>, vectors array<{vector_type}>, "
    schema += "edges array<int>, members array<int>, ranks array<short>"
    segmented = indexed.withColumn(
        "segment", expr(f"CAST(position * {segment_count} div {max(count, 1)} AS INT)")
    )
    segments = materialize(
        segmented.groupBy("segment").applyInArrow(index_segment, schema), "segments"
    )
    return PermutationIndex(pivots, order_length, segments, segment_count)


def select_usable_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``embedding`` per ``vec_id``."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    usable = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return usable.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert to a float64 matrix, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because elements past ``dim`` would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
