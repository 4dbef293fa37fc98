"""Nearest-neighbor search for unseen rows against the points of a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type

from hitsieve import limits
from hitsieve.functions.keys import compute_digest
from hitsieve.functions.matrices import restore_nulls
from hitsieve.operators.approximate import (
    PLACING_RECALL,
    build_calibrated_trees,
    first_of_each_direction,
    search_leaves,
)
from hitsieve.operators.cell_trees import CellTrees
from hitsieve.operators.cells import COSINE, embed
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.neighbors import first_copies, neighbors_type, search_exact
from hitsieve.operators.point_block import BlockForest
from hitsieve.sources.scratch import materialize


class FittedPoints:
    """Nearest-neighbor index over a model's fitted points.

    Search is exact unless ``trees`` from :mod:`~hitsieve.operators.approximate` are given, in which case
    it runs leaf by leaf.

    If the measured size of the points is within the broadcast limit, they are indexed once and broadcast, so
    any number of rows can be searched without a shuffle. Otherwise the distinct query vectors are joined by
    cell. Both strategies return the same neighbors, and a row's neighbors never depend on other rows.
    """

    def __init__(
        self, points: DataFrame, k: int, metric: str, trees: CellTrees | None = None
    ):
        self.points = points
        self.k = k
        self.metric = metric
        self.trees = trees

    @classmethod
    def approximate(cls, points: DataFrame, k: int) -> FittedPoints:
        """Build an approximate cosine index with trees calibrated on ``points``."""
        candidates = materialize(first_of_each_direction(points, k + 1), "candidates")
        return cls(
            candidates,
            k,
            COSINE,
            build_calibrated_trees(candidates, k + 1, PLACING_RECALL),
        )

    @cached_property
    def _total_bytes(self) -> int:
        return limits.measure_bytes(self.points)

    @property
    def is_shipped(self) -> bool:
        """Whether the index can be broadcast and searched without a shuffle."""
        trees = self.trees or CellTrees(range(1), [])
        fits_broadcast = self._total_bytes * len(
            trees.roots
        ) <= limits.get_max_broadcast_bytes(self.points.sparkSession)
        return fits_broadcast and all(
            level.shipped is not None for level in trees.levels
        )

    def with_neighbors(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        """Add each row's neighbors, with all fitted point columns. Null if the vector is null or the index is empty."""
        if not self._total_bytes:
            return df.withColumn(
                output_col, lit(None).cast(neighbors_type(self.points))
            )
        if self.is_shipped:
            return df.withColumn(output_col, self._search_shipped(col(vector_col)))
        return apply_per_distinct_vector(
            df,
            col(vector_col),
            lambda queries: self.search(queries).toDF("id", output_col),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``id`` and ``neighbors`` for a table of query vectors with unique ids."""
        if self.is_shipped:
            return self.with_neighbors(queries, "vector", "neighbors").drop("vector")
        candidates = materialize(self._candidates(), "candidates")
        if self.trees is None:
            return search_exact(queries, candidates, self.k, self.metric)
        return search_leaves(queries, candidates, self.k, self.trees)

    def _candidates(self) -> DataFrame:
        return (first_copies if self.trees is None else first_of_each_direction)(
            self.points, self.k + 1
        )

    @cached_property
    def _shipped(self) -> Broadcast:
        trees = self.trees or CellTrees(range(1), [])
        pivots_by_level = [level.shipped.value for level in trees.levels]
        forest = BlockForest(
            trees.assign(self._candidates()).toArrow(),
            self.metric,
            trees.roots,
            pivots_by_level,
            trees.reach,
        )
        # Broadcasts use plain pickle, which would require this package on the executors.
        # Serialize arrays as out-of-band buffers so tasks can read them without a second copy.
        buffers = []
        pickled = cloudpickle.dumps(
            forest,
            5,
            buffer_callback=lambda buffer: buffers.append(bytes(buffer.raw())),
        )
        return self.points.sparkSession.sparkContext.broadcast((pickled, buffers))

    def _search_shipped(self, vector: Column) -> Column:
        broadcast_index = self._shipped
        k = self.k
        metric = self.metric
        result_type = neighbors_type(self.points)

        @arrow_udf(result_type)
        def find_neighbors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pickled, buffers = broadcast_index.value
            forest = cloudpickle.loads(pickled, buffers=buffers)
            for vectors in batches:
                if vectors.null_count == len(vectors):
                    yield pa.nulls(len(vectors), to_arrow_type(result_type))
                else:
                    yield restore_nulls(
                        vectors, forest.nearest(embed(vectors.drop_null(), metric), k)
                    )

        return find_neighbors(vector)


def apply_per_distinct_vector(
    df: DataFrame, vector: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct vectors and join its results, keyed by ``id``, back to ``df``.

    Null vectors get null results. Only vectors and results are materialized, and ``df`` is joined once.
    """
    vectors = (
        df.select(compute_digest(vector).alias("id"), vector.alias("vector"))
        .dropna()
        .distinct()
    )
    results = materialize(
        transform(materialize(vectors, "distinct-vectors")), "vector-results"
    )
    keyed_df = df.withColumn("_digest", compute_digest(vector))
    return lookup_join(
        keyed_df, results.withColumnRenamed("id", "_digest"), "_digest", "left"
    ).drop("_digest")
