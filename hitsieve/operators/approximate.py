"""Approximate cosine nearest neighbours: the exact search, crossing only the closest boundaries of a query's leaf.

A single cell tree partitions the points into leaves of bounded size, so each point is stored once. A query's own
leaf gives a radius that contains its neighbours. In high dimensions, little of the offset to a neighbour points
towards any one boundary, so only boundaries within a fraction of that radius are crossed. This fraction, the reach,
is the smallest that achieves the target recall on a sample. Datasets that fit in one leaf are searched exactly.

Vectors with the same direction tie regardless of magnitude, so only the first few of them are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hitsieve.functions.keys import compute_digest
from hitsieve.functions.matrices import pack_vectors, rows_as_bytes
from hitsieve.operators.cell_trees import CellTrees, build_trees, with_packed_vector
from hitsieve.operators.cells import COSINE, embed
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.neighbors import (
    first_copies,
    search_exact,
    search_trees,
    exclude_self,
)
from hitsieve.operators.point_block import PointBlock
from hitsieve.operators.ranking import top_per_group
from hitsieve.sources.scratch import materialize

# A weighted mean of neighbours is sensitive to any miss, so projection needs higher recall than listing neighbours.
LISTING_RECALL, PLACING_RECALL = 0.97, 0.99
# Sending a query to a leaf costs as much as thousands of comparisons, so leaves are few and large.
LEAF_POINTS = 32_768
REACHES = [0.9**step for step in range(32)]
CALIBRATION_POINTS = 400
# Unit vectors within this tolerance have a cosine distance that rounds to 0.
SAME_DIRECTION = 2e-5


def find_approximate_neighbors(
    points: DataFrame, k: int, recall: float = LISTING_RECALL
) -> tuple[DataFrame, CellTrees | None]:
    """Return each point's ``id`` and approximate ``k`` nearest ``neighbors`` (excluding itself), and the trees used."""
    keyed = materialize(
        _with_directions(points.select("id", "vector"), "direction"), "directions"
    )
    representatives = materialize(
        first_copies(keyed, k + 1, col("direction")), "candidates"
    )
    candidates = representatives.drop("direction")
    trees = build_calibrated_trees(candidates, k + 1, recall)
    neighbors = exclude_self(search_leaves(candidates, candidates, k + 1, trees), k)

    duplicate_groups = representatives.groupBy("direction").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    duplicate_groups = materialize(
        duplicate_groups.filter(array_size("ids") > k), "crowds"
    )
    skipped = lookup_join(keyed.drop("vector"), duplicate_groups, "direction").filter(
        col("id") > col("ids")[k]
    )
    ties = transform(
        F.slice("ids", 1, k),
        lambda x: struct(lit(0.0).alias("distance"), x.alias("id")),
    )
    return neighbors.union(skipped.select("id", ties)), trees


def first_of_each_direction(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` points with the smallest ids for each vector direction, with their vectors packed."""
    return first_copies(
        _with_directions(points, "_direction"), k, col("_direction")
    ).drop("_direction")


def _with_directions(points: DataFrame, output_col: str) -> DataFrame:
    """Pack each ``vector`` and add a digest of its quantised direction."""

    def add_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = embed(batch["vector"], COSINE)
            quantized = np.rint(
                unit_vectors * (np.sqrt(unit_vectors.shape[1]) / SAME_DIRECTION)
            ).astype(np.int32)
            batch = batch.set_column(
                batch.column_names.index("vector"),
                "vector",
                pack_vectors(batch["vector"]),
            )
            yield batch.append_column(output_col, rows_as_bytes(quantized))

    keyed = points.mapInArrow(
        add_directions, with_packed_vector(points.schema).add(output_col, "binary")
    )
    return keyed.withColumn(output_col, compute_digest(col(output_col)))


def search_leaves(
    queries: DataFrame, points: DataFrame, k: int, trees: CellTrees | None
) -> DataFrame:
    """Return each query's ``id`` and ``neighbors`` from the leaves within reach, or by exact search without trees."""
    if trees is None:
        return search_exact(queries, points, k, COSINE)
    return search_trees(queries, points, k, COSINE, trees)


def build_calibrated_trees(
    points: DataFrame, k: int, recall: float
) -> CellTrees | None:
    """Build a tree with the smallest reach that achieves ``recall`` at ``k``. Return None if one leaf is enough."""
    tree = build_trees(points, points.count(), COSINE, LEAF_POINTS, k)
    if not tree.levels:
        return None
    pairs = _sample_ground_truth_pairs(points, k)
    targets = tree.assign(
        pairs.select(
            struct("query", "id").alias("id"), "query", col("end").alias("vector")
        )
    )
    # The radius from a query's own leaf is never below this true radius, so the measured recall is a lower bound.
    queries = pairs.groupBy("query").agg(
        first("own").alias("vector"), F.max("distance").alias("radius")
    )
    trials = queries.withColumn("reach", explode(lit(REACHES)))
    # Cosine distance is proportional to the squared Euclidean distance between unit vectors.
    trials = trials.withColumns(
        {"id": struct("query", "reach"), "radius": col("radius") * col("reach") ** 2}
    )
    hits = (
        tree.assign(trials)
        .select("query", "cell", "reach")
        .join(targets.select("query", "cell"), ["query", "cell"])
    )
    valid_reaches = (
        hits.groupBy("reach").count().filter(col("count") >= recall * pairs.count())
    )
    return replace(tree, reach=valid_reaches.agg(F.min("reach")).first()[0] or 1.0)


def _sample_ground_truth_pairs(points: DataFrame, k: int) -> DataFrame:
    """Pair each sampled ``query`` and its ``own`` vector with its exact neighbours.

    Each row holds one neighbour's ``id``, ``distance`` and vector (``end``).
    """
    sample = (
        points.select("id", "vector")
        .orderBy(xxhash64("id"), "id")
        .limit(CALIBRATION_POINTS)
        .toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = embed(sample["vector"], COSINE)
        radii = None
        for batch in batches:
            block = PointBlock(
                pa.table(batch.append_column("end", batch["vector"])), COSINE
            )
            neighbors, radii = block.nearest(queries, k, radii)
            yield from sample.append_column("neighbors", neighbors).to_batches()

    id_type, vector_type = (
        points.schema[name].dataType.simpleString() for name in ("id", "vector")
    )
    neighbor_type = f"struct<distance double, id {id_type}, end {vector_type}>"
    schema = f"query {id_type}, own {vector_type}, neighbors array<{neighbor_type}>"
    candidates = points.select("id", "vector").mapInArrow(search_batches, schema)
    nearest = top_per_group(
        candidates.select("query", "own", inline("neighbors")),
        "query",
        ["distance", "id"],
        k,
    )
    return materialize(nearest.filter("query != id").drop("place"), "true-pairs")
