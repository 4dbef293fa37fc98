"""Exact nearest-neighbour joins between tables of ``(id, vector)`` points, without comparing all pairs.

The join follows Lu, Shen, Chen and Ooi (2012). Points are partitioned into Voronoi cells. Each query
first searches its own cell, which gives an upper bound on the distance to its neighbours, and
is then routed only to the other cells within that radius. Both passes are cogroups of
tiles with a bounded number of points and queries.

Neighbours are returned as an array of ``struct<distance, id, ...>``, sorted by distance and then by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hitsieve import limits
from hitsieve.functions.keys import compute_digest
from hitsieve.operators.cell_trees import CellTrees, build_trees, meet_in_tiles
from hitsieve.operators.cells import embed
from hitsieve.operators.point_block import QUERY_BATCH_SIZE, PointBlock
from hitsieve.sources.scratch import materialize

# Lower bound when shrinking cells to keep all cores busy. Cell size does not affect exact results.
SMALLEST_CELL_LIMIT = 4096


def neighbor_lists(
    points: DataFrame, k: int, metric: str, are_distinct: bool = False
) -> DataFrame:
    """Return each point's unique ``id`` and its ``k`` nearest ``neighbors``, excluding itself.

    Set ``are_distinct`` when the vectors are unique to skip the step that limits duplicates.
    """
    points = points.select("id", "vector")
    candidates = (
        points
        if are_distinct
        else materialize(first_copies(points, k + 1), "candidates")
    )
    return exclude_self(search_exact(points, candidates, k + 1, metric), k)


def exclude_self(df: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` neighbours other than the point itself."""
    others = F.filter("neighbors", lambda neighbor: neighbor["id"] != col("id"))
    return df.select("id", F.slice(others, 1, k).alias("neighbors"))


def explode_neighbors(df: DataFrame) -> DataFrame:
    """Return one row per neighbour, with a one-based ``neighbor_rank``, ``neighbor_id`` and ``distance``."""
    exploded = df.select(
        "*", posexplode_outer("neighbors").alias("_index", "_neighbor")
    )
    return exploded.filter(col("_index").isNotNull()).select(
        *[name for name in df.columns if name != "neighbors"],
        (col("_index") + 1).alias("neighbor_rank"),
        col("_neighbor.id").alias("neighbor_id"),
        "_neighbor.distance",
    )


def neighbors_type(points: DataFrame) -> ArrayType:
    """Return the Spark type of the ``neighbors`` column for these points."""
    fields = [
        field
        for field in points.schema.toNullable()
        if field.name not in ("vector", "cell")
    ]
    return ArrayType(StructType([StructField("distance", DoubleType()), *fields]))


def first_copies(points: DataFrame, k: int, digest: Column | None = None) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector, since further duplicates can never be selected.

    Spark also applies this limit map-side.
    """
    digest = compute_digest(col("vector")) if digest is None else digest
    duplicate_rank = row_number().over(
        Window.partitionBy(digest["high"], digest["low"]).orderBy("id")
    )
    return (
        points.withColumn("_copy", duplicate_rank)
        .filter(col("_copy") <= k)
        .drop("_copy")
    )


def search_exact(
    queries: DataFrame, points: DataFrame, k: int, metric: str
) -> DataFrame:
    """Return ``id`` and exact ``neighbors`` for each ``(id, vector)`` query. Neighbours carry the points' columns."""
    spark = points.sparkSession
    point_count = points.count()
    max_rows = point_count if queries is points else max(point_count, queries.count())
    points_per_core = max(
        SMALLEST_CELL_LIMIT, point_count // spark.sparkContext.defaultParallelism
    )
    tree = build_trees(
        points,
        point_count,
        metric,
        min(points_per_core, limits.get_points_per_block(spark)),
    )
    return search_trees(queries, points, k, metric, tree, max_rows)


def search_trees(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    metric: str,
    trees: CellTrees,
    max_rows: float = math.inf,
) -> DataFrame:
    """Return ``id`` and ``neighbors`` for each query, searching its own leaves and those within ``trees.reach``."""
    if not trees.levels:
        return merge_neighbor_lists(
            search_cells(
                trees.assign(queries), trees.assign(points), k, metric, max_rows
            ),
            k,
        )

    point_cells = materialize(trees.assign(points, pack=True), "placed-points")
    query_cells = (
        point_cells
        if queries is points
        else materialize(trees.assign(queries, pack=True), "placed-queries")
    )
    if not trees.reach:
        return merge_neighbor_lists(
            search_cells(query_cells, point_cells, k, metric, max_rows), k
        )
    initial = search_cells(
        query_cells, point_cells, k, metric, max_rows, carry=["vector", "cell"]
    )
    # An oversized cell spans several tiles, and a query's radius must not depend on how the cell was split.
    if (
        not point_cells.groupBy("cell")
        .count()
        .filter(col("count") > limits.get_points_per_block(points.sparkSession))
        .isEmpty()
    ):
        initial = merge_neighbor_lists(initial, k, carry=["vector", "cell"])
    initial = materialize(initial, "home-neighbors")

    radius = coalesce(get("neighbors.distance", k - 1), lit(math.inf))
    radius_queries = initial.select(
        "id", "vector", col("cell").alias("home"), radius.alias("radius")
    )
    probes = trees.assign(radius_queries).filter("cell != home").drop("home")
    initial = initial.select("id", "neighbors")
    extra = search_cells(probes, point_cells, k, metric, max_rows)
    return (
        _merge_extra_neighbors(initial, extra, k)
        if len(trees.roots) == 1
        else merge_neighbor_lists(initial.union(extra), k)
    )


def _merge_extra_neighbors(initial: DataFrame, extra: DataFrame, k: int) -> DataFrame:
    """Merge the few ``extra`` neighbours from other leaves into ``initial``, which has one list per ``id``."""
    extra_by_id = extra.groupBy(col("id").alias("gainer")).agg(
        flatten(collect_list("neighbors")).alias("gained")
    )
    merged = F.slice(sort_array(concat("neighbors", "gained")), 1, k)
    joined = initial.join(extra_by_id, col("id").eqNullSafe(col("gainer")), "left")
    return joined.select("id", coalesce(merged, "neighbors").alias("neighbors"))


def search_cells(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    metric: str,
    max_rows: float = math.inf,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Search each query's ``cell``, returning ``id``, ``carry`` columns and ``neighbors`` for queries with matches.

    An optional ``radius`` column on the queries limits the search. An oversized cell yields a row per query and tile.
    """
    query_cols = ["id", *carry]
    schema = StructType(
        [
            *queries.select(*query_cols).schema.toNullable(),
            StructField("neighbors", neighbors_type(points)),
        ]
    )

    def search(query_tile: pa.Table, block: pa.Table) -> pa.Table | None:
        if not len(block):
            return None
        return pa.concat_tables(
            _search_tile(
                query_tile,
                PointBlock(block.drop_columns("cell"), metric),
                k,
                query_cols,
            )
        )

    return meet_in_tiles(queries, points, search, schema, max_rows)


def _search_tile(
    queries: pa.Table, block: PointBlock, k: int, query_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Unpack and search the queries in batches, since a search holds several double-precision copies of them."""
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        radii = batch["radius"].to_numpy() if "radius" in batch.column_names else None
        matches, _ = block.nearest(embed(batch["vector"], block.metric), k, radii)
        yield batch.select(query_cols).append_column("neighbors", matches).filter(
            pc.greater(matches.value_lengths(), 0)
        )


def merge_neighbor_lists(
    partial_lists: DataFrame, k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Merge and deduplicate ``neighbors`` per ``id``, keeping the ``k`` nearest and the ``carry`` columns."""
    merged = sort_array(flatten(collect_list("neighbors"))).alias("found")
    deduped = F.filter(
        "found",
        lambda neighbor, i: ~neighbor["id"].eqNullSafe(get("found", i - 1)["id"]),
    )
    return (
        partial_lists.groupBy("id", *carry)
        .agg(merged)
        .select("id", *carry, F.slice(deduped, 1, k).alias("neighbors"))
    )
