"""Partition a vector space into nested Voronoi cells, so that nearby points are co-located in the same task.

Oversized cells are split recursively around centres fitted to a sample of their points. Each level's
centres are stored as a table, so their number is unbounded. Sampling is based on id hashes, so the
cells depend only on the points and the arguments, not on the cluster size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from hitsieve import limits
from hitsieve.functions.keys import hash_to_uniform
from hitsieve.functions.matrices import pack_vectors, to_matrix
from hitsieve.operators.cells import (
    SAMPLES_PER_CELL,
    embed,
    choose_split_pivots,
    to_squared_radii,
    route_to_leaves,
)
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize

MAX_CHILDREN = 256
# Target child size as a fraction of the limit, so that few children need to be split again.
TYPICAL_FILL = 1 / 3
ROWS_AT_ONCE = 10_000


@dataclass(frozen=True)
class TreeLevel:
    """A materialised table with the ``centres`` of each ``cell`` that is split at one depth."""

    table: DataFrame
    metric: str

    @cached_property
    def shipped(self) -> Broadcast | None:
        """A broadcast of the centres by cell, or None if their measured size exceeds the broadcast limit."""
        spark = self.table.sparkSession
        if limits.measure_bytes(self.table) > limits.get_max_broadcast_bytes(spark):
            return None
        return spark.sparkContext.broadcast(_centres_by_cell(self.table.toArrow()))


def _centres_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    return {
        cell.as_py(): to_matrix(centres.values)
        for cell, centres in zip(table["cell"], table["centres"])
    }


@dataclass(frozen=True)
class CellTrees:
    """One or more independent partitionings of the same space. ``roots`` holds the ids of their root cells.

    A search crosses the cell boundaries within ``reach`` times its radius. A reach of 1 makes it exact.
    """

    roots: range
    levels: Sequence[TreeLevel]
    reach: float = 1.0

    def assign(self, rows: DataFrame, pack: bool = False) -> DataFrame:
        """Return each ``(id, vector)`` row once per tree, with its leaf as ``cell``; see :meth:`descend`."""
        return self.descend(rows.withColumn("cell", self.each_root()), pack)

    def each_root(self) -> Column:
        """Return a column that explodes to one row per root."""
        return explode(lit(list(self.roots)).cast("array<long>"))

    def descend(self, rows: DataFrame, pack: bool = False) -> DataFrame:
        """Route rows from their ``cell`` to its nearest leaf or, if they have a ``radius``, to all leaves in reach.

        Consecutive broadcast levels are traversed in one step, because each plan step occupies its own Python worker.
        With ``pack``, vectors that traverse a level are packed by :func:`~hitsieve.functions.matrices.pack_vectors`.
        """
        for is_broadcast, run in itertools.groupby(
            self.levels, lambda level: level.shipped is not None
        ):
            for levels in [list(run)] if is_broadcast else [[level] for level in run]:
                rows = _descend(rows, levels, self.reach, pack)
        return rows


def with_packed_vector(schema: StructType) -> StructType:
    """Return a nullable copy of the schema with ``vector`` as a packed binary column."""
    fields = (
        StructField("vector", BinaryType()) if field.name == "vector" else field
        for field in schema.toNullable()
    )
    return StructType(list(fields))


def _descend(
    rows: DataFrame, levels: Sequence[TreeLevel], reach: float, pack: bool
) -> DataFrame:
    """Route rows through any number of broadcast levels, or through a single level that requires a join."""
    broadcasts = [level.shipped for level in levels]
    metric = levels[0].metric
    schema = with_packed_vector(rows.schema) if pack else rows.schema.toNullable()

    def route_batch(
        batch: pa.RecordBatch, centres: Sequence[dict]
    ) -> Iterator[pa.RecordBatch]:
        names = batch.column_names
        points = embed(batch["vector"], metric)
        radii = (
            reach**2 * to_squared_radii(batch["radius"].to_numpy(), points, metric)
            if "radius" in names
            else None
        )
        if pack:
            batch = batch.set_column(
                names.index("vector"), "vector", pack_vectors(batch["vector"])
            )
        for indices, cells in _iter_leaf_batches(
            route_to_leaves(points, batch["cell"].to_numpy(), centres, radii)
        ):
            yield batch.take(indices).set_column(
                names.index("cell"), "cell", pa.array(cells)
            )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route_batch(batch, [centres.value for centres in broadcasts])

    def route_tile(tile: pa.Table, tile_centres: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            route_batch(
                tile.combine_chunks().to_batches()[0], [_centres_by_cell(tile_centres)]
            )
        )

    if broadcasts[0] is not None:
        return rows.mapInArrow(route_batches, schema)
    centres = levels[0].table.withColumn("id", col("cell"))
    return meet_in_tiles(materialize(rows, "descending"), centres, route_tile, schema)


def _iter_leaf_batches(
    leaves: Iterator[tuple[int, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield ``[row indices, cell ids]`` arrays of bounded size, however many leaves each row is routed to."""
    buffer, count = [], 0
    for cell, rows in leaves:
        buffer.append(np.stack([rows, np.full(len(rows), cell)]))
        if (count := count + len(rows)) >= ROWS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)


def build_trees(
    points: DataFrame,
    point_count: int,
    metric: str,
    cell_points: int,
    least_points: int = 1,
    roots: range = range(1),
) -> CellTrees:
    """Build trees over ``(id, vector)`` points, with ``least_points`` to ``cell_points`` points per leaf.

    A leaf exceeds the limit only if no two centres can separate its points, as happens with duplicates.
    """
    samples_per_child = max(SAMPLES_PER_CELL, 3 * least_points)
    max_children = MAX_CHILDREN

    def split_cell(sample: pa.Table) -> pa.Table:
        vectors = embed(sample.sort_by("id")["vector"], metric)
        centres = choose_split_pivots(
            vectors, sample["children"][0].as_py(), least_points
        )
        centres_array = pa.array(
            [] if centres is None else [list(centres)], pa.list_(pa.list_(pa.float64()))
        )
        return pa.table(
            {"cell": sample["cell"][: len(centres_array)], "centres": centres_array}
        )

    trees = CellTrees(roots, [])
    points_to_split = trees.assign(points.select("id", "vector")).withColumn(
        "count", lit(point_count)
    )
    needs_split = point_count > cell_points
    while needs_split:
        child_count = least(
            ceil(col("count") / (TYPICAL_FILL * cell_points)), lit(max_children)
        )
        is_sampled = (
            hash_to_uniform(col("id"), col("cell")) * col("count")
            < samples_per_child * child_count
        )
        samples = (
            points_to_split.where(is_sampled)
            .withColumn("children", child_count)
            .groupBy("cell")
        )
        splits = samples.applyInArrow(
            split_cell, "cell long, centres array<array<double>>"
        )
        level = TreeLevel(materialize(splits, "centres"), metric)
        trees = CellTrees(roots, [*trees.levels, level])

        parents = points_to_split.select(
            "id", "vector", "cell", col("cell").alias("parent")
        )
        routed = CellTrees(roots, [level]).descend(parents, pack=True)
        routed = materialize(
            routed.where("cell != parent").drop("parent"), "split-points"
        )
        oversized = materialize(
            routed.groupBy("cell").count().where(col("count") > cell_points),
            "crowded-cells",
        )
        if needs_split := not oversized.isEmpty():
            points_to_split = lookup_join(routed, oversized, "cell")
    return trees


def meet_in_tiles(
    queries: DataFrame,
    points: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: StructType,
    max_rows_per_cell: float = math.inf,
) -> DataFrame:
    """Cogroup queries and points by ``cell`` and apply ``func``. Both need an ``id`` that is unique within a cell.

    A side with too many rows in a cell for one task is salted into buckets, each of which is paired with every
    bucket of the other side. This requires a count, unless ``max_rows_per_cell`` is known to be small.
    """
    block_points, sides = limits.get_points_per_block(queries.sparkSession), {
        "slice": queries,
        "shard": points,
    }
    keys = ["cell"]
    if max_rows_per_cell > block_points:
        keys += sides
        combined = reduce(
            DataFrame.union,
            (df.select("cell", lit(side).alias("side")) for side, df in sides.items()),
        )
        bucket_counts = [
            ceil(count_if(col("side") == side) / block_points).alias(side)
            for side in sides
        ]
        skewed_cells = materialize(
            combined.groupBy("cell")
            .agg(*bucket_counts)
            .where("slice > 1 OR shard > 1"),
            "crowded-tiles",
        )
        sides = {
            side: _assign_tiles(lookup_join(df, skewed_cells, "cell", "left"), side)
            for side, df in sides.items()
        }

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        result = (
            func(left.drop_columns(keys[1:]), right.drop_columns(keys[1:]))
            if len(left)
            else None
        )
        arrow_schema = to_arrow_schema(schema)
        return (
            arrow_schema.empty_table()
            if result is None
            else result.select(arrow_schema.names).cast(arrow_schema)
        )

    # Re-alias each side's columns to avoid ambiguous references when a table is cogrouped with itself.
    grouped_queries, grouped_points = (
        df.toDF(*df.columns).groupBy(*keys) for df in sides.values()
    )
    return grouped_queries.cogroup(grouped_points).applyInArrow(process_tile, schema)


def _assign_tiles(rows: DataFrame, own_side: str) -> DataFrame:
    """Replace the bucket counts with ids: hash each row to one bucket and replicate it across the other side's."""
    other_side = "shard" if own_side == "slice" else "slice"
    own_count, other_count = (greatest(side, lit(1)) for side in (own_side, other_side))
    salted = rows.withColumn(own_side, pmod(xxhash64("id", lit(own_side)), own_count))
    return salted.withColumn(other_side, explode(sequence(lit(0), other_count - 1)))
