"""Connected components and minimum spanning forests of edge tables, using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from hitsieve import limits
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.local_graphs import factorize_columns, label_components
from hitsieve.sources.scratch import materialize


class DisjointSets:
    """Union-find for a bounded subgraph within a single task. Each set is represented by its smallest member."""

    def __init__(self) -> None:
        self.parents: dict = {}

    def find(self, member: Hashable) -> Hashable:
        """Return the root (smallest member) of the set containing ``member``."""
        parents = self.parents
        while (parent := parents.setdefault(member, member)) != member:
            parents[member] = parents[parent]
            member = parents[parent]
        return member

    def union(self, first: Hashable, second: Hashable) -> bool:
        """Merge the two members' sets and return True if they were disjoint."""
        min_root, max_root = sorted((self.find(first), self.find(second)))
        self.parents[max_root] = min_root
        return min_root != max_root


def iterate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples. Structs are also converted to tuples so they can be used as keys."""
    for batch in batches:
        yield from zip(*[_to_python_list(column) for column in batch.columns])


def _to_python_list(column: pa.Array) -> list:
    if pa.types.is_struct(column.type):
        values = zip(*map(_to_python_list, column.flatten()))
        return [
            value if is_valid else None
            for value, is_valid in zip(values, _to_python_list(column.is_valid()))
        ]
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch. Inverse of :func:`iterate_rows`."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of a two-column edge table with its ``component``, identified by a member vertex.

    Each task contracts its edges into stars, like a map-side combiner. Vertices shared between
    tasks link their stars, and those links form the smaller graph for the next iteration. Even a
    high-degree vertex produces only one row per task. Each star is centred on its minimum-hash
    vertex, with a new salt per iteration, so long paths also shrink by a constant factor.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b")
    mappings = []
    is_last_iteration = False
    while True:
        centres = sort_array(collect_set(struct("hash", "centre")))["centre"]
        stars = _contract_locally(edges, salt=len(mappings))
        vertex_centres = materialize(
            stars.groupBy("vertex").agg(centres.alias("centres")), "stars"
        )
        mappings.append(
            vertex_centres.select("vertex", col("centres")[0].alias("component"))
        )
        links = (
            vertex_centres.select(
                explode("centres").alias("a"), col("centres")[0].alias("b")
            )
            .filter("a != b")
            .distinct()
        )
        if is_last_iteration or not (link_count := links.count()):
            return reduce(_compose_component_mappings, reversed(mappings))
        is_last_iteration = link_count <= limits.get_rows_per_task(spark)
        edges = links.repartitionByRange(
            limits.get_task_count(spark, link_count), "a", "b"
        )


def _contract_locally(edges: DataFrame, salt: int) -> DataFrame:
    chunk_rows = limits.get_rows_per_task(edges.sparkSession)
    vertex_type = edges.schema["a"].dataType.simpleString()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, chunk_rows):
            yield from _compute_star_edges(chunk).to_batches()

    hashed_edges = edges.withColumns(
        {f"{endpoint}_hash": xxhash64(lit(salt), endpoint) for endpoint in "ab"}
    )
    typed_edges = hashed_edges.withColumns(
        {endpoint: col(endpoint).cast(vertex_type) for endpoint in "ab"}
    )
    return typed_edges.mapInArrow(
        contract_partition, f"vertex {vertex_type}, hash long, centre {vertex_type}"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table[:batch_size]
            buffer = table[batch_size:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _compute_star_edges(edges: pa.Table) -> pa.Table:
    """Map each ``vertex`` to the minimum ``hash`` in its component and the ``centre`` vertex with that hash."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    hashes = np.append(edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy())
    codes = factorize_columns(endpoints)
    index_by_code = np.empty(codes.max() + 1, int)
    index_by_code[codes] = np.arange(len(codes))
    hash_order = np.argsort(hashes[index_by_code], kind="stable")
    vertices = index_by_code[hash_order]
    centres = vertices[
        label_components(len(vertices), *np.split(np.argsort(hash_order)[codes], 2))
    ]
    return pa.table(
        {
            "vertex": endpoints.take(vertices),
            "hash": hashes[centres],
            "centre": endpoints.take(centres),
        }
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return materialize(
        relabel(earlier, "component", later).select("vertex", "component"), "components"
    )


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a two-column old-to-new mapping. Unmapped values are unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def minimum_spanning_forest(edges: DataFrame, weight_col: str) -> DataFrame:
    """Compute the minimum spanning forest of edges with ``low_id``, ``high_id`` and ``weight_col`` columns.

    Ties are broken by id, so the result is unique. Each Boruvka iteration selects every component's
    minimum-weight edge, which at least halves the number of components. Once the contracted graph
    fits in one task, Kruskal's algorithm completes the forest.
    """
    edge = struct(weight_col, "low_id", "high_id").alias("edge")
    remaining = materialize(
        edges.select(edge, col("low_id").alias("a"), col("high_id").alias("b")), "edges"
    )
    forest_parts = []
    while remaining.count() > limits.get_rows_per_task(edges.sparkSession):
        incident_edges = remaining.select(
            explode(array("a", "b")).alias("end"),
            struct("edge", "a", "b").alias("choice"),
        )
        min_edges = materialize(
            incident_edges.groupBy("end")
            .agg(F.min("choice").alias("choice"))
            .select("choice.*"),
            "lightest",
        )
        forest_parts.append(min_edges)
        components = connected_components(min_edges.select("a", "b"))
        cross_edges = relabel(
            relabel(remaining, "a", components), "b", components
        ).filter("a != b")
        pairs = cross_edges.groupBy(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        remaining = materialize(
            pairs.agg(F.min("edge").alias("edge")).select("edge", "a", "b"), "edges"
        )

    def run_kruskal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = DisjointSets()
        for batch in batches:
            yield batch.filter(
                [sets.union(a, b) for a, b in iterate_rows([batch.select(["a", "b"])])]
            )

    forest_parts.append(
        remaining.coalesce(1)
        .sortWithinPartitions("edge")
        .mapInArrow(run_kruskal, remaining.schema)
    )
    return (
        reduce(DataFrame.union, forest_parts)
        .select("edge.low_id", "edge.high_id", f"edge.{weight_col}")
        .distinct()
    )
