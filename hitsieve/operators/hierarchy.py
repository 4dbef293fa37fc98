"""Exact, parallel construction of the condensed cluster tree of Campello, Moulavi and Sander (2013).

Adding a spanning forest's edges in ascending reachability order merges child components (``piece``)
into parent components (``whole``). To parallelize this sequential process, edges are range-partitioned
into reachability bands. Recursively bisecting the bands and contracting each lower half with connected
components gives every band its initial components. The merges of all bands are then replayed in
parallel. A component is identified by ``struct<size, id>``: its point count and smallest point id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    element_at,
    getbit,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from hitsieve import limits
from hitsieve.operators.components import connected_components, relabel
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.local_graphs import find_roots
from hitsieve.operators.trees import best_descendant_totals, climb
from hitsieve.sources.scratch import materialize

MIN_REACHABILITY = 0.001

# A child component's role when a merge is read top-down, as a split caused by removing edges.
ROLE_ACCUMULATES = "gathers"  # even the parent is below the minimum cluster size
ROLE_FALLS_OUT = (
    "falls out"  # the child is below the minimum size, so its points leave the cluster
)
ROLE_CONTINUES = "carries on"  # only this child meets the minimum size, so it continues the parent cluster
ROLE_NEW_CLUSTER = "is born"  # the child is one of several that meet the minimum size, so it starts a new cluster

_COMPONENT_TYPE = "struct<size:bigint,id:bigint>"


class ClusterTree(NamedTuple):
    """A condensed cluster tree and its point memberships.

    ``clusters`` has columns cluster, parent, children, birth_reach, first_reach, end_reach and stability.
    ``first_reach`` is the reachability at which a cluster first loses points. ``members`` maps each
    point's ``id`` to the ``cluster`` it falls out of.
    """

    clusters: DataFrame
    members: DataFrame


def build_condensed_tree(forest: DataFrame, min_size: int) -> ClusterTree:
    """Condense a forest of ``(low_id, high_id, reach)`` edges into clusters of at least ``min_size`` points."""
    if min_size < 2:
        raise ValueError("A cluster needs at least two points.")
    merges = materialize(
        _replay_merges(materialize(forest, "forest"), min_size), "merges"
    )
    intra_cluster_merges = merges.filter(
        (col("role") != ROLE_NEW_CLUSTER) & (col("piece.size") > 1)
    )
    roots = climb(
        intra_cluster_merges.select(
            col("piece").alias("node"), col("whole").alias("parent")
        )
    )
    resolved_merges = relabel(merges, "whole", roots.select("node", "top"))

    is_new_cluster = col("role") == ROLE_NEW_CLUSTER
    exits_by_cluster = resolved_merges.filter(
        col("role").isin(ROLE_FALLS_OUT, ROLE_NEW_CLUSTER)
    ).groupBy(col("whole").alias("cluster"))
    cluster_stats = exits_by_cluster.agg(
        count_if(is_new_cluster).alias("children"),
        F.max("reach").alias("first_reach"),
        F.min("reach").alias("end_reach"),
        F.sum(col("piece.size") * _density(col("reach"))).alias("mass"),
    )
    child_clusters = (
        resolved_merges.filter(is_new_cluster)
        .select("piece", "whole", "reach")
        .toDF("cluster", "parent", "birth_reach")
    )
    birth_density = when(
        col("parent").isNotNull(), _density(col("birth_reach"))
    ).otherwise(0.0)
    stability = greatest(col("mass") - col("cluster.size") * birth_density, lit(0.0))
    clusters = (
        cluster_stats.join(child_clusters, "cluster", "left")
        .withColumn("stability", stability)
        .drop("mass")
    )
    members = resolved_merges.filter(col("piece.size") == 1).select(
        "piece.id", col("whole").alias("cluster")
    )
    return ClusterTree(materialize(clusters, "clusters"), members)


def with_depths(clusters: DataFrame) -> DataFrame:
    """Add each cluster's ``depth``, which is 0 for roots."""
    paths = climb(clusters.select(col("cluster").alias("node"), "parent"))
    return clusters.join(
        paths.select(col("node").alias("cluster"), (col("hops") - 1).alias("depth")),
        "cluster",
    )


def choose_by_excess_of_mass(clusters: DataFrame, point_count: int) -> DataFrame:
    """Map each ``cluster`` to its ``chosen`` cluster (itself or an ancestor), omitting those with none.

    Selects the highest clusters that are at least as stable as the best selection of their
    descendants. A cluster containing all ``point_count`` points is never selected.
    """
    nodes = clusters.select(
        col("cluster").alias("node"), "parent", col("stability").alias("value")
    )
    is_eligible = (col("value") >= col("below")) & (col("node.size") < point_count)
    paths = climb(best_descendant_totals(nodes), mark=when(is_eligible, col("node")))
    return paths.select(
        col("node").alias("cluster"), col("mark").alias("chosen")
    ).dropna()


def _density(reachability: Column) -> Column:
    return 1.0 / greatest(reachability, lit(MIN_REACHABILITY))


def _replay_merges(forest: DataFrame, min_size: int) -> DataFrame:
    """Replay the merges in every band and return their ``piece``, ``whole``, ``reach`` and ``role``."""
    band_starts, tied_bands = _plan_bands(forest)

    @arrow_udf("int")
    def assign_band(reachability: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(band_starts, reachability.to_numpy(), side="right"),
            pa.int32(),
        )

    def to_singleton(column: str) -> Column:
        return struct(lit(1), column).cast(_COMPONENT_TYPE)

    edges = forest.select(
        assign_band("reach"), "reach", to_singleton("low_id"), to_singleton("high_id")
    )
    edges = materialize(edges.toDF("band", "reach", "a", "b"), "bands")
    for bit in reversed(range(len(band_starts).bit_length())):
        scope = shiftright("band", bit + 1)
        is_upper = getbit("band", lit(bit)) == 1
        lower = edges.filter(~is_upper)
        upper = _scope_vertices(edges.filter(is_upper), scope)
        components = _merge_components(_scope_vertices(lower, scope), min_size)
        mapping = components.select(
            "vertex", struct("vertex.scope", "whole.size", "whole.id").alias("merged")
        )
        upper = relabel(relabel(upper, "a", mapping), "b", mapping)
        upper = upper.withColumns(
            {endpoint: col(endpoint).dropFields("scope") for endpoint in "ab"}
        )
        edges = (
            lower.union(upper)
            if bit == 0 and not tied_bands
            else materialize(lower.union(upper), "bands")
        )

    is_tied = col("band").isin(tied_bands)
    bands = (
        edges.filter(~is_tied)
        .repartitionById(len(band_starts) + 1, "band")
        .groupBy("band")
    )
    merges = bands.applyInArrow(
        lambda band: _merge_in_order(band, min_size),
        f"piece {_COMPONENT_TYPE}, whole {_COMPONENT_TYPE}, reach double, role string",
    )
    return (
        merges.union(_merge_ties(edges.filter(is_tied), band_starts, min_size))
        if tied_bands
        else merges
    )


def _plan_bands(forest: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Return the lower bound of each band after the first, and the bands with a single reachability value.

    Tied values must stay in the same band, so a value that spans an entire quantile gets its own band.
    """
    task_count = limits.get_task_count(forest.sparkSession, forest.count())
    quantiles = forest.approxQuantile(
        "reach",
        [index / task_count for index in range(task_count + 1)],
        0.05 / task_count,
    )
    values, counts = np.unique(quantiles, return_counts=True)
    tied_values = values[counts > 1]
    band_starts = np.unique(
        [*quantiles[1:-1], *tied_values, *np.nextafter(tied_values, np.inf)]
    )
    return band_starts, np.searchsorted(band_starts, tied_values, side="right").tolist()


def _scope_vertices(edges: DataFrame, scope: Column) -> DataFrame:
    """Add ``scope`` to each endpoint's key so all scopes can be contracted independently in one pass."""
    return edges.withColumns(
        {
            endpoint: struct(scope.alias("scope"), f"{endpoint}.size", f"{endpoint}.id")
            for endpoint in "ab"
        }
    )


def _merge_components(scoped_edges: DataFrame, min_size: int) -> DataFrame:
    """Map each scoped ``vertex`` to its merged component (``whole``) and that component's ``large_pieces`` count."""
    labels = connected_components(scoped_edges.select("a", "b"))
    components = labels.groupBy("component").agg(
        struct(
            F.sum("vertex.size").alias("size"), F.min("vertex.id").alias("id")
        ).alias("whole"),
        count_if(col("vertex.size") >= min_size).alias("large_pieces"),
    )
    return materialize(
        lookup_join(labels, components, "component").drop("component"), "wholes"
    )


def _merge_ties(edges: DataFrame, band_starts: np.ndarray, min_size: int) -> DataFrame:
    """Compute merges for bands with a single reachability value.

    Duplicates can make these bands arbitrarily large, but their edges are unordered and need no replay.
    """
    role = (
        when(col("whole.size") < min_size, ROLE_ACCUMULATES)
        .when(col("vertex.size") < min_size, ROLE_FALLS_OUT)
        .when(col("large_pieces") == 1, ROLE_CONTINUES)
        .otherwise(ROLE_NEW_CLUSTER)
    )
    reachability = element_at(lit(band_starts), col("vertex.scope"))
    components = _merge_components(_scope_vertices(edges, col("band")), min_size)
    return components.select(
        col("vertex").dropFields("scope"), "whole", reachability, role
    )


def _merge_in_order(band: pa.Table, min_size: int) -> pa.Table:
    """Replay one band's merges in order, linking each directly to its cluster's final component in the band."""
    band = band.select(["reach", "a", "b"]).flatten().sort_by("reach")
    parents, sizes, ids = _build_merge_tree(band)
    nodes = np.arange(len(parents))
    leaf_count = len(parents) - len(band)
    reachabilities = np.append(np.full(leaf_count, np.nan), band["reach"].to_numpy())

    # Collapse merges with equal reachability into one, represented by the last merge.
    tie_roots = find_roots(
        np.where(reachabilities[parents] == reachabilities, parents, nodes)
    )
    children = np.flatnonzero((tie_roots == nodes) & (parents != nodes))
    merge_nodes = tie_roots[parents[children]]
    is_large = sizes[children] >= min_size
    falls_out = ~is_large & (sizes[merge_nodes] >= min_size)
    is_new_cluster = is_large & (
        np.bincount(merge_nodes[is_large], minlength=len(nodes))[merge_nodes] > 1
    )

    nodes[children[~is_new_cluster]] = merge_nodes[~is_new_cluster]
    cluster_roots = find_roots(nodes)
    output_mask = falls_out | is_new_cluster | (children < leaf_count)
    roles = np.select([is_new_cluster, is_large, falls_out], [0, 1, 2], 3)

    def to_component_keys(indices: np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [sizes[indices], ids[indices]], ["size", "id"]
        )

    return pa.table(
        {
            "piece": to_component_keys(children[output_mask]),
            "whole": to_component_keys(cluster_roots[merge_nodes[output_mask]]),
            "reach": reachabilities[merge_nodes[output_mask]],
            "role": pa.array(
                [ROLE_NEW_CLUSTER, ROLE_CONTINUES, ROLE_FALLS_OUT, ROLE_ACCUMULATES]
            ).take(roles[output_mask]),
        }
    )


def _build_merge_tree(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a single-linkage tree from sorted edges and return each node's parent, size and smallest id.

    The initial components come first, followed by one merge node per edge.
    """
    ids, endpoints = np.unique(
        np.append(edges["a.id"].to_numpy(), edges["b.id"].to_numpy()),
        return_inverse=True,
    )
    leaf_count = len(ids)
    ids = np.append(ids, np.zeros(len(edges), ids.dtype))
    parents = np.arange(len(ids))
    sizes = np.zeros(len(ids), np.int64)
    sizes[endpoints] = np.append(edges["a.size"].to_numpy(), edges["b.size"].to_numpy())
    # Scalar indexing is much faster on memoryviews than on the underlying NumPy arrays.
    parent, ancestor, size, min_id = map(
        memoryview, (parents, parents.copy(), sizes, ids)
    )

    def find_root(node: int) -> int:
        while (next_node := ancestor[node]) != node:
            ancestor[node] = ancestor[next_node]
            node = ancestor[next_node]
        return node

    for merge_node, (a, b) in enumerate(
        zip(*map(memoryview, np.split(endpoints, 2))), leaf_count
    ):
        if (a := find_root(a)) != (b := find_root(b)):
            parent[a] = parent[b] = ancestor[a] = ancestor[b] = merge_node
            size[merge_node], min_id[merge_node] = size[a] + size[b], min(
                min_id[a], min_id[b]
            )
    return parents, sizes, ids
