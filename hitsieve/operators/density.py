"""Density-based clustering of ``(id, vector)`` points, based on HDBSCAN (Campello, Moulavi and Sander, 2013)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from hitsieve.concurrency import run_concurrently
from hitsieve.functions.keys import hash_to_uniform
from hitsieve.operators.cells import EUCLIDEAN
from hitsieve.operators.components import connected_components, minimum_spanning_forest
from hitsieve.operators.hierarchy import choose_by_excess_of_mass, build_condensed_tree
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.neighbors import neighbor_lists, explode_neighbors
from hitsieve.operators.ranking import add_row_numbers
from hitsieve.sources.scratch import materialize

NOISE = -1
NEIGHBORS_PER_SAMPLE = 3
FIRST_SAMPLE_SHARE = 1 / 4
NEXT_SAMPLE_SHARE = 1 / 8


def local_density(
    points: DataFrame, min_samples: int, neighbor_count: int
) -> DataFrame:
    """Return each point's ``neighbors`` and the ``core_id`` and ``core_distance`` at rank ``min_samples``."""
    return _with_core_distances(
        neighbor_lists(points, max(neighbor_count, min_samples), EUCLIDEAN), min_samples
    )


def _with_core_distances(neighbors_df: DataFrame, min_samples: int) -> DataFrame:
    core_neighbor = get("neighbors", min_samples - 1)
    return neighbors_df.withColumns(
        {"core_id": core_neighbor["id"], "core_distance": core_neighbor["distance"]}
    )


def _find_multiscale_neighbors(
    points: DataFrame, point_count: int, k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors, plus its neighbors in progressively smaller samples containing it.

    A cluster with more than ``k`` points has no external neighbors. In a small enough sample it does,
    which provides the long-range edges that determine the level at which clusters merge.
    """
    search_params, fraction, effective_k = [(1.0, k)], FIRST_SAMPLE_SHARE, k
    while effective_k < point_count:
        search_params.append((fraction, 2 * k))
        fraction, effective_k = fraction * NEXT_SAMPLE_SHARE, 2 * k / fraction

    def search_sample(fraction: float, neighbor_count: int) -> DataFrame:
        sample = points.filter(hash_to_uniform(col("id"), lit("scale")) < fraction)
        return neighbor_lists(sample, neighbor_count, EUCLIDEAN, are_distinct=True)

    neighbors_df = reduce(
        DataFrame.union,
        run_concurrently(points.sparkSession, search_sample, search_params),
    )
    merged_neighbors = sort_array(array_distinct(flatten(collect_list("neighbors"))))
    return neighbors_df.groupBy("id").agg(merged_neighbors.alias("neighbors"))


def reachability_graph(density: DataFrame) -> DataFrame:
    """Build one edge per neighbor pair from a materialized :func:`local_density` table.

    ``reach`` is the mutual reachability distance: the maximum of ``distance`` and both core distances.
    """
    core_points = density.filter(col("core_distance").isNotNull())
    neighbor_core_distances = core_points.select(
        col("id").alias("neighbor_id"), col("core_distance").alias("far_core")
    )
    return (
        lookup_join(
            explode_neighbors(core_points), neighbor_core_distances, "neighbor_id"
        )
        .select(
            least("id", "neighbor_id").alias("low_id"),
            greatest("id", "neighbor_id").alias("high_id"),
            "distance",
            greatest("distance", "core_distance", "far_core").alias("reach"),
        )
        .distinct()
    )


def clusters_at_level(
    density: DataFrame, cut_distance: float, min_size: int
) -> DataFrame:
    """Cut the graph at ``cut_distance`` and return each point's ``core_distance``, ``cluster_id`` and ``cluster_size``.

    A cluster's id is its smallest point id. Points in components smaller than ``min_size`` are
    labelled as noise, with a cluster size of 0.
    """
    edges = reachability_graph(density).filter(col("reach") <= cut_distance)
    labels = connected_components(edges.select("low_id", "high_id"))
    components = labels.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup_join(
        labels, components.filter(col("cluster_size") >= min_size), "component"
    )
    return (
        density.join(members.withColumnRenamed("vertex", "id"), "id", "left")
        .select("id", "core_distance", "cluster_id", "cluster_size")
        .fillna({"cluster_id": NOISE, "cluster_size": 0})
    )


def find_stable_clusters(
    points: DataFrame, min_samples: int, min_size: int
) -> DataFrame:
    """Find the most stable clusters across all density levels, returning one row per distinct vector.

    Columns are ``id``, ``vector``, ``core_distance``, ``cluster_id`` (numbered from 0 by descending size, or
    ``NOISE``) and ``max_reach``, the level above which the cluster no longer exists. The hierarchy is built
    from a neighbor graph, whose spanning tree closely approximates that of the complete graph.
    """
    distinct_points = materialize(
        points.groupBy("vector").agg(F.min("id").alias("id")), "distinct-points"
    )
    point_count = distinct_points.count()
    neighbors_df = _find_multiscale_neighbors(
        distinct_points, point_count, NEIGHBORS_PER_SAMPLE * min_samples
    )
    density = materialize(_with_core_distances(neighbors_df, min_samples), "density")
    clusters, members = build_condensed_tree(
        minimum_spanning_forest(reachability_graph(density), "reach"), min_size
    )
    selection = choose_by_excess_of_mass(clusters, point_count)

    selected_clusters = clusters.join(selection.filter("cluster = chosen"), "cluster")
    selected_clusters = selected_clusters.select(
        "chosen", coalesce("birth_reach", "first_reach").alias("max_reach")
    )
    labels = lookup_join(
        selection,
        add_row_numbers(selected_clusters, desc("chosen"), "cluster_id"),
        "chosen",
    )
    labelled_points = lookup_join(
        members, materialize(labels, "cluster-labels"), "cluster"
    )
    return (
        distinct_points.join(density, "id")
        .join(labelled_points, "id", "left")
        .select("id", "vector", "core_distance", "cluster_id", "max_reach")
        .fillna({"cluster_id": NOISE})
    )


def best_anchor(neighbors: Column, min_samples: int) -> Column:
    """Return ``struct<reach, rank, anchor_id, cluster_id>`` for an unseen point's minimum-reachability neighbor.

    Neighbors are fitted points with ``core_distance``, ``cluster_id`` and ``max_reach``. The point is assigned
    to its anchor's cluster, or to noise if ``reach`` exceeds ``max_reach``. Null if too few points were fitted.
    """
    query_core_distance = get(neighbors, min_samples - 1)["distance"]

    def build_candidate(neighbor: Column, rank: Column) -> Column:
        reachability = greatest(
            neighbor["distance"], neighbor["core_distance"], query_core_distance
        )
        cluster = when(
            reachability <= neighbor["max_reach"], neighbor["cluster_id"]
        ).otherwise(NOISE)
        anchor = struct(
            reachability.alias("reach"),
            rank.alias("rank"),
            neighbor["id"].alias("anchor_id"),
            cluster.alias("cluster_id"),
        )
        return when(neighbor["core_distance"].isNotNull(), anchor)

    return array_min(transform(neighbors, build_candidate))
