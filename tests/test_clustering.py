"""Tests for graph contraction and density clustering against brute-force reference implementations."""

import random

import numpy as np
import pytest

from hitsieve import limits
from hitsieve.operators.components import connected_components, minimum_spanning_forest
from hitsieve.operators.density import find_stable_clusters
from hitsieve.operators.hierarchy import (
    choose_by_excess_of_mass,
    build_condensed_tree,
    with_depths,
)
from hitsieve.operators.trees import best_descendant_totals
from hitsieve.plans import clustering
from tests import brute_force
from tests.support import copy_tables, settings, stored_schemas

EDGE_SCHEMA = "reach double, low_id long, high_id long"


def get_sorted_groups(pairs):
    groups = {}
    for member, group in pairs:
        groups.setdefault(group, []).append(member)
    return sorted(map(sorted, groups.values()))


def assert_same_hierarchy(actual, roots):
    expected = sorted(brute_force.hierarchy_rows(roots), key=lambda row: row[:2])
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=lambda row: row[:2]), expected
    ):
        assert actual_row[:-1] == expected_row[:-1]
        assert actual_row["stability"] == pytest.approx(
            expected_row[-1], rel=1e-9, abs=1e-8
        )


def test_connected_components_of_path_star_and_random_edges(spark, either_scale):
    rng = random.Random(0)
    edges = [(vertex, vertex + 1) for vertex in range(300)] + [
        (-1, vertex) for vertex in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(100)
    ] + [(5000, 5000)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(7)
    ).collect()
    assert get_sorted_groups(actual) == sorted(
        map(sorted, brute_force.pieces({v for edge in edges for v in edge}, edges))
    )


def test_spanning_forest_with_many_ties(spark, either_scale):
    rng = random.Random(1)
    pairs = {
        tuple(sorted(rng.sample(range(start, start + 120), 2)))
        for start in (0, 500)
        for _ in range(330)
    }
    edges = [(float(rng.randrange(8)), *pair) for pair in pairs]
    actual = minimum_spanning_forest(
        spark.createDataFrame(edges, EDGE_SCHEMA), "reach"
    ).select("reach", "low_id", "high_id")
    assert sorted(actual.collect()) == brute_force.spanning_forest(edges)


def make_edge_case_forest():
    """Build a forest with a chain of small clusters, a random tree with ties, a star of duplicates and an isolated edge."""
    rng, edges = random.Random(2), []
    for level in range(45):
        edges += [
            (rng.uniform(0.3, 2.5), 3 * level, 3 * level + offset) for offset in (1, 2)
        ]
        edges.append((1.0 + level / 10, 3 * level, 3 * level + 3))
    for vertex in range(1001, 1120):
        reachability = rng.choice([0.5, rng.uniform(0.0, 2.0)])
        edges.append(
            (reachability, rng.randrange(max(1000, vertex - 4), vertex), vertex)
        )
    return (
        edges + [(0.0, 1050, vertex) for vertex in range(2000, 2130)] + [(0.7, -2, -1)]
    )


def test_condensed_tree_and_cluster_selection_match_brute_force(spark, either_scale):
    forest = make_edge_case_forest()
    roots = brute_force.cluster_tree(forest, min_size=3)
    clusters, members = build_condensed_tree(
        spark.createDataFrame(forest, EDGE_SCHEMA), min_size=3
    )
    columns = [
        "cluster.id",
        "depth",
        "parent.id",
        "cluster.size",
        "birth_reach",
        "end_reach",
        "stability",
    ]
    assert_same_hierarchy(with_depths(clusters).select(*columns).collect(), roots)

    labels = members.join(
        choose_by_excess_of_mass(clusters, point_count=1000), "cluster"
    ).select("id", "chosen")
    expected = brute_force.select_stable_clusters(roots, point_count=1000)
    assert get_sorted_groups(labels.collect()) == sorted(
        sorted(cluster["members"]) for cluster in expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_training_spanning_forest_and_hierarchy_match_brute_force(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ids, vectors = brute_force.read_points(data_dir, "train_vectors")
    forest = brute_force.spanning_forest(
        brute_force.reachability_edges(ids, vectors[:, :5], 10)
    )
    assert (
        sorted(
            clustering.spanning_forest(spark, data_dir)
            .select("reach", "low_id", "high_id")
            .collect()
        )
        == forest
    )
    assert_same_hierarchy(
        clustering.cluster_hierarchy(spark, data_dir).collect(),
        brute_force.cluster_tree(forest),
    )


def test_density_clusters_match_complete_graph_clustering(spark, data_dir):
    ids, vectors = brute_force.read_points(data_dir, "train_vectors")
    points, point_indices = np.unique(vectors[:, :5], axis=0, return_inverse=True)
    tree = brute_force.spanning_forest(
        brute_force.reachability_edges(range(len(points)), points, len(points))
    )
    expected_labels = np.full(len(points), -1)
    for label, cluster in enumerate(
        brute_force.select_stable_clusters(brute_force.cluster_tree(tree), len(points))
    ):
        expected_labels[list(cluster["members"])] = label

    actual_ids, labels = zip(
        *sorted(clustering.density_clusters(spark, data_dir).collect())
    )
    assert list(actual_ids) == ids.tolist()
    assert set(labels) - {-1} == set(range(max(labels) + 1))
    assert len(set(zip(point_indices, labels))) == len(points)
    assert (
        brute_force.adjusted_rand_index(expected_labels[point_indices].tolist(), labels)
        > 0.97
    )


def test_recovers_each_synthetic_blob_as_one_cluster(spark):
    rng = np.random.default_rng(5)
    blobs = np.repeat(5 * np.eye(5)[:4], 40, axis=0) + rng.uniform(
        -0.1, 0.1, size=(160, 5)
    )
    vectors = np.vstack([blobs, rng.uniform(-20, 20, size=(10, 5))])
    points = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    labels = sorted(
        find_stable_clusters(points, 5, 5).select("id", "cluster_id").collect()
    )
    assert get_sorted_groups(labels[:160]) == [
        list(range(start, start + 40)) for start in range(0, 160, 40)
    ]
    assert {label for _, label in labels[:160]} == {0, 1, 2, 3}
    assert sum(label == -1 for _, label in labels[160:]) >= 5


@pytest.mark.parametrize("count", [0, 5])
def test_all_points_are_noise_when_too_few_to_cluster(spark, tiny_dir, tmp_path, count):
    rows = [{"_unit_id": key, "embedding": [key + 1.0] * 48} for key in range(count)]
    data_dir = copy_tables(tiny_dir, tmp_path, train_vectors=rows)
    assert sorted(clustering.core_distances(spark, data_dir).collect()) == [
        (key, None, None) for key in range(count)
    ]
    assert not clustering.cluster_hierarchy(spark, data_dir).collect()
    assert sorted(clustering.density_clusters(spark, data_dir).collect()) == [
        (key, -1) for key in range(count)
    ]
    assert {
        row[1:] for row in clustering.assign_live_clusters(spark, data_dir).collect()
    } == {(None, None, -1)}


def test_deep_tree_is_aggregated_in_logarithmic_passes(spark):
    rng = random.Random(3)
    rows = []
    expected = {}
    best_total = 0.0
    for depth in range(2, 514):
        node = (depth, 0)
        leaf = (1, depth)
        leaf_value = rng.random()
        value, expected[leaf], expected[node] = (
            rng.uniform(0, 0.6 * depth),
            0.0,
            best_total + leaf_value,
        )
        rows += [
            (node, (depth + 1, 0) if depth < 513 else None, value),
            (leaf, node, leaf_value),
        ]
        best_total = max(value, expected[node])
    node_type = "struct<size long, id long>"
    nodes = spark.createDataFrame(
        rows, f"node {node_type}, parent {node_type}, value double"
    )
    with settings(
        spark, {limits.TASK_ROWS_KEY: 8}
    ), stored_schemas() as written_schemas:
        actual = {
            tuple(row["node"]): row["below"]
            for row in best_descendant_totals(nodes).collect()
        }
    assert actual == pytest.approx(expected)
    assert sum(name == "sums" for name, _ in written_schemas) <= 12
