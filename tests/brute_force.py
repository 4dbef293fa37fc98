"""Brute-force reference implementations of the algorithms, written directly from their definitions."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.support import read_rows


def is_valid_vector(vector):
    finite = [
        value for value in vector or [] if value is not None and math.isfinite(value)
    ]
    return len(finite) == len(vector or []) == 48 and any(finite)


def read_points(data_dir, name):
    """Return the sorted IDs of the valid vectors and the corresponding vector matrix."""
    vectors = {
        key: vector
        for key, vector in map(dict.values, read_rows(data_dir, name))
        if is_valid_vector(vector)
    }
    return np.array(sorted(vectors)), np.array(
        [vectors[key] for key in sorted(vectors)]
    )


def cosine_distances(rows, columns):
    norm_products = np.outer(
        np.linalg.norm(rows, axis=1), np.linalg.norm(columns, axis=1)
    )
    return np.abs(np.round(1 - rows @ columns.T / norm_products, 9))


def euclidean_distances(rows, columns):
    return np.sqrt(sum(np.square(a[:, None] - b) for a, b in zip(rows.T, columns.T)))


def nearest_neighbor_indices(distances, k):
    """Return each point's ``k`` nearest neighbors in a square distance matrix, excluding itself. Break ties by index."""
    masked = distances + np.diag(np.full(len(distances), np.inf))
    return np.argsort(masked, axis=1, kind="stable")[:, : min(k, len(distances) - 1)]


def membership(distances):
    """Solve for sigma by bisection and return it with the fuzzy membership weights."""
    gaps = np.asarray(distances) - min(distances)
    target = math.log2(len(distances))
    if (gaps == 0).sum() >= target:
        return 0.0, (gaps == 0).astype(float)
    low, high = 1e-15, 1e6
    for _ in range(60):
        sigma = math.sqrt(low * high)
        low, high = (
            (low, sigma) if np.exp(-gaps / sigma).sum() > target else (sigma, high)
        )
    return sigma, np.exp(-gaps / sigma)


def fuzzy_matrix(vectors, k=10):
    distances = cosine_distances(vectors, vectors)
    directed = np.zeros_like(distances)
    for row, columns in enumerate(nearest_neighbor_indices(distances, k)):
        directed[row, columns] = membership(distances[row, columns])[1]
    return directed + directed.T - directed * directed.T


def trustworthiness(vectors, layout, k=10):
    n = len(vectors)
    neighbor_order = nearest_neighbor_indices(cosine_distances(vectors, vectors), n)
    ranks = np.zeros((n, n))
    np.put_along_axis(ranks, neighbor_order, np.arange(1, n), axis=1)
    knn_ranks = (
        np.take_along_axis(
            ranks,
            nearest_neighbor_indices(euclidean_distances(layout, layout), k),
            axis=1,
        )
        - k
    )
    return 1 - 2 * np.maximum(knn_ranks, 0).sum() / (n * k * (2 * n - 3 * k - 1))


def reachability_edges(ids, points, k):
    """Return mutual reachability edges ``(distance, low_id, high_id)`` to each point's ``k`` nearest neighbors."""
    distances = euclidean_distances(points, points)
    neighbors = nearest_neighbor_indices(distances, k)
    core_dist = distances[np.arange(len(points)), neighbors[:, 4]]
    pairs = {
        tuple(sorted((row, column)))
        for row, columns in enumerate(neighbors)
        for column in columns
    }
    return [
        (
            float(max(distances[a, b], core_dist[a], core_dist[b])),
            int(ids[a]),
            int(ids[b]),
        )
        for a, b in pairs
    ]


def spanning_forest(edges):
    components, forest = {}, []
    for edge in sorted(edges):
        first, second = (components.setdefault(vertex, {vertex}) for vertex in edge[1:])
        if first is not second:
            forest.append(edge)
            first |= second
            components.update(dict.fromkeys(second, first))
    return forest


def pieces(vertices, edges):
    neighbors = defaultdict(set)
    unvisited = set(vertices)
    components = []
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[vertex] for vertex in frontier)) - component
            )
        unvisited -= component
        components.append(component)
    return components


def cluster_tree(forest, min_size=5):
    """Build the cluster tree by removing the longest edges first. Return the roots as dicts with their ``children``."""

    def density(distance):
        return 0.0 if distance is None else 1 / max(distance, 0.001)

    def find_large_components(members, threshold):
        edges = [
            (a, b) for distance, a, b in forest if distance < threshold and a in members
        ]
        return [
            component
            for component in pieces(members, edges)
            if len(component) >= min_size
        ]

    def build_subtree(members, birth):
        remaining, stability = members, 0.0
        while True:
            level = max(
                distance
                for distance, a, b in forest
                if a in remaining and b in remaining
            )
            components = find_large_components(remaining, level)
            retained = components[0] if len(components) == 1 else set()
            stability += len(remaining - retained) * (density(level) - density(birth))
            if not retained:
                children = [build_subtree(component, level) for component in components]
                return {
                    "members": members,
                    "birth": birth,
                    "end": level,
                    "stability": stability,
                    "children": children,
                }
            remaining = retained

    return [
        build_subtree(root, None)
        for root in find_large_components(
            {v for edge in forest for v in edge[1:]}, math.inf
        )
    ]


def hierarchy_rows(clusters, depth=0, parent=None):
    for cluster in clusters:
        min_id = min(cluster["members"])
        yield min_id, depth, parent, len(cluster["members"]), cluster["birth"], cluster[
            "end"
        ], cluster["stability"]
        yield from hierarchy_rows(cluster["children"], depth + 1, min_id)


def select_stable_clusters(clusters, point_count):
    selected = []
    for cluster in clusters:
        descendants = select_stable_clusters(cluster["children"], point_count)
        prefer_parent = cluster["stability"] >= sum(
            descendant["stability"] for descendant in descendants
        )
        selected += (
            [cluster]
            if prefer_parent and len(cluster["members"]) < point_count
            else descendants
        )
    return selected


def adjusted_rand_index(left, right):
    joint_pairs, left_pairs, right_pairs = (
        sum(math.comb(count, 2) for count in Counter(labels).values())
        for labels in (zip(left, right), left, right)
    )
    expected_index = left_pairs * right_pairs / math.comb(len(left), 2)
    return (joint_pairs - expected_index) / (
        (left_pairs + right_pairs) / 2 - expected_index
    )


def area_under_roc(labels, scores):
    labels, scores = np.asarray(labels, dtype=float), np.asarray(scores, dtype=float)
    positive, negative = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2
