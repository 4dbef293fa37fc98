"""Test neighbor search, neighbor graphs and layouts against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, concat, lit

from hitsieve.functions.matrices import from_matrix
from hitsieve.functions.membership import membership
from hitsieve.operators.cells import COSINE, EUCLIDEAN, embed
from hitsieve.operators.fitted_points import FittedPoints
from hitsieve.operators.neighbors import neighbor_lists
from hitsieve.operators.point_block import PointBlock
from hitsieve.operators.spectral import spectral_embedding
from hitsieve.plans import geometry
from tests import brute_force
from tests.support import copy_tables, get_physical_plan

DISTANCE_FUNCTIONS = {
    COSINE: brute_force.cosine_distances,
    EUCLIDEAN: brute_force.euclidean_distances,
}


def create_points_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<double>"
    ).repartition(3)


def make_edge_case_vectors(seed=3):
    """Generate clusters, a lattice with tied distances, extreme outliers, collinear vectors and one-third duplicates."""
    rng = np.random.default_rng(seed)
    clusters = rng.normal(size=(6, 4))[rng.integers(6, size=250)] + 0.05 * rng.normal(
        size=(250, 4)
    )
    lattice = rng.integers(1, 4, size=(110, 4))
    collinear = np.arange(1, 31)[:, None] * clusters[0]
    outliers = 1e12 * rng.normal(size=(10, 4))
    duplicates = np.tile(clusters[1], (200, 1))
    return rng.permutation(
        np.vstack([clusters, lattice, outliers, collinear, duplicates])
    )


@pytest.mark.parametrize("metric", [COSINE, EUCLIDEAN])
def test_neighbor_lists_are_exact(spark, either_scale, metric):
    vectors = make_edge_case_vectors()
    distances = DISTANCE_FUNCTIONS[metric](vectors, vectors)
    expected = brute_force.nearest_neighbor_indices(distances, 10)
    rows = neighbor_lists(create_points_df(spark, vectors), 10, metric).collect()
    actual = np.array([neighbors for _, neighbors in sorted(rows)])
    np.testing.assert_array_equal(actual[:, :, 1], expected)
    np.testing.assert_allclose(
        actual[:, :, 0], np.take_along_axis(distances, expected, axis=1), rtol=1e-12
    )


@pytest.mark.parametrize("metric", [COSINE, EUCLIDEAN])
@pytest.mark.parametrize(("scale", "shift"), [(1, 0), (1e-30, 0), (1e25, 0), (1, 1e7)])
def test_multi_leaf_block_search_is_exact_at_any_magnitude(metric, scale, shift):
    vectors = (
        scale * np.vstack([make_edge_case_vectors(seed) for seed in range(5)]) + shift
    )
    block = PointBlock(
        pa.table({"id": np.arange(len(vectors)), "vector": from_matrix(vectors)}),
        metric,
    )
    actual, _ = block.nearest(embed(from_matrix(vectors), metric), 10)
    expected = np.argsort(
        DISTANCE_FUNCTIONS[metric](vectors, vectors), axis=1, kind="stable"
    )[:, :10]
    np.testing.assert_array_equal(actual.flatten().field("id"), expected.ravel())


@pytest.mark.parametrize("count", [0, 1, 2, 7])
def test_fewer_points_than_neighbors(spark, count):
    rows = neighbor_lists(
        create_points_df(spark, np.eye(8)[:count]), 10, COSINE
    ).collect()
    assert {
        point_id: [neighbor["id"] for neighbor in neighbors]
        for point_id, neighbors in rows
    } == {
        point_id: [other_id for other_id in range(count) if other_id != point_id]
        for point_id in range(count)
    }


def test_with_neighbors_preserves_rows_and_includes_neighbor_columns(
    spark, either_scale
):
    vectors = make_edge_case_vectors()
    fitted = vectors[:300]
    queries = vectors[300:] + 0.25
    points_df = create_points_df(spark, fitted).withColumn(
        "name", concat(lit("p"), "id")
    )
    query_df = create_points_df(spark, queries).union(
        spark.createDataFrame([(-1, None)] * 2, "id long, vector array<double>")
    )
    result_df = (
        FittedPoints(points_df, 4, EUCLIDEAN)
        .with_neighbors(query_df, "vector", "near")
        .select("id", "near.name")
    )

    nearest = np.argsort(
        brute_force.euclidean_distances(queries, fitted), axis=1, kind="stable"
    )[:, :4]
    expected = [(-1, None)] * 2 + [
        (query_id, [f"p{i}" for i in indices])
        for query_id, indices in enumerate(nearest)
    ]
    assert sorted(result_df.collect(), key=lambda row: row["id"]) == expected


def test_small_fitted_points_are_searched_without_a_shuffle(spark):
    query_df = spark.range(5).select(array_repeat(col("id") + 1.0, 8).alias("vector"))
    result_df = FittedPoints(
        create_points_df(spark, np.eye(8)), 3, COSINE
    ).with_neighbors(query_df, "vector", "near")
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approximate_neighbors_have_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids, vectors = brute_force.read_points(data_dir, "live_vectors")
    distances = brute_force.cosine_distances(vectors, vectors)
    kth_distances = np.take_along_axis(
        distances, brute_force.nearest_neighbor_indices(distances, 10), axis=1
    )[:, -1]

    actual = geometry.nearest_neighbors_approx(spark, data_dir).toPandas()
    actual = actual.sort_values(["source_id", "distance", "neighbor_id"])
    source_idx = np.searchsorted(ids, actual["source_id"])
    neighbor_idx = np.searchsorted(ids, actual["neighbor_id"])
    assert actual["neighbor_rank"].tolist() == list(range(1, 11)) * len(ids)
    assert (source_idx != neighbor_idx).all() and not actual.duplicated(
        ["source_id", "neighbor_id"]
    ).any()
    np.testing.assert_allclose(
        actual["distance"], distances[source_idx, neighbor_idx], atol=1e-12
    )
    assert (actual["distance"] <= kth_distances[source_idx]).mean() > 0.97


@pytest.mark.parametrize(
    "distances",
    [
        [0.3],
        [0.1, 0.2],
        [0.1, 0.2, 0.4],
        [0.0] * 4 + [0.5] * 6,
        [0.0] * 3 + [1e-9] * 3 + [0.5] * 4,
        [0.2] * 10,
    ],
)
def test_membership_weights(spark, distances):
    sigma, weights = spark.range(1).select(membership(lit(distances))).first()[0]
    expected_sigma, expected_weights = brute_force.membership(distances)
    assert sigma == pytest.approx(expected_sigma, rel=1e-9, abs=0)
    assert weights == pytest.approx(expected_weights, abs=1e-9)


def test_neighbor_weights_match_brute_force_for_each_post(spark, data_dir):
    actual = (
        geometry.neighbor_weights(spark, data_dir)
        .toPandas()
        .sort_values("neighbor_rank")
    )
    assert len(actual) == 10 * len(
        brute_force.read_points(data_dir, "train_vectors")[0]
    )
    for _, rows in actual.groupby("_unit_id"):
        sigma, weights = brute_force.membership(rows["distance"].tolist())
        assert set(rows["rho"]) == {rows["distance"].min()}
        np.testing.assert_allclose(rows["sigma"], sigma, rtol=1e-8)
        np.testing.assert_allclose(rows["weight"], weights, atol=1e-8)


def test_fuzzy_graph_approximates_exact_graph(spark, data_dir):
    ids, vectors = brute_force.read_points(data_dir, "train_vectors")
    expected = np.triu(brute_force.fuzzy_matrix(vectors))
    edges = geometry.fuzzy_graph(spark, data_dir).toPandas()
    actual = np.zeros_like(expected)
    actual[
        np.searchsorted(ids, edges["low_id"]), np.searchsorted(ids, edges["high_id"])
    ] = edges["weight"]
    assert edges[["weight_up", "weight_down"]].count().sum() == 10 * len(ids)
    assert np.abs(actual - expected).sum() < 0.03 * expected.sum()


def assert_leading_eigenvectors(eigenvectors, weights):
    sqrt_degree = np.sqrt(weights.sum(axis=1))
    normalized = weights / np.outer(sqrt_degree, sqrt_degree)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(eigenvectors.shape[1]), atol=1e-6
    )
    np.testing.assert_allclose(eigenvectors.T @ sqrt_degree, 0, atol=1e-6)
    top_eigenvalues = np.linalg.eigvalsh(normalized)[::-1][
        1 : eigenvectors.shape[1] + 1
    ]
    assert (
        np.trace(eigenvectors.T @ normalized @ eigenvectors) / eigenvectors.shape[1]
        > top_eigenvalues.mean() - 0.02
    )


@pytest.mark.parametrize("folder", ["data_dir", "tiny_dir", "odd_dir"])
def test_spectral_layout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids, vectors = brute_force.read_points(data_dir, "train_vectors")
    layout = (
        geometry.spectral_layout(spark, data_dir)
        .toPandas()
        .set_index("_unit_id")
        .sort_index()
    )
    assert layout.index.tolist() == ids.tolist()
    assert_leading_eigenvectors(layout.to_numpy(), brute_force.fuzzy_matrix(vectors))


@pytest.mark.parametrize(("count", "distinct"), [(11, 11), (12, 12), (30, 1), (30, 2)])
def test_spectral_layout_of_degenerate_graphs(
    spark, tiny_dir, tmp_path, count, distinct
):
    vectors = np.resize(
        brute_force.read_points(tiny_dir, "train_vectors")[1][:distinct], (count, 48)
    )
    rows = [
        {"_unit_id": unit_id, "embedding": vector}
        for unit_id, vector in enumerate(vectors.tolist())
    ]
    layout = sorted(
        geometry.spectral_layout(
            spark, copy_tables(tiny_dir, tmp_path, train_vectors=rows)
        ).collect()
    )
    if count < 12:
        assert not layout
    else:
        assert_leading_eigenvectors(
            np.array(layout)[:, 1:], brute_force.fuzzy_matrix(vectors)
        )


def test_spectral_embedding_converges_on_ring_without_initial_guess(spark, as_if_large):
    edges = [(*sorted((vertex, (vertex + 1) % 80)), 1.0) for vertex in range(80)]
    result_df = spectral_embedding(
        spark.createDataFrame(edges, "low_id long, high_id long, weight double"), 2
    )
    shift = np.roll(np.eye(80), 1, axis=1)
    assert_leading_eigenvectors(
        np.array([vector for _, vector in sorted(result_df.collect())]), shift + shift.T
    )


@pytest.mark.parametrize("has_own_layout", [False, True])
def test_live_posts_project_to_weighted_mean_of_neighbors(
    spark, odd_dir, has_own_layout
):
    train_ids, train_vectors = brute_force.read_points(odd_dir, "train_vectors")
    live_ids, live_vectors = brute_force.read_points(odd_dir, "live_vectors")
    positions, layout_df = train_vectors[:, :5], None
    if has_own_layout:
        positions = np.random.default_rng(0).normal(size=positions.shape)
        layout_df = spark.createDataFrame(
            zip(train_ids.tolist(), positions.tolist()), ["_unit_id", "position"]
        )
    expected = []
    for distances in brute_force.cosine_distances(live_vectors, train_vectors):
        nearest = np.argsort(distances, kind="stable")[:10]
        expected.append(
            np.average(
                positions[nearest],
                axis=0,
                weights=brute_force.membership(distances[nearest])[1],
            )
        )

    actual = (
        geometry.project_live_posts(spark, odd_dir, layout_df)
        .toPandas()
        .set_index("source_id")
        .sort_index()
    )
    assert actual.index.tolist() == live_ids.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_projection_is_empty_without_valid_training_vectors(spark, tiny_dir, tmp_path):
    invalid_rows = [
        {"_unit_id": 1, "embedding": [0.0] * 48},
        {"_unit_id": 2, "embedding": None},
    ]
    projected_df = geometry.project_live_posts(
        spark, copy_tables(tiny_dir, tmp_path, train_vectors=invalid_rows)
    )
    assert (
        projected_df.dtypes == geometry.project_live_posts(spark, tiny_dir).dtypes
        and projected_df.isEmpty()
    )
