"""Tests for approximate nearest neighbor search in cell trees: recall, cost and independence from cluster config."""

from unittest.mock import PropertyMock, patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from hitsieve import limits
from hitsieve.functions.matrices import from_matrix, pack_vectors, to_matrix
from hitsieve.operators import approximate
from hitsieve.operators.cell_trees import build_trees
from hitsieve.operators.cells import COSINE
from hitsieve.operators.fitted_points import FittedPoints
from hitsieve.stages import ManifoldClusterer, load_model, save_model
from tests import brute_force
from tests.support import settings

ALTERNATE_CLUSTER_CONF = {
    limits.BLOCK_POINTS_KEY: 70,
    limits.BROADCAST_BYTES_KEY: 0,
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(autouse=True)
def small_leaves(monkeypatch):
    monkeypatch.setattr(approximate, "LEAF_POINTS", 240)


def create_points_df(spark, vectors, partitions=3):
    table = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": from_matrix(vectors.astype(np.float32)),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(1).normal(size=(12, 6))
    return (
        centroids[rng.integers(12, size=count)] + 0.3 * rng.normal(size=(count, 6))
    ).astype(np.float32)


def with_scaled_copies(vectors):
    copies = (
        np.random.default_rng(2).uniform(0.1, 9, (len(vectors) // 2, 1)) * vectors[0]
    )
    return np.vstack([vectors, copies]).astype(np.float32)


def collect_neighbor_array(neighbors_df):
    return np.array([neighbors for _, neighbors in sorted(neighbors_df.collect())])


def test_neighbors_meet_recall_and_are_independent_of_cluster_config(spark):
    vectors = with_scaled_copies(make_clustered_vectors(1500))
    neighbors_df, trees = approximate.find_approximate_neighbors(
        create_points_df(spark, vectors), 10
    )
    neighbors = collect_neighbor_array(neighbors_df)
    distances = brute_force.cosine_distances(*[vectors.astype(float)] * 2)
    ids = neighbors[:, :, 1].astype(int)
    kth_distances = np.take_along_axis(
        distances, brute_force.nearest_neighbor_indices(distances, 10), axis=1
    )[:, -1:]
    assert trees is not None and all(
        len({point_id, *neighbor_ids}) == 11
        for point_id, neighbor_ids in enumerate(ids)
    )
    np.testing.assert_allclose(
        neighbors[:, :, 0], np.take_along_axis(distances, ids, axis=1), atol=1e-12
    )
    assert (neighbors[:1500, :, 0] <= kth_distances[:1500]).mean() > 0.95 and (
        neighbors[1500:, :, 0] == 0
    ).all()

    with settings(spark, ALTERNATE_CLUSTER_CONF), patch.object(
        SparkContext, "defaultParallelism", PropertyMock(return_value=2)
    ):
        rerun_df, _ = approximate.find_approximate_neighbors(
            create_points_df(spark, vectors, partitions=5), 10
        )
        np.testing.assert_array_equal(collect_neighbor_array(rerun_df), neighbors)


def test_comparisons_per_point_do_not_scale_with_point_count(spark):
    def count_comparisons_per_point(count):
        points_df = create_points_df(spark, make_clustered_vectors(count))
        leaves_df = approximate.build_calibrated_trees(
            points_df, 11, approximate.LISTING_RECALL
        ).assign(points_df)
        return (
            sum(size**2 for _, size in leaves_df.groupBy("cell").count().collect())
            / count
        )

    assert count_comparisons_per_point(12_000) < 1.6 * count_comparisons_per_point(
        3_000
    )


def test_unclustered_data_meets_recall_without_replicating_points(spark):
    vectors = np.random.default_rng(0).normal(size=(2000, 24)).astype(np.float32)
    points_df = create_points_df(spark, vectors)
    neighbors_df, trees = approximate.find_approximate_neighbors(points_df, 10)
    assert (
        trees is not None
        and trees.assign(points_df).count() == len(vectors)
        and trees.reach < 0.5
    )
    kth_distances = np.sort(
        brute_force.cosine_distances(*[vectors.astype(float)] * 2), axis=1
    )[:, 10:11]
    assert (
        collect_neighbor_array(neighbors_df)[:, :, 0] <= kth_distances
    ).mean() > 0.96


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_vector_packing_is_lossless(precision):
    vectors = np.random.default_rng(0).normal(size=(9, 3)).astype(precision)
    packed = pack_vectors(from_matrix(vectors))
    np.testing.assert_array_equal(to_matrix(pack_vectors(packed)[2:]), vectors[2:])
    np.testing.assert_array_equal(
        to_matrix(pa.chunked_array([packed[1:4], packed[4:]])), vectors[1:]
    )
    with pytest.raises(ValueError, match="same number of elements"):
        to_matrix(pa.concat_arrays([packed, pack_vectors(from_matrix(vectors[:, :2]))]))


def test_leaf_size_is_bounded_except_for_duplicate_points(spark):
    vectors = np.vstack([make_clustered_vectors(2000), np.ones((1000, 6))])
    points_df = create_points_df(spark, vectors)
    leaves_df = build_trees(
        points_df, len(vectors), COSINE, cell_points=100, least_points=5
    ).assign(points_df)
    *other_sizes, max_size = sorted(
        size for _, size in leaves_df.groupBy("cell").count().collect()
    )
    assert (
        5 <= other_sizes[0]
        and other_sizes[-1] <= 100
        and sum(other_sizes) + max_size == 3000
        and max_size < 1100
    )


def test_unseen_rows_get_same_neighbors_with_and_without_broadcast(spark):
    vectors = make_clustered_vectors(1500)
    queries = make_clustered_vectors(300, seed=5)
    fitted = FittedPoints.approximate(create_points_df(spark, vectors), 10)
    queries_df = create_points_df(spark, queries)
    neighbors = collect_neighbor_array(fitted.search(queries_df))
    expected_ids = np.argsort(
        brute_force.cosine_distances(queries.astype(float), vectors.astype(float)),
        axis=1,
    )[:, :10]
    assert (
        fitted.trees is not None
        and (neighbors[:, :, 1] == expected_ids).all(axis=1).mean() > 0.85
    )
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 0}):
        np.testing.assert_array_equal(
            collect_neighbor_array(fitted.search(queries_df)), neighbors
        )


def test_layout_is_independent_of_cluster_config_and_model_persists_trees(
    spark, tmp_path
):
    def fit(partitions):
        vectors_df = create_points_df(
            spark, make_clustered_vectors(900), partitions
        ).toDF("_unit_id", "embedding")
        return ManifoldClusterer(inputSize=6, count=2, blockSize=400).fit(vectors_df)

    model = fit(partitions=3)
    expected_layout = sorted(model.fitted_places().collect())
    alternate_conf = {limits.BLOCK_POINTS_KEY: 300, "spark.sql.shuffle.partitions": 3}
    with settings(spark, alternate_conf), patch.object(
        SparkContext, "defaultParallelism", PropertyMock(return_value=2)
    ):
        assert sorted(fit(partitions=7).fitted_places().collect()) == expected_layout

    loaded_model = load_model(spark, save_model(spark, model, f"{tmp_path}/model"))
    assert loaded_model["treeCount"] > 0
    assert (
        sorted(
            loaded_model.transform(model.fitted_places().select("embedding")).collect()
        )
        == expected_layout
    )
