"""Tests for the permutation index against brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitsieve.llm.permutation_index import build_index
from hitsieve.llm.permutations import (
    InvertedFile,
    find_nearest_pivots,
    build_orthogonal_pivots,
)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumn("position", lit("extra"))


def test_inverted_file_computes_spearman_footrule():
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    permutations = find_nearest_pivots(
        vectors, build_orthogonal_pivots(vectors[:20], 30), 6
    )
    ranks = np.full((50, 30), 6)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    expected = np.abs(ranks[:7, None] - ranks[None]).sum(axis=2)
    np.testing.assert_array_equal(
        InvertedFile.of(permutations, 30).footrule(permutations[:7]), expected
    )


@pytest.mark.parametrize(("length_spread", "reranked"), [(0.0, 0.1), (0.5, 0.25)])
def test_search_meets_recall_with_exact_scores_despite_duplicates(
    spark, length_spread, reranked
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 24)) * rng.lognormal(0, length_spread, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, segment_vectors=500)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    results = np.array(
        sorted(index.search(queries_df, 10, calibration_queries=60).collect())
    ).reshape(300, 10, 4)

    scores = np.einsum("ik,jk->ij", vectors[::10].astype(float), vectors.astype(float))
    scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    ids = results[:, :, 2].astype(int)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (results[:, :, 1] == np.arange(1, 11)).all() and (
        np.diff(results[:, :, 3]) <= 0
    ).all()
    np.testing.assert_allclose(
        results[:, :, 3], np.take_along_axis(scores, ids, axis=1), rtol=1e-12
    )
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(expected_ids, ids)
            ]
        )
        >= 0.93
    )
    assert (
        index.share_for_recall(queries_df.select("vec_id", "embedding"), 10, 0.9)
        < reranked
    )


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [1.0]),
        (2, [3.0, -1.0]),
        (1, [-1.0, 0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, rows + list(enumerate(invalid_vectors, start=10))
    )
    neighbors_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id NOT BETWEEN 1 AND 3"), 20
    )
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    assert (
        build_index(create_embeddings_df(spark, rows))
        .search(create_embeddings_df(spark, [(0, [1.0, 1.0])]), 5)
        .collect()
        == []
    )
