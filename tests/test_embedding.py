"""Tests for dimensionality reduction and learned word vectors, checked against NumPy and synthetic themes."""

import random

import numpy as np
import pytest

from hitsieve.models import FOREST_FEATURES
from hitsieve.operators.cooccurrence import learn_embeddings
from hitsieve.plans import embedding, training
from hitsieve.plans.common_sql import (
    BOTH_SPLITS,
    LABEL,
    LATEST_POSTS,
    embedded,
    tokenized,
)
from hitsieve.sources.schemas import TABLES
from hitsieve.stages import load_model
from tests import brute_force
from tests.support import run_sql


def compute_exact_basis(vectors):
    _, singular_values, components = np.linalg.svd(
        np.stack(vectors), full_matrices=False
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    return singular_values[:5], (signs * components)[:5]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_training_svd_basis_is_applied_to_both_splits(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"WITH {embedded(BOTH_SPLITS)} SELECT split, _unit_id, vector, {LABEL} AS label FROM embedded ORDER BY 1, 2"
    posts = run_sql(sql, data_dir).to_pandas()
    singular_values, components = compute_exact_basis(
        posts.loc[posts["split"] == "train", "vector"]
    )

    basis = np.array(
        sorted(embedding.svd_basis(spark, data_dir, str(tmp_path)).collect())
    ).reshape(5, 32, 4)
    np.testing.assert_allclose(basis[:, 0, 2], singular_values)
    np.testing.assert_allclose(basis[:, :, 3], components, atol=1e-9)
    np.testing.assert_array_equal(
        load_model(spark, str(tmp_path))["components"], basis[:, :, 3]
    )

    table = (
        training.svd_training_table(spark, data_dir)
        .toPandas()
        .sort_values(["split", "_unit_id"])
    )
    np.testing.assert_allclose(
        table[FOREST_FEATURES], np.stack(posts["vector"]) @ components.T, atol=1e-9
    )
    np.testing.assert_array_equal(table["is_relevant_label"], posts["label"])


def test_svd_refit_on_live_posts_matches_numpy(spark, odd_dir):
    sql = f"WITH {embedded(LATEST_POSTS)} SELECT vector, known_tokens FROM embedded ORDER BY source_id"
    posts = run_sql(sql, odd_dir)
    vectors = np.array(posts["vector"].to_pylist())
    actual = (
        embedding.svd_refit_live(spark, odd_dir).toPandas().sort_values("source_id")
    )
    assert actual["known_tokens"].tolist() == posts["known_tokens"].to_pylist()
    np.testing.assert_allclose(
        actual[FOREST_FEATURES], vectors @ compute_exact_basis(vectors)[1].T, atol=1e-9
    )


def test_words_from_same_theme_are_nearest_neighbors(spark):
    rng = random.Random(4)
    themes = [[f"{theme}{i}" for i in range(10)] for theme in "abcd"]
    posts = [
        (rng.choices([*rng.choice(themes), "the", "the", "of"], k=12),)
        for _ in range(600)
    ]
    texts = spark.createDataFrame(
        [*posts, *[(["alone"],)] * 5, (["rare", "a1"],), ([],)], "tokens array<string>"
    )
    embeddings = dict(
        learn_embeddings(texts, size=4, min_count=5)
        .select("word", "embedding")
        .collect()
    )

    assert embeddings["alone"] == [0.0] * 4 and "rare" not in embeddings
    vectors = np.array([embeddings[word] for theme in themes for word in theme])
    neighbors = brute_force.nearest_neighbor_indices(
        brute_force.cosine_distances(vectors, vectors), 9
    )
    assert (neighbors // 10 == np.arange(40)[:, None] // 10).all()


def test_learned_vocabulary_has_exact_counts_and_pretrained_schema(
    spark, odd_dir, tmp_path
):
    sql = f"""WITH {tokenized("live_posts")}
        SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM tokenized) GROUP BY word HAVING n >= 5"""
    expected_counts = {
        row["word"]: row["n"] for row in run_sql(sql, odd_dir).to_pylist()
    }
    actual = embedding.learn_word_vectors(spark, odd_dir, str(tmp_path)).toPandas()
    assert dict(zip(actual["word"], actual["occurrences"])) == expected_counts
    assert (
        len(actual) == 32 * len(expected_counts) and np.isfinite(actual["weight"]).all()
    )
    assert spark.read.parquet(str(tmp_path)).schema == TABLES["word_vectors"]
