"""Tests for model training, persistence and scoring, based on held-out accuracy and model invariants."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    lit,
    shiftright,
    unwrap_udt,
    when,
)

from hitsieve import models
from hitsieve.plans import diagnostics
from hitsieve.plans.inputs import Inputs
from hitsieve.plans.topics_sql import TOPIC_PROBABILITY
from hitsieve.stages import ManifoldClusterer, RelevanceClassifier
from tests import brute_force
from tests.support import (
    copy_tables,
    read_rows,
    settings,
    utc,
)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def assert_valid_predictions(predictions):
    scored = predictions.dropna(subset="probability")
    assert scored["probability"].between(0, 1).all()
    assert (scored["is_relevant_pred"] == (scored["probability"] > 0.5)).all()
    assert predictions["is_relevant_pred"].count() == len(scored)


def assert_layout_preserves_clusters(df, vectors):
    layout = df[models.LAYOUT_COLUMNS].to_numpy()
    labels = df["cluster_label"].to_numpy()
    assert brute_force.trustworthiness(vectors, layout) > 0.95
    assert set(labels) - {-1} == set(range(int(labels.max()) + 1)) and labels.max() > 0
    assert (labels == -1).mean() < 0.2
    clustered = layout[labels >= 0]
    labels = labels[labels >= 0]
    neighbors = brute_force.nearest_neighbor_indices(
        brute_force.euclidean_distances(clustered, clustered), 1
    )[:, 0]
    assert (labels[neighbors] == labels).mean() > 0.98


@pytest.mark.parametrize("distinct", [1, 3])
def test_layout_handles_few_distinct_vectors(spark, distinct):
    vectors = spark.createDataFrame(
        list(enumerate(np.eye(48)[:distinct].tolist() * 4)), ["_unit_id", "embedding"]
    )
    result = ManifoldClusterer().fit(vectors).transform(vectors).toPandas()
    assert np.isfinite(result[models.LAYOUT_COLUMNS]).all(axis=None) and set(
        result["cluster_label"]
    ) == {-1}


def test_context_model_handles_high_cardinality_categories_and_topics(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    row_id = col("id")
    # The last categories are the rarest, and only the category predicts the label.
    category = when(row_id < 68_000, row_id % 32).otherwise(32 + row_id % 8)
    label = when(category % 2 == 0, "relevant").otherwise("irrelevant")
    posts = spark.range(70_000).select(
        row_id, concat(lit("m"), category), concat(lit("t"), row_id), label
    )
    posts = posts.toDF("_unit_id", "category", "topic", "is_relevant")
    posts = posts.unionByName(
        inputs.table("train_posts").limit(0), allowMissingColumns=True
    )
    scored = models.fit_context_model(posts, inputs.cleaner(), inputs.words).transform(
        posts
    )
    is_correct = col("is_relevant_pred") == (col("is_relevant") == "relevant").cast(
        "int"
    )
    has_topic = array_size(unwrap_udt("context")["indices"]) == 1
    assert scored.agg(count_if(is_correct & has_topic)).first()[0] == 70_000


def test_flipped_labels_rank_as_most_suspect(spark, data_dir, tmp_path):
    posts = read_rows(data_dir, "train_posts")
    opposite_label = {"relevant": "irrelevant", "irrelevant": "relevant"}
    for post in posts[:40]:
        post["is_relevant"] = opposite_label.get(post["is_relevant"])
    result = diagnostics.suspect_tags(
        spark, copy_tables(data_dir, tmp_path, train_posts=posts)
    ).toPandas()
    was_flipped = result["_unit_id"].isin([post["_unit_id"] for post in posts[:40]])
    assert len(result) == sum(post["is_relevant"] in opposite_label for post in posts)
    assert brute_force.area_under_roc(was_flipped, result["doubt"]) > 0.85


def test_cross_validation_selects_best_auc_and_breaks_ties_by_smallest_candidate(spark):
    x, y = col("id") % 2, shiftright("id", 1) % 2
    examples = spark.range(200).withColumns(
        {"x": x, "y": y, "is_relevant_label": (x != y).cast("int")}
    )
    trees = {depth: DecisionTreeClassifier(maxDepth=depth) for depth in (3, 2, 1)}
    estimators = {
        depth: RelevanceClassifier(tree, featureCols=["x", "y"])
        for depth, tree in trees.items()
    }
    report = models.cross_validate(estimators, examples, "id").toPandas()
    assert (
        report.loc[report["chosen"], ["candidate", "mean_auc"]].to_numpy().tolist()
        == [[2, 1.0]] * 3
    )
    assert (
        set(report.groupby("candidate")["held_out"].sum())
        == set(report["total_rows"])
        == {200}
    )
