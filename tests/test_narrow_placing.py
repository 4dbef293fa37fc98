"""Tests that training transforms vectors separately from posts, to avoid shuffling posts with their full embeddings."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hitsieve import models
from hitsieve.plans import training
from hitsieve.plans.inputs import SPLITS, Inputs
from hitsieve.stages import ManifoldClusterer, ManifoldModel


@pytest.fixture
def placing(spark, tiny_dir):
    """Yield a spy on ManifoldModel._transform, with fitting stubbed to return a prebuilt model."""
    position = F.slice("vector", 1, 5).cast("array<double>")
    cluster_cols = {
        "core_distance": lit(0.5),
        "cluster_id": col("id") % 3,
        "max_reach": lit(1.0),
    }
    model = ManifoldModel(
        Inputs(spark, tiny_dir)
        .train_points()
        .withColumns({"position": position, **cluster_cols})
    )
    patcher = patch.object(
        ManifoldModel, "_transform", autospec=True, side_effect=ManifoldModel._transform
    )
    with patch.object(
        ManifoldClusterer, "_fit", return_value=model
    ), patcher as transform_spy:
        yield transform_spy


def get_placement_input_columns(transform_spy):
    return {
        name for call in transform_spy.call_args_list for name in call.args[1].columns
    }


def test_predicting_both_splits_passes_only_id_and_embedding_to_manifold_model(
    spark, tiny_dir, placing
):
    with patch.object(models, "TREES", 2):
        predictions = training.train_boosted_trees(spark, tiny_dir)
    assert predictions.count() == sum(
        Inputs(spark, tiny_dir).posts(split).count() for split in SPLITS
    )
    assert get_placement_input_columns(placing) == {"_unit_id", "embedding"}
