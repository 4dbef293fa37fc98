"""Test that validating a saved model avoids unnecessary tasks and runs predictions concurrently."""

import threading
from unittest.mock import DEFAULT, patch

from hitsieve import models
from hitsieve.functions.labels import PREDICTION
from hitsieve.plans import training


def test_boosted_trees_partition_count_scales_with_row_count(spark):
    estimator = models.build_boosted_trees()
    assert [
        estimator.partition_count(n) for n in (60_000, 600_000, 3_600_000, 400_000_000)
    ] == [8, 8, 24, 625]


def test_fitted_and_loaded_models_predict_concurrently(spark):
    barrier = threading.Barrier(2, timeout=20)

    def fake_predict(model, inputs, dataset):
        barrier.wait()
        prediction = {"fitted": (0.25, 0), "loaded": (0.75, 1)}[model]
        return spark.createDataFrame(
            [(1, *prediction)], ["_unit_id", "probability", PREDICTION]
        )

    patches = dict.fromkeys(
        ["_manifold_features", "_with_boosted_trees", "save_model", "load_model"],
        DEFAULT,
    )
    with patch.multiple(training, predicted=fake_predict, **patches) as mocks:
        mocks["_with_boosted_trees"].return_value, mocks["load_model"].return_value = (
            "fitted",
            "loaded",
        )
        assert training.reload_saved_model(spark, "unread").collect() == [
            (1, 0.25, 0.75, False)
        ]
