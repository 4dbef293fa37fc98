"""Tests that a model too large to broadcast looks up its training vectors instead of repeating the neighbor search."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from hitsieve import limits
from hitsieve.functions.matrices import from_matrix
from hitsieve.stages import ManifoldClusterer, ManifoldModel, load_model, save_model
from tests.support import settings

UNSEEN, TWINS = 7, 2


@pytest.fixture(scope="module")
def rows(spark):
    vectors = np.random.default_rng(0).normal(size=(21, 6))
    vectors[-1] = 3 * vectors[-2]
    return spark.createDataFrame(
        pa.table({"_unit_id": np.arange(21), "embedding": from_matrix(vectors)})
    ).coalesce(1)


@pytest.fixture(scope="module")
def model(rows):
    return ManifoldClusterer(inputSize=6, count=2).fit(
        rows.filter(f"_unit_id >= {UNSEEN}")
    )


def count_searched_vectors(model, rows):
    """Count the vectors that need a neighbor search with broadcasting disabled, and assert the output is unchanged."""
    expected = sorted(model.transform(rows).collect())
    patcher = patch.object(
        ManifoldModel,
        "_place_by_joins",
        autospec=True,
        side_effect=ManifoldModel._place_by_joins,
    )
    with settings(
        rows.sparkSession, {limits.BROADCAST_BYTES_KEY: 0}
    ), patcher as search_spy:
        assert sorted(model.transform(rows).collect()) == expected
    return sum(call.args[1].count() for call in search_spy.call_args_list)


def test_only_unseen_vectors_and_scaled_duplicates_need_neighbor_search(model, rows):
    assert count_searched_vectors(model, rows) == UNSEEN + TWINS


def test_loaded_model_skips_neighbor_search_for_training_vectors(
    spark, model, rows, tmp_path
):
    loaded_model = load_model(spark, save_model(spark, model, f"{tmp_path}/model"))
    assert (
        count_searched_vectors(
            loaded_model, rows.filter(rows["_unit_id"].between(UNSEEN, UNSEEN + 5))
        )
        == 0
    )
