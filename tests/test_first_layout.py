"""Tests that layout initialization needs one Python worker per core, as extra workers persist for the whole fit."""

import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from hitsieve.functions.matrices import from_matrix, to_matrix, normalize_rows
from hitsieve.operators import layout
from tests.support import get_physical_plan


def count_python_operators(df):
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return len(re.findall("MapInArrow|ArrowEvalPython", final_plan))


def test_pca_fit_and_transform_each_use_one_python_operator(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 4)) * [4, 2, 1, 0.5] + 1
    points = spark.createDataFrame(
        pa.table({"id": np.arange(200), "vector": from_matrix(vectors)})
    )
    with patch.object(
        type(points), "collect", autospec=True, side_effect=type(points).collect
    ) as collect_spy:
        initial_layout = layout.pca_layout(points, 4, 2)
    assert [
        count_python_operators(df)
        for df in (collect_spy.call_args.args[0], initial_layout)
    ] == [1, 1]

    centred = normalize_rows(vectors) - normalize_rows(vectors).mean(axis=0)
    expected = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    expected *= layout.START_SPREAD / expected[:, 0].std()
    actual = to_matrix(initial_layout.toArrow().sort_by("id")["vector"])
    np.testing.assert_allclose(
        actual,
        expected * np.sign((actual * expected).sum(axis=0)),
        atol=2 * layout.START_NOISE,
    )
