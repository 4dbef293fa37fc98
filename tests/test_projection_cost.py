"""Test query plans for projecting posts when the fitted points are too large to broadcast."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col

from hitsieve import limits
from hitsieve.functions.vectors import is_usable
from hitsieve.operators import approximate
from hitsieve.plans import geometry
from tests.support import get_physical_plan, settings


def test_neighbor_lists_are_not_joined_back_to_posts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(approximate, "LEAF_POINTS", 240)
    expected = sorted(geometry.project_live_posts(spark, data_dir).collect())
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 0}):
        projected_df = geometry.project_live_posts(spark, data_dir)
    assert (
        "_digest" not in get_physical_plan(projected_df)
        and sorted(projected_df.collect()) == expected
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_are_validated_without_higher_order_functions(spark, kind):
    valid = [[1.0, 0.0], [0.0, -1.0], [-1.0, 1.0]]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [None, None],
        *([1.0, value] for value in (None, nan, inf, -inf)),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in valid + invalid], f"vector array<{kind}>"
    )
    result_df = df.select(is_usable(col("vector"), 2).alias("usable"))
    assert [row["usable"] for row in result_df.collect()] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert "lambda" not in get_physical_plan(result_df)
