"""Tests that jobs return the same rows when executor state is repeatedly lost."""

import pytest

from hitsieve.plans import clustering, evaluation, training
from tests.support import assert_same_rows, losing_executors


@pytest.mark.parametrize(
    "job",
    [
        clustering.cluster_hierarchy,
        evaluation.auc_by_topic,
        training.train_random_forest,
    ],
)
def test_results_are_unaffected_by_executor_loss(spark, data_dir, job):
    expected = job(spark, data_dir).toArrow()
    with losing_executors(spark):
        assert_same_rows(job(spark, data_dir), expected)
