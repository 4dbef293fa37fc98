"""Tests for task overhead in gradient-boosted tree training, which runs thousands of small jobs."""

from hitsieve import models


def test_checkpoint_interval_bounds_task_size_for_deep_trees(spark):
    for depth in models.CANDIDATE_DEPTHS:
        classifier = models.build_boosted_trees(max_depth=depth).classifier
        assert 0 < classifier.getCheckpointInterval() * 2**depth <= 1024
        assert (classifier.getMaxIter(), classifier.getMaxDepth()) == (100, depth)


def test_deep_trees_use_fewer_partitions_but_still_scale_with_row_count(spark):
    deep_estimator = models.build_boosted_trees(max_depth=10)
    assert [
        deep_estimator.partition_count(row_count)
        for row_count in (1, 40_000, 400_000_000)
    ] == [1, 2, 111]
    assert (
        models.build_boosted_trees().partition_count(40_000)
        == models.build_random_forest().partition_count(40_000)
        == 7
    )
