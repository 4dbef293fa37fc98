"""Tests for row numbering, fold assignment and approximate metrics with stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, timestamp_seconds

from hitsieve.functions.keys import assign_fold
from hitsieve.operators.ranking import add_row_numbers
from hitsieve.plans import evaluation, keywords, topics
from hitsieve.plans.common_sql import scored
from tests.support import read_rows, run_sql, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered = add_row_numbers(spark.range(100), desc("id"), "number")
    assert sorted(numbered.collect()) == [(key, 99 - key) for key in range(100)]


@pytest.mark.parametrize("step", [1, 3, 2**32])
def test_folds_are_balanced_for_evenly_spaced_ids(spark, step):
    sizes = Counter(
        fold
        for (fold,) in spark.range(0, 3000 * step, step)
        .select(assign_fold(col("id"), 3))
        .collect()
    )
    assert set(sizes) == {0, 1, 2} and all(
        abs(size - 1000) < 2 * math.sqrt(3000) for size in sizes.values()
    )


def test_fold_assignment_is_stable_when_posts_are_added(spark, tiny_dir, odd_dir):
    before, after = (
        set(evaluation.assign_folds(spark, input_dir).collect())
        for input_dir in (tiny_dir, odd_dir)
    )
    assert before < after
    tags = [post["is_relevant"] for post in read_rows(odd_dir, "train_posts")]
    assert len(after) == tags.count("relevant") + tags.count("irrelevant")


def test_approx_topic_reach_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT topic, coalesce(week, 'all') AS period, count(*) AS hits, count(DISTINCT source_id) AS posts
        FROM (SELECT *, strftime(date_trunc('week', make_timestamp(epoch_us(fetched_at))), '%Y-%m-%d') AS week
            FROM live_posts WHERE topic IS NOT NULL)
        GROUP BY GROUPING SETS ((topic, week), (topic))"""
    exact_counts = {
        (row["topic"], row["period"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    for topic, period, row_count, estimate in keywords.approx_topic_reach(
        spark, data_dir
    ).collect():
        expected = exact_counts.pop((topic, period))
        assert row_count == expected["hits"] and abs(
            estimate - expected["posts"]
        ) <= max(2, 0.05 * expected["posts"])
    assert not exact_counts


def test_sketches_of_overlapping_batches_merge_without_double_counting(spark):
    def build_sketches(start, end, epoch_seconds):
        posts = (
            spark.range(start, end).toDF("source_id").withColumn("topic", lit("jam"))
        )
        return keywords.weekly_sketches(
            posts.withColumn("fetched_at", timestamp_seconds(lit(epoch_seconds)))
        )

    reach = keywords.estimate_reach(
        build_sketches(0, 200_000, 0).union(build_sketches(100_000, 300_000, 10**6))
    )
    assert dict(reach.select("period", "posts_estimate").collect()) == pytest.approx(
        {"1969-12-29": 200_000, "1970-01-12": 200_000, "all": 300_000}, rel=0.03
    )


def test_approx_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"WITH {scored('live_posts')} SELECT category, mnli_proba FROM scored", data_dir
    ).to_pandas()
    actual = topics.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * exact["category"].nunique()
    for category, percentile, count, score in actual:
        scores = np.sort(exact.loc[exact["category"] == category, "mnli_proba"])
        ranks = np.flatnonzero(np.abs(scores - score) < 1e-12) + 1
        assert (
            count == len(scores)
            and np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1
        )
