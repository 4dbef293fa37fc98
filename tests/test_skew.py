"""Test query plans and task balance under data skew, where one key has a third of the rows."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from hitsieve import limits
from hitsieve.operators.cooccurrence import pair_counts
from hitsieve.operators.joins import lookup_join
from hitsieve.plans import topics
from hitsieve.plans.inputs import Inputs
from tests.support import get_physical_plan, settings


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_tasks_without_losing_rows(
    spark, as_if_large, hot_key
):
    id_col = col("id")
    df = spark.range(6000, numPartitions=60).select(
        when(id_col % 3 > 0, id_col).otherwise(hot_key).alias("id")
    )
    lookup_df = spark.range(6000).withColumn("double", 2 * id_col)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df, lookup_df.union(lookup_df), "id", "left", drop_repeats=True
        )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (key, key and 2 * key) for (key,) in df.collect()
    )
    assert max(Counter(row["task"] for row in actual).values()) < 6000 / 5


def test_salted_join_shuffles_each_side_once_and_prunes_columns(
    spark, odd_dir, as_if_large
):
    plan = get_physical_plan(
        Inputs(spark, odd_dir).posts_with_vectors("live").select("topic", "embedding")
    )
    assert "_salt" in plan and plan.count("Exchange") == 2
    assert "ReadSchema: struct<source_id:bigint,topic:string>" in plan


def test_broadcast_limit_applies_to_uncompressed_size(spark, tmp_path):
    spark.range(100).withColumn("text", repeat(lit("a"), 10_000)).coalesce(
        1
    ).write.parquet(f"{tmp_path}/table")
    lookup_df = spark.read.parquet(f"{tmp_path}/table")
    assert (
        limits.estimate_plan_bytes(lookup_df)
        < 100_000
        < limits.measure_bytes(lookup_df)
        < 2_000_000
    )
    for limit, is_broadcast in [(100_000, False), (2_000_000, True)]:
        with settings(
            spark,
            {
                limits.BROADCAST_BYTES_KEY: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            assert (
                "Broadcast"
                in get_physical_plan(lookup_join(spark.range(5), lookup_df, "id"))
            ) == is_broadcast


def test_rankings_are_limited_before_the_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        topics.top_posts_per_topic(spark, tiny_dir)
    )


def test_pairs_in_large_group_are_counted_exactly_once(spark):
    groups = {1: range(40), 2: range(3), 3: [5]}
    members_df = spark.createDataFrame(
        [(group, item) for group in groups for item in groups[group]], ["group", "item"]
    )
    expected = Counter(
        pair for items in groups.values() for pair in itertools.combinations(items, 2)
    )
    assert {
        row[:2]: row[2] for row in pair_counts(members_df, items_per_chunk=2).collect()
    } == expected
