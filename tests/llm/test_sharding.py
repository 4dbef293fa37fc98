"""Tests for jump consistent hashing against the published algorithm and for slot numbering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from hitsieve.llm import sharding
from hitsieve.llm.numbering import with_row_index
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents
from tests.support import settings


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


@pytest.mark.parametrize("count", [1, 16, 17, 100_000])
def test_jump_hash_matches_reference(count):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    assert sharding.jump_hash(keys, count).tolist() == [
        reference_jump_hash(key % 2**64, count) for key in keys.tolist()
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    moved_counts = (
        sharding.get_moved_rows(docs_df, 16, 20).groupBy("new_shard").count().collect()
    )
    assert sorted(shard for shard, _ in moved_counts) == [16, 17, 18, 19]
    assert all(900 < count < 1100 for _, count in moved_counts)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(i % 50, "text") for i in range(200)], []]
)
def test_slots_are_contiguous_and_shard_depends_only_on_key(spark, rows):
    assignments = (
        sharding.assign_shards(documents(spark, rows), 4)
        .select("doc_id", "text", "shard", "slot")
        .collect()
    )
    assert sort_rows(row[:2] for row in assignments) == sort_rows(rows)
    assert len({(row["doc_id"], row["shard"]) for row in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )
    sizes = Counter(row["shard"] for row in assignments)
    assert sort_rows(row[2:] for row in assignments) == sort_rows(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )
    rerun_df = sharding.assign_shards(documents(spark, rows[::-1], partitions=5), 4)
    assert sort_rows(
        rerun_df.select("doc_id", "text", "shard", "slot").collect()
    ) == sort_rows(assignments)


def test_row_index_distributes_tied_rows_across_tasks(spark):
    df = spark.range(3000).select(
        (col("id") % 3 == 0).alias("group"), lit(1).alias("tie")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_rows = (
            with_row_index(df, "place", ["tie"], "group")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row["place"] for row in indexed_rows if not row["group"]) == list(
        range(2000)
    )
    assert max(Counter(row["task"] for row in indexed_rows).values()) < 2000


def test_write_shards_preserves_all_rows(spark, tmp_path):
    written_df = sharding.write_shards(
        documents(spark, EDGE_CASE_ROWS), f"{tmp_path}/shards", 3
    )
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_assign_shards_supports_non_orderable_columns(spark):
    docs_df = spark.createDataFrame(
        [(1, {"a": 1}), (1, {"a": 2}), (1, None)], "doc_id long, meta map<string, int>"
    )
    assert sorted(
        row["slot"] for row in sharding.assign_shards(docs_df, 4).collect()
    ) == [0, 1, 2]
