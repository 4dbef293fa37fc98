"""Test table reads, schema validation and writes, including rerun and interrupted jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hitsieve.concurrency import run_concurrently
from hitsieve.plans import intake
from hitsieve.sources import scratch
from hitsieve.sources.daily_results import DailyResults, LateRowsError
from hitsieve.sources.keyed_table import KeyedTable
from hitsieve.sources.schemas import SchemaError
from hitsieve.sources.tables import read_live_posts, read_table
from tests.odd_tables import LINES
from tests.support import copy_tables, read_rows, utc


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("source_id long", "message is missing"),
        ("message string", "source_id is missing"),
        ("source_id long, message string, topic int", "topic is int, not string"),
    ],
)
def test_live_posts_schema_error_names_invalid_column(
    spark, tmp_path, columns, complaint
):
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/live_posts.parquet")
    with pytest.raises(SchemaError, match=complaint):
        intake.ingest_live_posts(spark, str(tmp_path))


def test_optional_columns_may_be_absent(spark, tmp_path):
    spark.createDataFrame([(1, "jam")], "source_id long, message string").write.parquet(
        f"{tmp_path}/posts"
    )
    assert read_live_posts(spark, f"{tmp_path}/posts").select(
        "_unit_id", "topic"
    ).collect() == [(1, None)]


def test_merge_tagged_deliveries_is_idempotent(spark, odd_dir, tmp_path):
    data_dir = copy_tables(
        odd_dir, tmp_path, train_posts=read_rows(odd_dir, "train_posts")
    )
    snapshots = []
    for _ in range(2):
        intake.merge_tagged_deliveries(spark, data_dir, output_dir=data_dir)
        snapshots.append(
            read_table(spark, data_dir, "train_posts").orderBy("_unit_id").collect()
        )
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) > len(
        read_rows(odd_dir, "train_posts")
    )
    assert {row["json_text"] for row in read_rows(data_dir, "quarantine")} >= set(
        LINES[5:]
    )


def test_daily_results_defer_open_days_and_raise_on_late_rows(spark, tmp_path):
    def backfill(days, until=None):
        posts_df = spark.createDataFrame(
            [(utc(2024, 3, day, 23),) for day in days], "fetched_at timestamp"
        )
        return (
            DailyResults(spark, str(tmp_path))
            .fill(posts_df, lambda df: df, "model", until=until)
            .count()
        )

    assert backfill([1, 2], until=date(2024, 3, 1)) == 1
    assert backfill([1, 2, 2, 3]) == 4
    with pytest.raises(LateRowsError, match="2024-03-02"):
        backfill([1, 2, 2, 2, 3])


@pytest.fixture
def counters(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark, str(tmp_path), "id long, n long", sum_by_id, snapshot_every=2
    )


def test_replayed_batches_are_idempotent_across_snapshots(spark, counters):
    assert counters.read().collect() == []
    for batch_id in (0, 1, 1, 2, 0, 3, 3):
        counters.upsert(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
    assert sorted(counters.read().collect()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert len(counters.superseded_folders()) == 2
    assert not any(
        folder in file
        for folder in counters.superseded_folders()
        for file in counters.read().inputFiles()
    )


def test_interrupted_upsert_leaves_table_unchanged(spark, counters):
    increments_df = spark.range(2).withColumn("n", lit(1).cast("long"))
    counters.upsert(increments_df, 0)
    increments_df.write.parquet(f"{counters.path}/000000000001-changes")
    assert sorted(counters.read().collect()) == [(0, 1), (1, 1)]
    counters.upsert(increments_df, 1)
    assert sorted(counters.read().collect()) == [(0, 2), (1, 2)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_tables(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    unscoped_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.scope(spark):
        run_concurrently(spark, scratch.materialize, [(spark.range(1), "inner")] * 2)
        assert len(list(checkpoint_dir.glob("run-*/inner-*"))) == 2
    assert not list(checkpoint_dir.glob("run-*"))
    assert list(checkpoint_dir.glob("earlier-*")) and unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
