"""Corpus table loading, holdout splits and deterministic sampling for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from hitsieve.sources.tables import repartition_small_scan, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``. Repartition a single small file across all cores."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def is_held_out(folds: int) -> Column:
    """Flag holdout rows: ``doc_id`` is null or the CRC-32 of its string form is divisible by ``folds``."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


def bounded_sample(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Sample at most ``limit`` training rows, one for each of the distinct keys with the smallest hashes.

    Only the hashes are sorted, so full rows are never shuffled to a single partition.
    """
    key_hash = xxhash64(key, lit("sample"))
    smallest_hashes_df = (
        df.select(key_hash.alias("ticket")).distinct().orderBy("ticket").limit(limit)
    )
    sampled_df = df.filter(
        key_hash <= smallest_hashes_df.agg(F.max("ticket")).first()[0]
    )
    return (
        sampled_df.groupBy(key_hash)
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
