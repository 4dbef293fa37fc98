"""Streaming Parquet file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitsieve.sources.schemas import LIVE_POSTS, TAGGED_LINES

FILES_PER_BATCH = 1000


def post_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read untagged posts as a stream. Any backlog is processed in micro-batches of bounded size."""
    return (
        spark.readStream.schema(LIVE_POSTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the numbered raw lines of tagged deliveries as a stream."""
    return (
        spark.readStream.schema(TAGGED_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
