"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitsieve import limits
from hitsieve.sources.schemas import LIVE_POSTS, TABLES, conform_to_schema

MIN_PARTITION_BYTES = 512 * 1024
MAX_PARTITION_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``SchemaError`` if a declared column is missing or has the wrong type."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name], name
    )


def read_live_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate unlabelled posts, renaming ``source_id`` to ``_unit_id`` to match labelled posts."""
    posts = conform_to_schema(
        spark.read.parquet(path), LIVE_POSTS, path, required=["source_id", "message"]
    )
    return posts.withColumnRenamed("source_id", "_unit_id")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across the available cores before expensive per-row work.

    Input that already has a file or a full split per core is returned unchanged, so large tables are
    never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = limits.estimate_plan_bytes(df)
    num_partitions = min(parallelism, size_bytes // MIN_PARTITION_BYTES)
    if (
        num_partitions < 2
        or size_bytes >= parallelism * MAX_PARTITION_BYTES
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a scan of the written data."""
    return _write(frame, path, partition_by, "static")


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``frame`` and return a scan of the whole table."""
    return _write(frame, path, partition_by, "dynamic")


def _write(
    frame: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
