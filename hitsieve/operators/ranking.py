"""Row numbering and top-k selection without sorting an entire table or group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hitsieve.sources.scratch import materialize


def add_row_numbers(df: DataFrame, order_by: Column, output_col: str) -> DataFrame:
    """Add zero-based global row numbers using range partitions and their offsets. ``order_by`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    row_number = (
        col("_offset")
        + F.row_number().over(Window.partitionBy("_range").orderBy(order_by))
        - 1
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``place``. Spark also applies the limit map-side."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
