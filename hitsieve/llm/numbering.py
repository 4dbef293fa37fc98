"""Assign consecutive row indices within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize


def with_row_index(
    df: DataFrame,
    index_col: str,
    order_by: Sequence[Column | str],
    group: str | None = None,
) -> DataFrame:
    """Set ``index_col`` to each row's zero-based index within its group, sorted ascending by ``order_by``.

    Rows are range-partitioned and the window runs only over per-partition counts, so a group never has to fit in
    a single task. Tied rows get consecutive indices and may span partitions. The input is evaluated once.
    """
    keys = struct(*order_by).alias("key"), (col(group) if group else lit(0)).alias(
        "group"
    )
    keyed_df = materialize(
        df.select(struct("*").alias("row"), *keys, _unique_row_id().alias("tie")),
        "unsorted",
    )
    partitioned_df = keyed_df.repartitionByRange(
        "group", "key", "tie"
    ).sortWithinPartitions("group", "key", "tie")
    group_partition = struct("group", spark_partition_id().alias("range")).alias(
        "stretch"
    )
    sorted_df = materialize(
        partitioned_df.select("row", group_partition, _unique_row_id().alias("serial")),
        "sorted",
    )

    sizes = sorted_df.groupBy("stretch").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    start_index = F.sum("size").over(
        Window.partitionBy("stretch.group").orderBy("stretch.range")
    ) - col("size")
    offsets = materialize(
        sizes.select("stretch", (start_index - col("first")).alias("shift")), "shifts"
    )
    indexed_row = col("row").withField(index_col, col("serial") + col("shift"))
    return (
        lookup_join(sorted_df, offsets, "stretch", hot_keys=[])
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def _unique_row_id() -> Column:
    """Return a unique id, consecutive within a partition. It is nondeterministic, so materialize it before use."""
    return monotonically_increasing_id()
