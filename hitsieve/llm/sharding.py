"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Growing
from ``n`` to ``m`` shards moves a fraction ``1 - n/m`` of the keys, and only into the new shards.

Keys are hashed as strings, so the key column's type can change. Null is a valid key, and rows with the same
key go to the same shard. Shard choice never reads document text. Output columns overwrite input columns of
the same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, to_json, xxhash64

from hitsieve.llm.numbering import with_row_index
from hitsieve.sources.tables import write_table

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Each key takes about ``ln(shard_count)`` forward jumps."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        targets = (
            (shards[active] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        in_range = targets < shard_count
        active, state = active[in_range], state[in_range]
        shards[active] = targets[in_range]
    return shards


def shard_for_key(key: Column, shard_count: int) -> Column:
    """Return the key's shard, from 0 to ``shard_count - 1``."""
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1.")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shard_count))

    return arrow_udf(compute_shards, "int")(xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, shard_count: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key and row hash."""
    sharded = df.withColumn("shard", shard_for_key(col(key), shard_count))
    # Serialize the row to JSON first because Spark cannot hash map columns.
    return with_row_index(
        sharded, "slot", [key, xxhash64(to_json(struct("*")))], group="shard"
    )


def write_shards(
    df: DataFrame, path: str, shard_count: int, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by shard and return a scan of the output. Large shards are split across tasks."""
    sharded = df.withColumn("shard", shard_for_key(col(key), shard_count))
    return write_table(sharded.hint("rebalance", "shard"), path, ["shard"])


def get_moved_rows(
    df: DataFrame, shard_count: int, new_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_count`` shards, with their ``shard`` and ``new_shard``."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(col(key), shard_count),
            "new_shard": shard_for_key(col(key), new_count),
        }
    )
    return sharded.filter(col("shard") != col("new_shard"))
