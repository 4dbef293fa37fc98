"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hitsieve import limits
from hitsieve.functions.vectors import SENTENCE_VECTOR_SIZE, is_usable
from hitsieve.sources.schemas import SchemaError

MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_COUNT = 100
MIN_SALTS = 256
# Below this count, vectors with a mismatched dimension may just be corrupt and are treated as missing.
WIDTH_MISMATCH_THRESHOLD = 20


def find_hot_keys(df: DataFrame, join_key: str) -> list[int]:
    """Return hashes of the keys that exceed the per-task row limit, estimated from a sample.

    Only the ``MAX_HOT_KEYS`` most frequent are returned; any key beyond those has under 0.1% of the rows.
    """
    rows_per_task = limits.get_rows_per_task(df.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_COUNT / rows_per_task)
    counts = (
        df.select(xxhash64(join_key).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_key_counts = counts.filter(col("count") > fraction * rows_per_task).orderBy(
        desc("count")
    )
    return [row["hash"] for row in hot_key_counts.take(MAX_HOT_KEYS)]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    hot_keys: Sequence[int] | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with one or a few rows per key.

    The lookup table is broadcast, which avoids skew, if it is under Spark's auto-broadcast threshold
    or its measured size is within the broadcast limit. Otherwise falls back to :func:`salted_join`.
    """
    right_df = lookup_df.dropDuplicates([join_key]) if drop_repeats else lookup_df
    if limits.is_auto_broadcast(lookup_df):
        return df.join(right_df, join_key, how)
    max_bytes = limits.get_max_broadcast_bytes(df.sparkSession)
    if (
        limits.estimate_plan_bytes(lookup_df) <= max_bytes
        and limits.measure_bytes(lookup_df) <= max_bytes
    ):
        return df.join(broadcast(right_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how, hot_keys, drop_repeats)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    hot_keys: Sequence[int] | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Run :func:`lookup_join` as a salted shuffle join, for a lookup table known to be large.

    Rows with a hot key are salted by input partition id, and the matching lookup rows are
    replicated for every salt value.

    Pass ``hot_keys`` to avoid recomputing them when joining the same DataFrame repeatedly. With
    ``drop_repeats``, the lookup table is deduplicated by key, reusing the join's shuffle.
    """

    def maybe_deduplicate(input_df: DataFrame, *columns: str) -> DataFrame:
        return input_df.dropDuplicates(list(columns)) if drop_repeats else input_df

    hot_keys = find_hot_keys(df, join_key) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(maybe_deduplicate(lookup_df, join_key), join_key, how)

    salt_count = max(
        MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salts_per_key = when(xxhash64(join_key).isin(list(hot_keys)), salt_count).otherwise(
        1
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(
        maybe_deduplicate(replicated_df, join_key, "_salt"), [join_key, "_salt"], how
    ).drop("_salt")


def validate_vector_size(vectors: DataFrame, size: int) -> None:
    """Raise ``SchemaError`` if the embedding dimension indicates a different encoder.

    Such vectors would otherwise all be treated as invalid. The check passes as soon as one vector matches ``size``.
    """
    dimensions = vectors.select(array_size("embedding").alias("width"))
    if dimensions.filter(col("width") == size).isEmpty():
        counts = (
            dimensions.filter("width > 0")
            .groupBy("width")
            .count()
            .filter(col("count") >= WIDTH_MISMATCH_THRESHOLD)
        )
        if most_common := counts.orderBy(desc("count")).first():
            raise SchemaError(
                f"The vectors have {most_common['width']} elements, but the model's vector_size is {size}."
            )


def filter_valid_vectors(
    vectors: DataFrame, join_key: str, size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Return the join key and ``embedding`` of rows with a valid vector."""
    return vectors.filter(is_usable(col("embedding"), size)).select(
        join_key, "embedding"
    )


def attach_vectors(
    posts: DataFrame,
    vectors: DataFrame,
    join_key: str,
    how: str = "left",
    size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Join each post to its ``embedding`` by key, never by row position. Invalid vectors are treated as missing."""
    return lookup_join(
        posts,
        filter_valid_vectors(vectors, join_key, size),
        join_key,
        how,
        drop_repeats=True,
    )
