"""Deduplicate repeated, edited and late-arriving records into one current row per post.

All operations are plain aggregations: a skewed post with a third of the rows is reduced map-side, and
the result does not depend on row order or batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when


def get_latest_versions(
    posts: DataFrame, keys: Sequence[str] = ("source_id",), carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_fetched_at`` and the latest fetch's ``fetched_at``, ``message`` and ``carry`` columns per key.

    Ties on ``fetched_at`` are broken by the greatest message, with nulls lowest. The output can be
    passed back in together with newer rows, provided they also have a ``first_fetched_at``.
    """
    first_seen_col = (
        "first_fetched_at" if "first_fetched_at" in posts.columns else "fetched_at"
    )
    return (
        posts.groupBy(*keys)
        .agg(
            F.min(first_seen_col).alias("first_fetched_at"),
            F.max(struct("fetched_at", "message", *carry)).alias("latest"),
        )
        .select(*keys, "first_fetched_at", "latest.*")
    )


def upsert_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming posts by ``_unit_id``, keeping the highest ``line_id`` row and recording the ``outcome``."""
    value_cols = [name for name in existing.columns if name != "_unit_id"]
    versions = existing.withColumn("line_id", lit(None).cast("long")).unionByName(
        incoming
    )
    merged = versions.groupBy("_unit_id").agg(
        F.max(struct("line_id", *value_cols)).alias("last"),
        bool_or(col("line_id").isNull()).alias("was_stored"),
    )
    outcome = (
        when(col("last.line_id").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(
        "_unit_id", *[f"last.{name}" for name in value_cols], outcome.alias("outcome")
    )
