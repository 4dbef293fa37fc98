"""Ingestion of posts: loading, validation, and upserting new deliveries of tagged posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from hitsieve.functions.fields import post_day
from hitsieve.functions.labels import MARKETS, RELEVANCE_CODES
from hitsieve.operators.frames import stack
from hitsieve.operators.joins import lookup_join, filter_valid_vectors
from hitsieve.operators.versions import upsert_deliveries
from hitsieve.sources.json_lines import (
    BAD,
    BLANK,
    GOOD,
    bad_lines,
    good_posts,
    parse_lines,
    parse_once,
)
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import (
    read_validated_table,
    read_live_posts,
    read_table,
    repartition_small_scan,
    table_path,
    write_table,
)


def ingest_live_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write the untagged posts, adding ``post_day`` and renaming the key to match the tagged posts."""
    posts = read_live_posts(spark, table_path(data_dir, "live_posts")).withColumn(
        "post_day", post_day(col("date"))
    )
    written_df = write_table(posts, output_dir or new_scratch_path(spark, "live-posts"))
    return written_df.select(
        "_unit_id",
        "category",
        "topic",
        "inclusion",
        "message",
        "post_day",
        "fetched_at",
    )


def merge_tagged_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered posts into the training table, write the result, and quarantine malformed lines.

    The returned ``outcome`` column indicates whether each post was kept, replaced or inserted.
    """
    output_dir = output_dir or new_scratch_path(spark, "merged-deliveries")
    parsed_lines = parse_once(
        repartition_small_scan(read_table(spark, data_dir, "tagged_lines"))
    )
    write_table(bad_lines(parsed_lines), table_path(output_dir, "quarantine"))
    merged_df = upsert_deliveries(
        read_table(spark, data_dir, "train_posts"), good_posts(parsed_lines, "line_id")
    )
    merged_df = materialize(merged_df, "merged-posts")
    write_table(merged_df.drop("outcome"), table_path(output_dir, "train_posts"))
    return merged_df.select(
        "_unit_id", "category", "topic", "message", "is_relevant", "outcome"
    )


def audit_tagged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by status, its distinct posts, and those already in the training table."""
    is_valid = col("status") == GOOD
    count_exprs = {
        "line_count": count("*"),
        "good_lines": count_if(is_valid),
        "bad_lines": count_if(col("status") == BAD),
        "blank_lines": count_if(col("status") == BLANK),
        "unlabelled_lines": count_if(
            is_valid & _is_null_or_not_in("post.is_relevant", RELEVANCE_CODES)
        ),
    }
    counts_by_post = (
        parse_lines(repartition_small_scan(read_table(spark, data_dir, "tagged_lines")))
        .groupBy("file_name", when(is_valid, col("post._unit_id")).alias("_unit_id"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    existing_ids = read_table(spark, data_dir, "train_posts").select(
        "_unit_id", lit(True).alias("is_known")
    )
    return (
        lookup_join(counts_by_post, existing_ids, "_unit_id", "left")
        .groupBy("file_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count("_unit_id").alias("posts"),
            count("is_known").alias("known_posts"),
        )
    )


def validate_post_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dataset's schema and count the rows that fail data quality checks."""
    keys = {"train": "_unit_id", "test": "_unit_id", "live": "source_id"}
    return stack(
        {
            dataset: _profile_dataset(spark, data_dir, dataset, key)
            for dataset, key in keys.items()
        },
        "dataset",
    )


def _profile_dataset(
    spark: SparkSession, data_dir: str, dataset: str, key: str
) -> DataFrame:
    posts = read_validated_table(spark, data_dir, f"{dataset}_posts")
    vector_ids = (
        filter_valid_vectors(
            read_validated_table(spark, data_dir, f"{dataset}_vectors"), key
        )
        .select(key)
        .distinct()
    )
    is_tagged = dataset != "live"
    counts_by_post = posts.groupBy(key).agg(
        count("*").alias("rows"),
        count_if(col("message").isNull()).alias("null_messages"),
        count_if(_is_null_or_not_in("category", MARKETS)).alias("odd_categories"),
        count_if(post_day(col("date")).isNull()).alias("odd_dates"),
        count_if(
            _is_null_or_not_in("is_relevant", RELEVANCE_CODES)
            if is_tagged
            else lit(False)
        ).alias("odd_tags"),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return counts_by_post.join(
        vector_ids.withColumn("has_vector", lit(True)), key, "left"
    ).agg(
        sum_or_zero("rows").alias("row_count"),
        count("*").alias("distinct_ids"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("null_messages", "odd_categories", "odd_dates")
        ],
        when(lit(is_tagged), sum_or_zero("odd_tags")).alias("odd_tags"),
        sum_or_zero(when(col("has_vector").isNull(), col("rows"))).alias(
            "without_vector"
        ),
    )


def _is_null_or_not_in(column: str, allowed_values: Iterable[str]) -> Column:
    return ~coalesce(col(column).isin(*allowed_values), lit(False))
