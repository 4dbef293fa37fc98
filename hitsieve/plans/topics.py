"""Zero-shot topic scoring of unlabelled posts, and reports built on the scores. No relevance labels are used."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_overlap,
    asc,
    avg,
    coalesce,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    try_divide,
    unix_date,
    when,
)

from hitsieve.functions.fields import post_day
from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import affinities, elementwise_sum
from hitsieve.operators.frames import stack, with_empty_groups
from hitsieve.operators.metrics import score_bin
from hitsieve.operators.ranking import top_per_group
from hitsieve.plans.inputs import Inputs
from hitsieve.sources.scratch import materialize
from hitsieve.stages import TopicScorer, WordMeanEmbedder
from hitsieve.stages.words import NEUTRAL_SCORE, SCORE_DECIMALS, TOPIC_SCORE

SEED_WORDS = ("snack", "snacks", "snacking")
THEMES = ("beverages", "finance", "music", "snacking", "sport", "technology")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 2000
SCORE_BINS = 10


def topic_probability(
    spark: SparkSession, data_dir: str, label: str = "snacking"
) -> DataFrame:
    """Return the probability that each unlabelled message is about the topic word ``label``."""
    inputs = Inputs(spark, data_dir)
    scored = TopicScorer(inputs.words, label=label).transform(
        inputs.cleaned(inputs.posts("live"))
    )
    return scored.select("source_id", "message_norm", TOPIC_SCORE)


def preview_scored_posts(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Clean and score the first posts, ordered by id and message so the result is independent of storage layout."""
    inputs = Inputs(spark, data_dir)
    sort_cols = ["source_id", "message"]
    first_posts = (
        inputs.table("live_posts").select(*sort_cols).orderBy(*sort_cols).limit(rows)
    )
    scored = inputs.scored(
        first_posts.withColumn("place", row_number().over(Window.orderBy(*sort_cols)))
    )
    return scored.select(
        "place",
        F.col("source_id").alias("_unit_id"),
        "message",
        "message_norm",
        TOPIC_SCORE,
    )


def seed_topic_scores(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Score each post by its similarity to posts containing a seed word, relative to its similarity to all posts."""
    inputs = Inputs(spark, data_dir)
    has_seed = arrays_overlap(
        tokens(F.col("message_norm")), lit(list(seeds)).cast("array<string>")
    )
    embedded = WordMeanEmbedder(inputs.words).transform(
        inputs.cleaned(inputs.latest_live_posts())
    )
    posts = materialize(
        embedded.select("source_id", has_seed.alias("has_seed"), "word_mean"),
        "word-means",
    )

    # Cosine similarity is scale-invariant, so vector sums can be used in place of means.
    vector_sums = np.zeros((2, inputs.words.size))
    for is_seeded, total in (
        posts.groupBy("has_seed")
        .agg(elementwise_sum("word_mean", inputs.words.size))
        .collect()
    ):
        vector_sums[int(is_seeded)] = total
    score = affinities(
        F.col("word_mean"), targets=vector_sums[1:], background=vector_sums.sum(axis=0)
    )[0]
    return posts.select("source_id", "has_seed", score.alias("score"))


def best_theme_label(
    spark: SparkSession, data_dir: str, themes: Sequence[str] = THEMES
) -> DataFrame:
    """Aggregate each keyword's hits by highest-scoring theme, using "none" when no theme scores above neutral."""
    inputs = Inputs(spark, data_dir)
    embedded = WordMeanEmbedder(inputs.words).transform(
        inputs.cleaned(_live_with_topic(inputs))
    )
    scores = affinities(
        F.col("word_mean"), inputs.words.vectors_of(list(themes)), inputs.words.centre
    )
    best_score = array_max("scores")
    best_theme = element_at(
        lit(list(themes)), array_position("scores", best_score).cast("int")
    )
    return (
        embedded.withColumn("scores", scores)
        .groupBy(
            "topic",
            when(best_score > NEUTRAL_SCORE, best_theme)
            .otherwise("none")
            .alias("theme"),
        )
        .agg(F.count("*").alias("row_count"), avg(best_score).alias("mean_score"))
        .withColumn(
            "topic_share",
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy("topic")),
        )
        .select("topic", "theme", "row_count", "topic_share", "mean_score")
    )


def top_posts_per_topic(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the posts with the highest snacking scores in each topic, as examples for a dashboard."""
    inputs = Inputs(spark, data_dir)
    per_post = inputs.scored(_live_with_topic(inputs)).groupBy("topic", "source_id")
    scores = per_post.agg(F.round(F.max(TOPIC_SCORE), SCORE_DECIMALS).alias("score"))
    top_posts = top_per_group(scores, "topic", [desc("score"), asc("source_id")], count)
    return top_posts.select("topic", "place", "source_id", "score")


def daily_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likely snacking posts per topic and post date, with rolling week-over-week growth."""
    inputs = Inputs(spark, data_dir)
    dated = (
        _live_with_topic(inputs)
        .withColumn("post_day", post_day(F.col("date")))
        .dropna(subset=["post_day"])
    )
    daily = (
        inputs.scored(dated)
        .groupBy("topic", "post_day", "source_id")
        .agg(F.max(TOPIC_SCORE).alias("score"))
        .groupBy("topic", "post_day")
        .agg(
            F.count("*").alias("posts"),
            count_if(F.col("score") > NEUTRAL_SCORE).alias("likely_posts"),
        )
    )

    def sum_likely_posts(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("topic")
            .orderBy(unix_date("post_day"))
            .rangeBetween(start_offset, end_offset)
        )
        return coalesce(F.sum("likely_posts").over(window), lit(0))

    weekly = daily.withColumns(
        {"this_week": sum_likely_posts(-6, 0), "last_week": sum_likely_posts(-13, -7)}
    )
    return weekly.withColumn(
        "growth", try_divide(F.col("this_week") - F.col("last_week"), "last_week")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate topic score quantiles per market using mergeable sketches with a rank error below 0.1%."""
    inputs = Inputs(spark, data_dir)
    quantiles = percentile_approx(
        TOPIC_SCORE, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        inputs.scored(inputs.posts("live").filter(F.col("category").isNotNull()))
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("points"),
        )
        .select("*", explode("points").alias("percent_point", "score"))
        .select("category", "percent_point", "row_count", "score")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and live score histograms. A large cumulative gap means a model may be unreliable."""
    inputs = Inputs(spark, data_dir)
    posts = stack(
        {name: inputs.posts(name).select("message") for name in ("train", "live")},
        "dataset",
    )
    binned = inputs.scored(posts).select(
        "dataset", score_bin(F.col(TOPIC_SCORE), SCORE_BINS).alias("score_bin")
    )
    histogram = (
        with_empty_groups(binned, score_bin=range(SCORE_BINS))
        .groupBy("score_bin")
        .agg(
            *[
                count_if(F.col("dataset") == name).alias(f"{name}_rows")
                for name in ("train", "live")
            ]
        )
    )
    # Unpartitioned windows are safe here: they run over the ten aggregated bins, not the posts.
    total_window = Window.partitionBy()
    running_window = Window.orderBy("score_bin")

    def share_of_total(count_col: str, numerator: Column) -> Column:
        return try_divide(numerator, F.sum(count_col).over(total_window))

    train_cdf, live_cdf = (
        share_of_total(col, F.sum(col).over(running_window))
        for col in ("train_rows", "live_rows")
    )
    return histogram.withColumns(
        {
            "train_share": share_of_total("train_rows", F.col("train_rows")),
            "live_share": share_of_total("live_rows", F.col("live_rows")),
            "cumulative_gap": live_cdf - train_cdf,
        }
    )


def _live_with_topic(inputs: Inputs) -> DataFrame:
    return inputs.posts("live").filter(F.col("topic").isNotNull())
