"""Keyword analysis: phrase matching, mention extraction, and reach and noise metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from hitsieve.functions.fields import quoted_list_items, utc_week
from hitsieve.functions.labels import MARKETS
from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import affinities
from hitsieve.operators.cooccurrence import pair_counts
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.phrases import distinct_ngrams, find_phrases
from hitsieve.operators.ranking import top_per_group
from hitsieve.plans.inputs import Inputs
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import write_table
from hitsieve.stages import WordMeanEmbedder
from hitsieve.stages.words import NEUTRAL_SCORE

CONTEXT_CHARACTERS = 30
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
LONGEST_PHRASE = 3
CORRELATION_DECIMALS = 9
# Counting n-grams expands the text about 20x, which Spark cannot account for when it sizes partitions.
TEXT_BYTES_PER_TASK = 6 * 1024 * 1024


def gather_keyword_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match query phrases in every post, ignoring case and accents, and write the hits partitioned by market."""
    inputs = Inputs(spark, data_dir)
    tokens_col = tokens(col("message_norm")).alias("tokens")
    tokenized_posts = inputs.cleaned(inputs.latest_live_posts()).select(
        "source_id", tokens_col
    )
    phrases = inputs.cleaner(inputCol="phrase").transform(inputs.table("query_words"))
    hits = (
        find_phrases(tokenized_posts, phrases.select("category", "topic", tokens_col))
        .groupBy("source_id", "category", "topic")
        .agg(
            count_distinct("position").alias("matches"),
            F.min("position").alias("first_position"),
        )
    )
    # Partition directory names cannot represent every value (e.g. the empty string), so keep category in the files too.
    market_hits = hits.withColumn("market", col("category"))
    return write_table(
        market_hits, output_dir or new_scratch_path(spark, "keyword-hits"), ["market"]
    ).drop("market")


def suggest_query_words(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[str] = MARKETS,
    count: int = 100,
) -> DataFrame:
    """Suggest the words and short phrases most correlated with each market, excluding its existing keywords.

    A post belongs to a market if its zero-shot score for the market's name exceeds 0.5. Phrases are ranked
    by the ``correlation`` between phrase presence and market membership, which must be positive.
    """
    inputs = Inputs(spark, data_dir)
    market_vectors = inputs.words.vectors_of([market.lower() for market in markets])
    scores = affinities(col("word_mean"), market_vectors, inputs.words.centre)
    posts = WordMeanEmbedder(inputs.words).transform(
        inputs.cleaned(inputs.latest_live_posts())
    )
    text_bytes = (
        inputs.table("live_posts").agg(F.sum(octet_length("message"))).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / TEXT_BYTES_PER_TASK),
    )
    counts = materialize(
        _count_phrases(
            posts.withColumn("scores", scores), len(markets), num_partitions
        ),
        "phrase-counts",
    )
    _, n_posts, market_totals = counts.filter("phrase IS NULL").first() or (
        None,
        0,
        [0] * len(markets),
    )

    sort_order = [desc("correlation"), asc("phrase")]
    keywords = inputs.cleaner(inputCol="phrase").transform(inputs.table("query_words"))
    keywords = keywords.select(
        "category", array_join(tokens(col("message_norm")), " ").alias("phrase")
    )

    def get_top_phrases(idx: int) -> DataFrame:
        n_phrase = col("posts").cast("decimal(19)")
        n_joint = col("on_market")[idx]
        n_market = market_totals[idx]
        numerator = (n_joint.cast("decimal(19)") * n_posts - n_phrase * n_market).cast(
            "double"
        )
        denominator = sqrt(
            n_phrase.cast("double")
            * (n_posts - col("posts"))
            * n_market
            * (n_posts - n_market)
        )
        correlation = when(
            numerator > 0, F.round(numerator / denominator, CORRELATION_DECIMALS)
        ).alias("correlation")
        category = lit(markets[idx]).alias("category")
        phrases = counts.select(
            category, "phrase", "posts", n_joint.alias("market_posts"), correlation
        )
        candidates = phrases.filter("correlation IS NOT NULL").join(
            keywords, ["category", "phrase"], "left_anti"
        )
        # With a limit, each task keeps only its top N rows, whereas a window would sort them all.
        return candidates.orderBy(*sort_order).limit(count)

    ranked_df = top_per_group(
        reduce(DataFrame.union, map(get_top_phrases, range(len(markets)))),
        "category",
        sort_order,
        count,
    )
    return ranked_df.select(
        "category", "place", "phrase", "posts", "market_posts", "correlation"
    )


def _count_phrases(
    posts: DataFrame, num_markets: int, num_partitions: int
) -> DataFrame:
    """Count the posts containing each ``phrase``, overall (``posts``) and per market (``on_market``).

    Aggregation has two stages: count within each partition of posts, then repartition by phrase and sum.
    """
    partition_id = (
        pmod(xxhash64("source_id"), lit(num_partitions)).cast("int").alias("share")
    )
    partitioned_df = posts.select(
        partition_id, "scores", "message_norm"
    ).repartitionById(num_partitions, "share")
    partitioned_df = partitioned_df.withColumn("tokens", tokens(col("message_norm")))
    # Append a null sentinel phrase to every post so that its row holds the total post counts.
    phrase = explode(
        array_append(distinct_ngrams(col("tokens"), LONGEST_PHRASE), None)
    ).alias("phrase")
    market_flags = {
        f"market{idx}": col("scores")[idx] > NEUTRAL_SCORE for idx in range(num_markets)
    }
    by_partition = (
        partitioned_df.withColumns(market_flags)
        .select("share", *market_flags, phrase)
        .groupBy("share", "phrase")
    )
    partial_counts = by_partition.agg(
        F.count("*").alias("posts"),
        *(count_if(name).alias(name) for name in market_flags),
    )
    by_phrase = (
        partial_counts.drop("share")
        .repartition(num_partitions, "phrase")
        .groupBy("phrase")
    )
    return by_phrase.agg(
        F.sum("posts").alias("posts"),
        array(*map(F.sum, market_flags)).alias("on_market"),
    )


def mention_contexts(
    spark: SparkSession, data_dir: str, width: int = CONTEXT_CHARACTERS
) -> DataFrame:
    """Return one row per topic mention, with the surrounding text if its offsets are within the message bounds."""
    start = col("mention.start_index")
    end = col("mention.end_index")
    in_range = (start >= 0) & (start < end) & (end <= col("length"))
    left_len = when(in_range, least(start, lit(width)))
    mention_len = when(in_range, try_subtract(end, start))
    excerpt = col("excerpt")
    # Character indexing scans the string, so compute the length once per post and the excerpt once per mention.
    return (
        Inputs(spark, data_dir)
        .table("live_posts")
        .withColumn("length", length("message"))
        .select(
            "source_id",
            "message",
            "length",
            posexplode("taxonomies").alias("index", "mention"),
        )
        .withColumn(
            "excerpt",
            col("message").substr(start - left_len + 1, left_len + mention_len + width),
        )
        .select(
            "source_id",
            (col("index") + 1).alias("mention_number"),
            col("mention.topic").alias("mention_topic"),
            "mention.lens",
            excerpt.isNotNull().alias("in_range"),
            excerpt.substr(left_len + 1, mention_len).alias("mention_text"),
            excerpt.substr(lit(1), left_len).alias("left_context"),
            excerpt.substr(left_len + mention_len + 1, lit(width)).alias(
                "right_context"
            ),
        )
    )


def lens_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct posts per market and lens (mention type)."""
    posts = (
        Inputs(spark, data_dir).table("live_posts").filter(col("category").isNotNull())
    )
    return (
        posts.withColumn("lens", explode(quoted_list_items(col("taxonomies_lenses"))))
        .groupBy("category", "lens")
        .agg(F.count("*").alias("mentions"), count_distinct("source_id").alias("posts"))
    )


def topic_noise_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's fraction of hits tagged irrelevant and its expected number of irrelevant untagged hits."""
    inputs = Inputs(spark, data_dir)
    group_cols = ["category", "topic"]
    tags = inputs.table("train_posts").select(*group_cols, "is_relevant")
    live_hits = inputs.table("live_posts").select(*group_cols, "source_id").distinct()
    return (
        tags.unionByName(live_hits, allowMissingColumns=True)
        .filter(col("category").isNotNull() & col("topic").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count_if(col("is_relevant") == "relevant").alias("relevant"),
            count_if(col("is_relevant") == "irrelevant").alias("irrelevant"),
            F.count("source_id").alias("live_hits"),
        )
        .withColumn(
            "noise_rate", try_divide("irrelevant", col("relevant") + col("irrelevant"))
        )
        .select(*group_cols, "relevant", "irrelevant", "noise_rate", "live_hits")
        .withColumn("expected_noise", col("noise_rate") * col("live_hits"))
    )


def topic_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic pairs that co-occur in posts, with their ``lift`` (observed over expected co-occurrence)."""
    posts = Inputs(spark, data_dir).table("live_posts")
    mentions = posts.select(
        col("source_id").alias("group"), explode("taxonomies.topic").alias("item")
    )
    mentions = materialize(mentions.dropna().distinct(), "post-topics")
    post_count = mentions.select("group").distinct().count()
    topic_counts = materialize(mentions.groupBy("item").count(), "topic-posts")

    pairs = pair_counts(mentions).toDF("topic_a", "topic_b", "posts")
    for side in "ab":
        pairs = lookup_join(
            pairs, topic_counts.toDF(f"topic_{side}", f"posts_{side}"), f"topic_{side}"
        )
    lift = (
        col("posts")
        * float(post_count)
        / (col("posts_a").cast("double") * col("posts_b"))
    )
    return pairs.select(
        "topic_a", "topic_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def approx_topic_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per topic and week, and estimate distinct post counts from the sketches alone."""
    sketches = weekly_sketches(Inputs(spark, data_dir).table("live_posts"))
    return estimate_reach(
        write_table(sketches, output_dir or new_scratch_path(spark, "weekly-sketches"))
    )


def weekly_sketches(posts: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of post ids per topic and UTC ``week``."""
    grouped = posts.filter(col("topic").isNotNull()).groupBy(
        "topic", utc_week(col("fetched_at")).alias("week")
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg("source_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts per topic, weekly and overall (``all``). Sketches from separate loads can be unioned."""
    periods = sketches.withColumn(
        "period", explode(array(col("week").cast("string"), lit("all")))
    )
    return periods.groupBy("topic", "period").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("posts_estimate"),
    )
