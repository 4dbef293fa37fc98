"""Diagnostics for noisy keyword hits and model errors: misleading contexts, label noise and miscalibration."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    asc,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from hitsieve import models
from hitsieve.functions.labels import LABEL
from hitsieve.functions.text import tokens
from hitsieve.operators.frames import with_empty_groups
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.metrics import score_bin
from hitsieve.operators.ranking import top_per_group
from hitsieve.plans.inputs import Inputs
from hitsieve.plans.training import fit_forest, saved_model
from hitsieve.sources.scratch import materialize
from hitsieve.stages import WordMeanEmbedder
from hitsieve.stages.words import SCORE_DECIMALS

CALIBRATION_BINS = 10
SUSPECT_TAG_THRESHOLD = 0.8


def keyword_exclusion_terms(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    min_posts: int = 3,
    max_loss: float = 0.05,
) -> DataFrame:
    """Find the words that best separate irrelevant from relevant hits for each market and keyword.

    Use them as exclusion terms in the upstream search query, e.g. "poker" for the keyword "chips".
    A word's ``gain`` is the fraction of irrelevant training hits that excluding it would remove, minus
    the fraction of relevant ones. A word is returned only if it has a positive gain, removes at least
    ``min_posts`` irrelevant hits, and removes at most a ``max_loss`` fraction of the relevant hits.
    """
    inputs = Inputs(spark, data_dir)
    posts = inputs.cleaned(
        inputs.labelled_posts("train").dropna(subset=["category", "topic"])
    )
    # Append a null sentinel token to every post so the same aggregation also counts hits per keyword.
    token = explode(array_append(array_distinct(tokens(col("message_norm"))), None))
    counts = materialize(
        posts.withColumn("token", token)
        .groupBy(struct("category", "topic").alias("keyword"), "token")
        .agg(
            count_if(col(LABEL) == 0).alias("irrelevant"),
            count_if(col(LABEL) == 1).alias("relevant"),
        ),
        "keyword-tokens",
    )
    totals = (
        counts.filter(col("token").isNull())
        .drop("token")
        .toDF("keyword", "all_irrelevant", "all_relevant")
    )

    def exclusion_rate(label: str) -> Column:
        return col(label) / col(f"all_{label}")

    candidates = counts.filter(
        col("token").isNotNull() & (col("irrelevant") >= min_posts)
    )
    gains = (
        lookup_join(
            candidates,
            totals.filter("all_irrelevant > 0 AND all_relevant > 0"),
            "keyword",
        )
        .withColumn(
            "gain",
            F.round(
                exclusion_rate("irrelevant") - exclusion_rate("relevant"),
                SCORE_DECIMALS,
            ),
        )
        .filter((col("gain") > 0) & (exclusion_rate("relevant") <= max_loss))
    )
    top_terms = top_per_group(gains, "keyword", [desc("gain"), asc("token")], count)
    return top_terms.select(
        "keyword.*", "place", "token", "irrelevant", "relevant", "gain"
    )


def suspect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled training post and flag likely label errors for annotators to review.

    ``doubt`` is the random forest's out-of-fold probability of the opposite label.
    """
    inputs = Inputs(spark, data_dir)
    featurizer = models.fit_svd_features(
        inputs.posts("train"), inputs.cleaner(), inputs.words
    )
    examples = featurizer.transform(inputs.labelled_posts("train")).select(
        "_unit_id", LABEL, *models.FOREST_FEATURES
    )
    predictions = models.predict_out_of_fold(
        {0: models.build_random_forest()}, materialize(examples, "examples"), "_unit_id"
    )
    error = F.abs(col(LABEL) - col("probability"))
    return predictions.select(
        "_unit_id",
        LABEL,
        error.alias("doubt"),
        (error > SUSPECT_TAG_THRESHOLD).alias("is_suspect"),
    )


def explain_live_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the random forest's probability for each unlabelled post with and without each in-vocabulary word.

    The features are linear in the word vectors, so a word's contribution is subtracted without re-embedding the text.
    """
    inputs = Inputs(spark, data_dir)
    cleaner, embedder, svd, forest = saved_model(inputs, fit_forest, model_path).stages
    feature_cols = forest["featureCols"]
    counting_embedder = WordMeanEmbedder(embedder.words, countCol="known")
    scored = PipelineModel([cleaner, counting_embedder, svd, forest]).transform(
        inputs.latest_live_posts()
    )
    baseline_cols = array(*feature_cols).alias("whole"), col("probability").alias(
        "with_all"
    )
    token_counts = _token_counts(
        scored.select("source_id", "known", *baseline_cols, "message_norm")
    )
    word_features = svd.transform(
        embedder.words.table.toDF("token", "word_mean")
    ).select("token", *feature_cols)

    num_remaining = col("known") - col("occurrences")
    sums = {name: col("known") * col("whole")[i] for i, name in enumerate(feature_cols)}
    ablated_sums = {
        name: total - col("occurrences") * col(name) for name, total in sums.items()
    }
    ablated_means = {
        name: when(num_remaining > 0, total / num_remaining).otherwise(0.0)
        for name, total in ablated_sums.items()
    }
    ablated = lookup_join(
        token_counts, materialize(word_features, "word-places"), "token"
    ).withColumns(ablated_means)
    return forest.transform(ablated).select(
        "source_id",
        "token",
        "occurrences",
        *feature_cols,
        col("with_all").alias("probability"),
        col("probability").alias("probability_without"),
        (col("with_all") - col("probability")).alias("effect"),
    )


def _token_counts(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct ``token`` in ``message_norm`` with its ``occurrences``.

    Run-length encodes the sorted tokens to avoid a shuffle.
    """
    sorted_tokens = col("_ordered")
    run_starts = col("_starts")

    def encode_run(start: Column, run_idx: Column) -> Column:
        end = coalesce(get(run_starts, run_idx + 1), array_size(sorted_tokens))
        return struct(
            sorted_tokens[start].alias("token"), (end - start).alias("occurrences")
        )

    boundaries = transform(
        sorted_tokens,
        lambda token, i: when(~token.eqNullSafe(get(sorted_tokens, i - 1)), i),
    )
    return (
        posts.withColumn("_ordered", sort_array(tokens(col("message_norm"))))
        .withColumn("_starts", array_compact(boundaries))
        .select(
            *posts.drop("message_norm").columns,
            inline(transform(run_starts, encode_run)),
        )
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the random forest's calibration curve on the labelled test posts, using ten equal-width bins.

    If the predicted probabilities match the observed share of relevant posts, summing them estimates
    a topic's true volume without a decision threshold.
    """
    inputs = Inputs(spark, data_dir)
    scored = saved_model(inputs, fit_forest, model_path).transform(
        inputs.labelled_posts("test")
    )
    binned = scored.select(
        "probability",
        LABEL,
        score_bin(col("probability"), CALIBRATION_BINS).alias("score_bin"),
    )
    return (
        with_empty_groups(binned, score_bin=range(CALIBRATION_BINS))
        .groupBy("score_bin")
        .agg(
            F.count(LABEL).alias("posts"),
            avg("probability").alias("mean_probability"),
            avg(LABEL).alias("relevant_share"),
        )
    )
