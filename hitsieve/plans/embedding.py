"""Message embeddings from an external encoder, word vectors or the corpus itself, and dimensionality reduction."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, posexplode, when

from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import SENTENCE_VECTOR_SIZE
from hitsieve.models import FOREST_FEATURES, fit_svd_features
from hitsieve.operators.cooccurrence import learn_embeddings
from hitsieve.operators.joins import lookup_join, filter_valid_vectors
from hitsieve.operators.linalg import second_moments
from hitsieve.plans.inputs import Inputs
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import write_table
from hitsieve.stages import (
    TokenHasher,
    TruncatedSvd,
    VectorColumns,
    WordMeanEmbedder,
    save_model,
)

LEARNED_VECTOR_SIZE = 32
MIN_OCCURRENCES = 5


def attach_sentence_vectors(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "vec",
    count: int = 5,
    vector_size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Return untagged posts that have a valid sentence vector, with its first ``count`` elements as feature columns."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.table("live_posts").select("source_id", "topic", "message")
    vectors = filter_valid_vectors(
        inputs.table("live_vectors"), "source_id", vector_size
    )
    features = (
        VectorColumns(prefix=prefix, count=count).transform(vectors).drop("embedding")
    )
    return lookup_join(posts, features, "source_id", drop_repeats=True)


def encode_live_posts(
    spark: SparkSession,
    data_dir: str,
    model: Transformer,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a :mod:`hitsieve.stages.pretrained` stage to every untagged row and write the cleaned text and output."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.cleaned(inputs.posts("live")).select(
        "source_id", "topic", "fetched_at", "message_norm"
    )
    return write_table(
        model.transform(posts), output_dir or new_scratch_path(spark, "encoded-posts")
    )


def token_statistics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the training vocabulary, and return each token's counts and inverse document frequency."""
    inputs = Inputs(spark, data_dir)
    model = TokenHasher().fit(inputs.cleaned(inputs.posts("train")))
    save_model(spark, model, model_path or new_scratch_path(spark, "token-model"))
    return model.vocabulary


def hashed_message_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 64-dimensional feature-hashed vector per untagged post and return one row per populated bucket."""
    inputs = Inputs(spark, data_dir)
    model = TokenHasher().fit(inputs.cleaned(inputs.posts("train")))
    vectors = model.embed(inputs.cleaned(inputs.latest_live_posts()), "source_id")
    return (
        write_table(vectors, output_dir or new_scratch_path(spark, "hashed-vectors"))
        .withColumn("bucket", explode("buckets"))
        .select("source_id", "bucket", get("hashed_vector", "bucket").alias("weight"))
    )


def word_mean_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean word vector of each training post and return one row per post and dimension."""
    inputs = Inputs(spark, data_dir)
    mean_vectors = _word_means(inputs, inputs.posts("train")).select(
        "_unit_id", "word_mean", "known_tokens"
    )
    written_df = write_table(
        mean_vectors, output_dir or new_scratch_path(spark, "word-means")
    )
    exploded_df = _explode_dimensions(written_df, "word_mean", "mean_value")
    return exploded_df.select("_unit_id", "dimension", "mean_value", "known_tokens")


def learn_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train word vectors on the untagged posts and write them as a replacement for pretrained vectors."""
    inputs = Inputs(spark, data_dir)
    tokenized_posts = inputs.cleaned(inputs.posts("live")).select(
        tokens(col("message_norm")).alias("tokens")
    )
    embeddings = materialize(
        learn_embeddings(tokenized_posts, LEARNED_VECTOR_SIZE, MIN_OCCURRENCES),
        "learned-words",
    )
    write_table(
        embeddings.select("word", "embedding"),
        output_dir or new_scratch_path(spark, "word-vectors"),
    )
    return _explode_dimensions(embeddings, "embedding", "weight").select(
        "word", "dimension", "occurrences", "weight"
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary tokens in the untagged posts, with their share of all token occurrences."""
    inputs = Inputs(spark, data_dir)
    word_col = explode(tokens(col("message_norm"))).alias("word")
    occurrences = inputs.cleaned(inputs.posts("live")).select("source_id", word_col)
    vocabulary = inputs.table("word_vectors").select(
        "word", lit(True).alias("is_known")
    )
    # In-vocabulary tokens share one null grouping key, which is aggregated map-side and only used for the total.
    group_cols = [
        when(col("is_known").isNull(), col(name)).alias(name)
        for name in ("word", "source_id")
    ]
    counts = materialize(
        lookup_join(occurrences, vocabulary, "word", "left")
        .groupBy(*group_cols)
        .count()
        .groupBy(col("word").alias("token"))
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("posts")),
        "unknown-words",
    )
    total_tokens = counts.agg(F.sum("occurrences")).first()[0] or 1
    return counts.filter(col("token").isNotNull()).withColumn(
        "token_share", col("occurrences") / total_tokens
    )


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the untagged posts' mean word vectors, which is sufficient to fit an SVD basis."""
    inputs = Inputs(spark, data_dir)
    return second_moments(
        _word_means(inputs, inputs.posts("live")), col("word_mean"), inputs.words.size
    )


def svd_basis(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a five-component truncated SVD of the training posts' mean word vectors, and return its basis."""
    inputs = Inputs(spark, data_dir)
    model = fit_svd_features(
        inputs.posts("train"), inputs.cleaner(), inputs.words
    ).stages[-1]
    save_model(spark, model, model_path or new_scratch_path(spark, "svd-model"))
    return model.basis_table(spark)


def svd_refit_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-component SVD on the untagged posts and project them onto it, for exploratory analysis."""
    inputs = Inputs(spark, data_dir)
    mean_vectors = _word_means(inputs, inputs.latest_live_posts()).select(
        "source_id", "known_tokens", "word_mean"
    )
    mean_vectors = materialize(mean_vectors, "word-means")
    reduced_df = (
        TruncatedSvd(inputSize=inputs.words.size)
        .fit(mean_vectors)
        .transform(mean_vectors)
    )
    return reduced_df.select("source_id", "known_tokens", *FOREST_FEATURES)


def _word_means(inputs: Inputs, posts: DataFrame) -> DataFrame:
    return WordMeanEmbedder(inputs.words, countCol="known_tokens").transform(
        inputs.cleaned(posts)
    )


def _explode_dimensions(df: DataFrame, vector_col: str, value_col: str) -> DataFrame:
    exploded_df = df.select("*", posexplode(vector_col).alias("dimension", value_col))
    return exploded_df.withColumns(
        {"dimension": col("dimension") + 1, value_col: col(value_col).cast("double")}
    )
