"""Text vectorization without pretrained weights: signed feature hashing of IDF-weighted tokens."""

from __future__ import annotations

import math
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    log,
    md5,
    posexplode_outer,
    sha2,
    sort_array,
    transform,
    when,
)

from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import euclidean_length
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize
from hitsieve.stages.base import Setting, Stage

NORM_TOLERANCE = 1e-9
WEIGHT_DECIMALS = 9


class _HashingStage(Stage):
    inputCol = Setting("cleaned text", "message_norm")
    outputCol = Setting("vector of length one, or zeros", "hashed_vector")
    size = Setting("number of buckets", 64)


class TokenHashingModel(_HashingStage, Model):
    """Embeds unseen texts using the fitted ``vocabulary`` table (token, occurrences, posts, idf)."""

    postCount = Setting("number of posts that the vocabulary was fitted on")

    def __init__(self, vocabulary: DataFrame, **settings: Any):
        super().__init__(**settings)
        self.vocabulary = vocabulary

    def parts(self) -> dict:
        return {"vocabulary": self.vocabulary}

    def embed(self, texts_df: DataFrame, key: str) -> DataFrame:
        """Return the vector for each unique ``key``, along with the ``buckets`` its tokens hash to."""
        tokens_df = texts_df.select(
            key, explode_outer(tokens(col(self["inputCol"]))).alias("token")
        )
        bucket = (
            conv(md5("token").substr(1, 8), 16, 10).cast("long") % self["size"]
        ).cast("int")
        sign = when(md5("token").substr(9, 1) < "8", 1.0).otherwise(-1.0)
        # Hash vocabulary tokens once; only out-of-vocabulary tokens are hashed per occurrence.
        vocab_df = self.vocabulary.select(
            "token",
            bucket.alias("known_bucket"),
            (sign * col("idf")).alias("signed_idf"),
        )
        # Empty buckets have a null total.
        totals = array(
            *[
                expr(f"sum(term) FILTER (WHERE bucket = {index})")
                for index in range(self["size"])
            ]
        )
        totals_df = (
            lookup_join(tokens_df, vocab_df, "token", "left")
            .withColumn("bucket", coalesce("known_bucket", bucket))
            .withColumn(
                "term", coalesce("signed_idf", sign * math.log(self["postCount"] + 1))
            )
            .groupBy(key)
            .agg(totals.alias("totals"))
            .withColumn("length", euclidean_length(array_compact("totals")))
        )

        def normalize(total: Column) -> Column:
            scaled = when(col("length") >= NORM_TOLERANCE, total / col("length"))
            return coalesce(F.round(scaled, WEIGHT_DECIMALS), lit(0.0))

        active_buckets = array_compact(
            transform("totals", lambda total, index: when(total.isNotNull(), index))
        )
        return totals_df.select(
            key,
            transform("totals", normalize).alias(self["outputCol"]),
            active_buckets.alias("buckets"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = coalesce(self["inputCol"], lit(""))
        keyed_df = dataset.withColumn("_text", sha2(text, 256))
        vectors_df = self.embed(
            keyed_df.select("_text", text.alias(self["inputCol"])).distinct(), "_text"
        )
        return lookup_join(
            keyed_df.drop(self["outputCol"]), vectors_df.drop("buckets"), "_text"
        ).drop("_text")


class TokenHasher(_HashingStage, Estimator):
    """Computes counts and IDF for every training token. The vocabulary remains a DataFrame regardless of size."""

    def _fit(self, dataset: DataFrame) -> TokenHashingModel:
        post_count = dataset.count()
        # Find each token's first occurrence in a post by comparing adjacent sorted tokens, avoiding a shuffle by post.
        is_first_occurrence = ~get("sorted", col("position") - 1).eqNullSafe(
            col("token")
        )
        vocab_df = (
            dataset.select(sort_array(tokens(col(self["inputCol"]))).alias("sorted"))
            .select("sorted", posexplode_outer("sorted").alias("position", "token"))
            .filter(col("token").isNotNull())
            .groupBy("token")
            .agg(
                count("*").alias("occurrences"),
                count_if(is_first_occurrence).alias("posts"),
            )
            .withColumn("idf", log((post_count + 1) / (col("posts") + 1)))
        )
        return self._copyValues(
            TokenHashingModel(materialize(vocab_df, "vocabulary"), postCount=post_count)
        )
