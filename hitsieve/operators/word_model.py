"""Pretrained word vectors and mean-pooled message embeddings."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    unhex,
)

from hitsieve import limits
from hitsieve.functions.matrices import from_matrix, to_matrix
from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import elementwise_mean
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize


class WordModel:
    """Computes mean word vectors for texts from a ``(word, embedding)`` table with unique words.

    If the table's measured size is within the broadcast limit, it is broadcast and the means are computed
    without a shuffle. Larger tables are joined instead, so streams must be scored per micro-batch.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("word", "embedding")

    @cached_property
    def _measures(self) -> tuple[int, int]:
        size, total_bytes = self.table.agg(
            F.max(array_size("embedding")), limits.total_bytes(self.table)
        ).first()
        if not size:
            raise ValueError("The table of word vectors is empty.")
        return size, total_bytes

    @property
    def size(self) -> int:
        """The embedding dimension."""
        return self._measures[0]

    @cached_property
    def _shipped(self) -> Broadcast | None:
        """The broadcast vocabulary and embedding matrix (one row per dimension), or None if over the limit."""
        spark = self.table.sparkSession
        if self._measures[1] > limits.get_max_broadcast_bytes(spark):
            return None
        arrow_table = self.table.toArrow().sort_by("word")
        embedding_matrix = np.ascontiguousarray(
            to_matrix(arrow_table["embedding"]).T, dtype=np.float32
        )
        return spark.sparkContext.broadcast(
            (arrow_table["word"].combine_chunks(), embedding_matrix)
        )

    def vectors_of(self, words: list[str]) -> np.ndarray:
        """Collect the vectors for a short list of words, one row each, with zeros for out-of-vocabulary words."""
        vectors_by_word = dict(
            self.table.filter(col("word").isin(words)).take(len(words))
        )
        return np.array(
            [vectors_by_word.get(word, [0.0] * self.size) for word in words]
        )

    @cached_property
    def centre(self) -> np.ndarray:
        """The unweighted mean of all word vectors."""
        if self._shipped is not None:
            return self._shipped.value[1].mean(axis=1, dtype=np.float64)
        return np.array(
            self.table.agg(elementwise_mean("embedding", self.size)).first()[0]
        )

    def with_means(
        self,
        df: DataFrame,
        text_col: str,
        vector_col: str,
        count_col: str | None = None,
    ) -> DataFrame:
        """Add the mean vector of each cleaned text's in-vocabulary tokens and, optionally, their count.

        Texts with no in-vocabulary tokens get a zero vector.
        """
        add_means = self._join_means if self._shipped is None else self._map_means
        means = add_means(df, text_col).withColumn(vector_col, col("_mean"))
        return (
            means.withColumn(count_col, col("_known")) if count_col else means
        ).drop("_mean", "_known")

    def _map_means(self, df: DataFrame, text_col: str) -> DataFrame:
        broadcast_model = self._shipped

        @arrow_udf("array<double>")
        def mean_word_vector(token_lists: pa.Array) -> pa.Array:
            vocabulary, embedding_matrix = broadcast_model.value
            text_idx, word_idx = _known_tokens(token_lists, vocabulary)
            sums = [
                np.bincount(text_idx, values[word_idx], minlength=len(token_lists))
                for values in embedding_matrix
            ]
            counts = np.bincount(text_idx, minlength=len(token_lists))
            return from_matrix(np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None])

        @arrow_udf("int")
        def count_known(token_lists: pa.Array) -> pa.Array:
            text_idx, _ = _known_tokens(token_lists, broadcast_model.value[0])
            return pa.array(
                np.bincount(text_idx, minlength=len(token_lists)), pa.int32()
            )

        text_tokens = tokens(col(text_col))
        return df.withColumns(
            {"_mean": mean_word_vector(text_tokens), "_known": count_known(text_tokens)}
        )

    def _join_means(self, df: DataFrame, text_col: str) -> DataFrame:
        """Compute mean vectors with a join, deduplicating texts first so reposts are not recomputed.

        Only the distinct texts and their means are materialized.
        """
        hashed = df.withColumn(
            "_text", unhex(sha2(coalesce(col(text_col), lit("")), 256))
        )
        texts = materialize(hashed.select("_text", text_col).distinct(), "texts")
        means = (
            lookup_join(
                texts.select("_text", explode(tokens(col(text_col))).alias("word")),
                self.table,
                "word",
            )
            .groupBy("_text")
            .agg(
                elementwise_mean("embedding", self.size).alias("_mean"),
                count("*").cast("int").alias("_known"),
            )
        )
        return (
            lookup_join(hashed, materialize(means, "means"), "_text", "left")
            .withColumn("_mean", coalesce("_mean", array_repeat(lit(0.0), self.size)))
            .withColumn("_known", coalesce("_known", lit(0)))
            .drop("_text")
        )


def _known_tokens(
    token_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary index of each in-vocabulary token.

    The pairs are sorted so that floating-point sums do not depend on word order.
    """
    word_idx = (
        pc.index_in(pc.list_flatten(token_lists), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    text_idx = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    return np.divmod(
        np.sort((text_idx * len(vocabulary) + word_idx)[word_idx >= 0]), len(vocabulary)
    )
