"""Item co-occurrence counts and count-based word embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    when,
)

from hitsieve.functions.keys import random_vector
from hitsieve.functions.vectors import dot_products
from hitsieve.operators.joins import find_hot_keys, lookup_join
from hitsieve.operators.linalg import (
    compute_gram_matrix,
    compute_truncated_svd,
    orthonormalizer,
    sparse_product,
)
from hitsieve.sources.scratch import materialize

ITEMS_PER_CHUNK = 64
OVERSAMPLING_DIMENSIONS = 8
POWER_ITERATIONS = 2


def pair_counts(
    members: DataFrame, items_per_chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Count the ``groups`` containing each item pair, where ``item_a`` is less than ``item_b``.

    ``members`` must be materialized and contain distinct ``(group, item)`` rows.

    Large groups are split into chunks rather than collected in full, and each pair of chunks can be
    counted by any task. Counts are aggregated map-side, so only partial totals are shuffled.
    """
    chunk_counts = members.groupBy("group").agg(
        ceil(F.count("*") / items_per_chunk).cast("int").alias("chunks")
    )
    chunks = (
        lookup_join(
            members,
            materialize(chunk_counts.filter("chunks > 1"), "large-groups"),
            "group",
            "left",
        )
        .fillna({"chunks": 1})
        .groupBy("group", "chunks", pmod(F.hash("item"), col("chunks")).alias("chunk"))
        .agg(collect_list("item").alias("items"))
    )
    within_chunk_pairs = chunks.select(
        "items", posexplode("items").alias("index", "a")
    ).select(
        "a", explode(F.slice("items", col("index") + 2, array_size("items"))).alias("b")
    )
    cross_chunk_pairs = (
        chunks.filter("chunks > 1")
        .withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
        .filter("partner != chunk")
        .groupBy("group", least("chunk", "partner"), greatest("chunk", "partner"))
        .agg(collect_list("items").alias("sides"))
        .select(explode(get("sides", 0)).alias("a"), get("sides", 1).alias("others"))
        .select("a", explode("others").alias("b"))
    )
    pairs = within_chunk_pairs.union(cross_chunk_pairs).groupBy(
        least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b")
    )
    return pairs.agg(F.count("*").alias("groups"))


def learn_embeddings(
    texts: DataFrame, size: int, min_count: int, window: int = 5
) -> DataFrame:
    """Return ``word``, ``embedding`` and ``occurrences`` for words seen at least ``min_count`` times in ``tokens``.

    Factorises the positive pointwise mutual information (PPMI) matrix of words within ``window``
    tokens of each other (Levy and Goldberg, 2014) using randomised subspace iteration (Halko,
    Martinsson and Tropp, 2011). The texts are scanned once; later steps scale with vocabulary size.
    """
    context_tokens = F.slice("tokens", col("index") + 2, window)
    # Append a null context token to get unigram counts from the same aggregation.
    counts = materialize(
        texts.select("tokens", posexplode_outer("tokens").alias("index", "id"))
        .filter(col("id").isNotNull())
        .select("id", explode(array_append(context_tokens, None)).alias("other"))
        .groupBy("id", "other")
        .count(),
        "word-pairs",
    )
    vocabulary = counts.filter(col("other").isNull() & (col("count") >= min_count))
    vocabulary = materialize(
        vocabulary.select("id", col("count").alias("occurrences")), "vocabulary"
    )
    ppmi = materialize(_compute_ppmi(counts, vocabulary), "association")
    hot_keys = find_hot_keys(ppmi, "other")

    subspace_dim = size + OVERSAMPLING_DIMENSIONS
    block = vocabulary.select(
        "id", random_vector(col("id"), subspace_dim).alias("vector")
    )
    for _ in range(POWER_ITERATIONS + 1):
        product = materialize(
            sparse_product(ppmi, block, subspace_dim, hot_keys), "word-block"
        )
        gram_matrix = compute_gram_matrix(product, col("vector"), subspace_dim)
        basis = orthonormalizer(gram_matrix)
        basis = np.pad(basis, [(0, subspace_dim - len(basis)), (0, 0)])
        block = product.select("id", dot_products(col("vector"), basis).alias("vector"))

    singular_values, components = compute_truncated_svd(gram_matrix, size)
    scaled_components = (
        components
        / np.sqrt(np.where(singular_values > 0, singular_values, 1.0))[:, None]
    )
    vectors = product.select(
        "id", dot_products(col("vector"), scaled_components).alias("vector")
    )
    embedding = (
        coalesce("vector", array_repeat(lit(0.0), size))
        .cast("array<float>")
        .alias("embedding")
    )
    return vocabulary.join(vectors, "id", "left").select(
        col("id").alias("word"), embedding, "occurrences"
    )


def _compute_ppmi(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the symmetric sparse PPMI matrix: positive log ratios of observed to expected co-occurrences."""
    is_unigram = col("other").isNull()
    count = col("count")
    total_words, total_pairs = counts.agg(
        F.sum(when(is_unigram, count)), F.sum(when(~is_unigram, count))
    ).first()
    word_pairs = lookup_join(counts.filter(~is_unigram), vocabulary, "id")
    word_pairs = lookup_join(
        word_pairs, vocabulary.toDF("other", "other_occurrences"), "other"
    )
    expected = (
        col("occurrences").cast("double")
        * col("other_occurrences")
        * (2 * (total_pairs or 0) / (total_words or 1) ** 2)
    )
    return (
        word_pairs.select(
            expr("stack(2, id, other, other, id)").alias("id", "other"),
            (count / expected).alias("ratio"),
        )
        .groupBy("id", "other")
        .agg(log(F.sum("ratio")).alias("weight"))
        .filter(col("weight") > 0)
    )
