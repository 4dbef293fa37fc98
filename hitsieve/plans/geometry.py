"""Nearest-neighbor search, neighbor graphs and low-dimensional layouts of the posts' sentence vectors.

Only valid vectors are used: those with ``vector_size`` finite elements that are not all zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hitsieve.functions.membership import weighted_position
from hitsieve.functions.vectors import (
    SENTENCE_VECTOR_SIZE,
    element_columns,
    is_usable,
    unit_vector,
    elementwise_mean,
)
from hitsieve.operators.approximate import find_approximate_neighbors
from hitsieve.operators.cells import COSINE
from hitsieve.operators.fitted_points import FittedPoints
from hitsieve.operators.fuzzy import directed_weights, fuzzy_union
from hitsieve.operators.joins import attach_vectors
from hitsieve.operators.neighbors import neighbor_lists, explode_neighbors
from hitsieve.operators.spectral import spectral_embedding
from hitsieve.plans.inputs import Inputs
from hitsieve.sources.scratch import materialize

NUM_NEIGHBORS = 10
NUM_DIMENSIONS = 5
SIMILAR_TOPICS = 5


def nearest_neighbors_exact(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Find each training post's ten exact nearest neighbors by cosine distance, as a baseline for faster searches."""
    knn_df = neighbor_lists(
        Inputs(spark, data_dir, vector_size).train_points(), NUM_NEIGHBORS, COSINE
    )
    return explode_neighbors(knn_df).withColumnRenamed("id", "_unit_id")


def nearest_neighbors_approx(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Search a few tree leaves for each untagged post's ten approximate nearest neighbors. Distances are exact."""
    knn_df, _ = find_approximate_neighbors(
        Inputs(spark, data_dir, vector_size).live_points(), NUM_NEIGHBORS
    )
    return explode_neighbors(knn_df).withColumnRenamed("id", "source_id")


def neighbor_weights(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Compute neighbor weights per training post, scaled locally so dense and sparse regions are comparable."""
    knn_df, _ = find_approximate_neighbors(
        Inputs(spark, data_dir, vector_size).train_points(), NUM_NEIGHBORS
    )
    return directed_weights(knn_df).withColumnRenamed("id", "_unit_id")


def fuzzy_graph(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Build the symmetric weighted neighbor graph of the training posts, which a layout aims to preserve."""
    return fuzzy_union(
        neighbor_weights(spark, data_dir, vector_size).withColumnRenamed(
            "_unit_id", "id"
        )
    )


def spectral_layout(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Embed training posts using their graph's five leading eigenvectors. Return no rows if the graph is complete."""
    points = Inputs(spark, data_dir, vector_size).train_points()
    if points.limit(NUM_NEIGHBORS + 2).count() <= NUM_NEIGHBORS + 1:
        return _select_axis_columns(points.filter(lit(False)), "_unit_id", "vector")
    graph = materialize(
        fuzzy_union(directed_weights(neighbor_lists(points, NUM_NEIGHBORS, COSINE))),
        "graph",
    )
    unit_vectors = points.select("id", unit_vector(col("vector")).alias("vector"))
    return _select_axis_columns(
        spectral_embedding(graph, NUM_DIMENSIONS, guess=unit_vectors),
        "_unit_id",
        "vector",
    )


def project_live_posts(
    spark: SparkSession,
    data_dir: str,
    layout: DataFrame | None = None,
    vector_size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Project untagged posts to the weighted mean position of their ten nearest training posts, without refitting.

    ``layout`` contains the ``_unit_id`` and five-element ``position`` of training posts. Positions default to
    the first five elements of each post's vector. The result is empty if no training post has a position.
    """
    inputs = Inputs(spark, data_dir, vector_size)
    if layout is None:
        train_points = inputs.train_points().withColumn(
            "position", F.slice("vector", 1, NUM_DIMENSIONS)
        )
    else:
        train_points = inputs.train_points().join(
            layout.select(col("_unit_id").alias("id"), "position"), "id"
        )
    if train_points.isEmpty():
        return _select_axis_columns(train_points, "source_id", "position")
    knn_df = FittedPoints.approximate(train_points, NUM_NEIGHBORS).search(
        inputs.live_points()
    )
    return _select_axis_columns(
        knn_df.withColumn("position", weighted_position(col("neighbors"))),
        "source_id",
        "position",
    )


def topic_similarity(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Find the five most similar topics for each topic, by cosine distance between their centroids."""
    inputs = Inputs(spark, data_dir, vector_size)
    hits = inputs.table("live_posts").select("source_id", "topic").dropna().distinct()
    centroids = (
        attach_vectors(
            hits, inputs.table("live_vectors"), "source_id", "inner", vector_size
        )
        .groupBy(col("topic").alias("id"))
        .agg(
            elementwise_mean("embedding", vector_size).alias("vector"),
            count("*").alias("posts"),
        )
    )
    centroids = materialize(centroids, "topic-centres").filter(
        is_usable(col("vector"), vector_size)
    )
    return (
        explode_neighbors(
            neighbor_lists(centroids, SIMILAR_TOPICS, COSINE).join(
                centroids.select("id", "posts"), "id"
            )
        )
        .withColumnsRenamed({"id": "topic", "neighbor_id": "other_topic"})
        .select("topic", "neighbor_rank", "other_topic", "distance", "posts")
    )


def _select_axis_columns(df: DataFrame, key_col: str, position_col: str) -> DataFrame:
    axis_cols = element_columns(col(position_col), "axis", NUM_DIMENSIONS)
    return df.withColumns(axis_cols).select(col("id").alias(key_col), *axis_cols)
