"""Density-based clustering of the training posts, with one job per step.

Each post is represented by the first ``NUM_DIMENSIONS`` elements of its sentence vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from hitsieve.functions.text import tokens
from hitsieve.functions.vectors import SENTENCE_VECTOR_SIZE
from hitsieve.operators import density
from hitsieve.operators.cells import EUCLIDEAN
from hitsieve.operators.components import minimum_spanning_forest
from hitsieve.operators.fitted_points import FittedPoints
from hitsieve.operators.hierarchy import build_condensed_tree, with_depths
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.ranking import top_per_group
from hitsieve.plans.inputs import Inputs
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import write_table

NUM_DIMENSIONS = 5
NUM_NEIGHBORS = 10
MIN_SAMPLES = 5
MIN_CLUSTER_SIZE = 5
CUT_LEVEL = 0.3
NUM_KEYWORDS = 10
WEIGHT_DECIMALS = 9


def core_distances(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Compute each training post's core distance (to its fifth nearest neighbor), a measure of local sparsity."""
    densities = density.local_density(
        _train_points(spark, data_dir, vector_size), MIN_SAMPLES, MIN_SAMPLES
    )
    return densities.select(
        col("id").alias("_unit_id"), col("core_id").alias("fifth_id"), "core_distance"
    )


def mutual_reachability(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Build the 10-nearest-neighbor graph weighted by mutual reachability distance.

    Each weight is at least the core distance of both endpoints, which separates points in sparse regions.
    """
    return density.reachability_graph(_train_density(spark, data_dir, vector_size))


def spanning_forest(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Compute the reachability graph's minimum spanning forest, which preserves connectivity at every threshold."""
    return minimum_spanning_forest(
        mutual_reachability(spark, data_dir, vector_size), "reach"
    )


def density_components(
    spark: SparkSession,
    data_dir: str,
    level: float = CUT_LEVEL,
    min_size: int = MIN_CLUSTER_SIZE,
    vector_size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Cluster posts at a single density level. Components smaller than ``min_size`` are labelled as noise (-1)."""
    clusters = density.clusters_at_level(
        _train_density(spark, data_dir, vector_size), level, min_size
    )
    return clusters.select(col("id").alias("_unit_id"), "cluster_id", "cluster_size")


def cluster_hierarchy(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Build the condensed cluster tree, with each cluster's birth level, end level and stability."""
    return with_depths(
        build_condensed_tree(
            spanning_forest(spark, data_dir, vector_size), MIN_CLUSTER_SIZE
        ).clusters
    ).select(
        col("cluster.id").alias("min_id"),
        "depth",
        col("parent.id").alias("parent_min_id"),
        col("cluster.size").alias("cluster_size"),
        "birth_reach",
        "end_reach",
        "stability",
    )


def density_clusters(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Assign posts to the most stable clusters across all density levels.

    Clusters are numbered from 0 and noise is -1. Duplicate vectors (reposts) count as a single point.
    """
    points = _train_points(spark, data_dir, vector_size)
    labels = density.find_stable_clusters(points, MIN_SAMPLES, MIN_CLUSTER_SIZE).select(
        "vector", "cluster_id"
    )
    labelled = lookup_join(points, labels, "vector")
    return labelled.select(
        col("id").alias("_unit_id"), col("cluster_id").alias("cluster_label")
    )


def assign_live_clusters(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    vector_size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Save the clustered training points and match each unlabelled post to the nearest by mutual reachability."""
    clusters = density.clusters_at_level(
        _train_density(spark, data_dir, vector_size), CUT_LEVEL, MIN_CLUSTER_SIZE
    )
    fitted = (
        _train_points(spark, data_dir, vector_size)
        .join(clusters, "id")
        .withColumn("max_reach", lit(CUT_LEVEL))
    )
    saved_points = write_table(
        fitted.drop("cluster_size"),
        model_path or new_scratch_path(spark, "clustered-points"),
    )

    live_points = _truncate_vectors(Inputs(spark, data_dir, vector_size).live_points())
    return (
        FittedPoints(saved_points, NUM_NEIGHBORS, EUCLIDEAN)
        .with_neighbors(live_points, "vector", "neighbors")
        .withColumn("anchor", density.best_anchor(col("neighbors"), MIN_SAMPLES))
        .select(
            col("id").alias("source_id"),
            "anchor.anchor_id",
            "anchor.reach",
            "anchor.cluster_id",
        )
        .fillna({"cluster_id": density.NOISE})
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, vector_size: int = SENTENCE_VECTOR_SIZE
) -> DataFrame:
    """Summarize each cluster by size, share of relevant posts and most frequent topic."""
    posts = Inputs(spark, data_dir).table("train_posts")
    topic_counts = (
        density_components(spark, data_dir, vector_size=vector_size)
        .join(posts, "_unit_id", "left")
        .groupBy("cluster_id", "topic")
        .agg(
            F.count("*").alias("posts"),
            count_if(col("is_relevant") == "relevant").alias("relevant"),
            count_if(col("is_relevant") == "irrelevant").alias("irrelevant"),
        )
    )
    top_topic = F.min(
        when(col("topic").isNotNull(), struct(-col("posts"), "topic", "posts"))
    )
    totals = [F.sum(name).alias(name) for name in ("posts", "relevant", "irrelevant")]
    return (
        topic_counts.groupBy("cluster_id")
        .agg(*totals, top_topic.alias("top"))
        .withColumn(
            "relevant_share",
            try_divide("relevant", col("relevant") + col("irrelevant")),
        )
        .withColumns(
            {
                "top_topic": col("top.topic"),
                "top_topic_posts": coalesce("top.posts", lit(0)),
            }
        )
        .drop("top")
    )


def cluster_keywords(
    spark: SparkSession,
    data_dir: str,
    assignment: DataFrame | None = None,
    vector_size: int = SENTENCE_VECTOR_SIZE,
) -> DataFrame:
    """Return the ten most distinctive words for each cluster of unlabelled posts.

    A word's ``weight`` is its contribution to the Kullback-Leibler divergence between the cluster's word
    distribution and that of all clusters combined. ``assignment`` maps each ``source_id`` to one
    ``cluster_id`` and defaults to the output of :func:`assign_live_clusters`, including noise.
    """
    inputs = Inputs(spark, data_dir)
    assignment = (
        assign_live_clusters(spark, data_dir, vector_size=vector_size)
        if assignment is None
        else assignment
    )
    posts = inputs.cleaned(
        inputs.latest_live_posts().join(
            assignment.select("source_id", "cluster_id"), "source_id"
        )
    )
    # Append a null sentinel token to every post so the same aggregation also counts posts per cluster.
    token = explode(array_append(tokens(col("message_norm")), None)).alias("token")
    counts = materialize(
        posts.select("cluster_id", token).groupBy("cluster_id", "token").count(),
        "cluster-tokens",
    )

    is_word = col("token").isNotNull()
    count = col("count")
    cluster_totals = counts.groupBy("cluster_id").agg(
        F.sum(when(is_word, count)).alias("in_cluster"),
        F.sum(when(~is_word, count)).alias("cluster_posts"),
    )
    token_totals = counts.groupBy("token").agg(F.sum(count).alias("in_all_clusters"))
    total_words = counts.filter(is_word).agg(F.sum(count)).first()[0] or 1
    cluster_freq = count / col("in_cluster")
    global_freq = col("in_all_clusters") / total_words
    weight = F.round(cluster_freq * log(cluster_freq / global_freq), WEIGHT_DECIMALS)
    words = lookup_join(
        lookup_join(counts.filter(is_word), token_totals, "token"),
        cluster_totals,
        "cluster_id",
    )
    top_terms = top_per_group(
        words.withColumn("weight", weight),
        "cluster_id",
        [desc("weight"), asc("token")],
        NUM_KEYWORDS,
    )
    return top_terms.select(
        "cluster_id",
        "place",
        "token",
        count.alias("occurrences"),
        "weight",
        "cluster_posts",
    )


def _truncate_vectors(points: DataFrame) -> DataFrame:
    return points.select("id", F.slice("vector", 1, NUM_DIMENSIONS).alias("vector"))


def _train_points(spark: SparkSession, data_dir: str, vector_size: int) -> DataFrame:
    return _truncate_vectors(Inputs(spark, data_dir, vector_size).train_points())


def _train_density(spark: SparkSession, data_dir: str, vector_size: int) -> DataFrame:
    points = _train_points(spark, data_dir, vector_size)
    return materialize(
        density.local_density(points, MIN_SAMPLES, NUM_NEIGHBORS), "density"
    )
