"""Convert neighbor lists to the symmetric weighted graph used to fit layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    when,
)

from hitsieve.functions.membership import membership
from hitsieve.operators.neighbors import explode_neighbors


def directed_weights(neighbors_df: DataFrame) -> DataFrame:
    """Return one edge per neighbor with its ``weight`` and the point's ``rho`` (nearest distance) and ``sigma``."""
    distances = col("neighbors.distance")
    membership_df = neighbors_df.withColumns(
        {"rho": get(distances, 0), "local": membership(distances)}
    )
    weight = element_at("local.weights", col("neighbor_rank"))
    return explode_neighbors(membership_df).select(
        "id",
        "neighbor_rank",
        "neighbor_id",
        "distance",
        "rho",
        "local.sigma",
        weight.alias("weight"),
    )


def fuzzy_union(directed_edges: DataFrame) -> DataFrame:
    """Return one undirected edge per pair, whose ``weight`` is the probability that either directed edge exists."""
    is_forward = col("id") < col("neighbor_id")
    pairs = directed_edges.groupBy(
        least("id", "neighbor_id").alias("low_id"),
        greatest("id", "neighbor_id").alias("high_id"),
    ).agg(
        F.max(when(is_forward, col("weight"))).alias("weight_up"),
        F.max(when(~is_forward, col("weight"))).alias("weight_down"),
    )
    forward = coalesce("weight_up", lit(0.0))
    reverse = coalesce("weight_down", lit(0.0))
    return pairs.withColumn(
        "weight", least(forward + reverse - forward * reverse, lit(1.0))
    )
