"""Dimensionality reduction and density-based clustering of sentence embeddings."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, when

from hitsieve.functions.keys import compute_digest
from hitsieve.functions.membership import weighted_position
from hitsieve.functions.vectors import (
    SENTENCE_VECTOR_SIZE,
    element_columns,
    element_names,
    is_usable,
)
from hitsieve.operators.approximate import PLACING_RECALL, find_approximate_neighbors
from hitsieve.operators.cell_trees import CellTrees, TreeLevel
from hitsieve.operators.cells import COSINE, EUCLIDEAN
from hitsieve.operators.density import NOISE, best_anchor, find_stable_clusters
from hitsieve.operators.fitted_points import FittedPoints, apply_per_distinct_vector
from hitsieve.operators.fuzzy import directed_weights, fuzzy_union
from hitsieve.operators.layout import optimize_layout, pca_layout, spectral_layout
from hitsieve.sources.scratch import materialize
from hitsieve.stages.base import Setting, Stage

# Flags a fitted point that has a neighbor at distance 0. All points in such a group map to the first one's position.
_HAS_EXACT_MATCH = "has_twin"


class _ManifoldStage(Stage):
    inputCol = Setting("sentence vector", "embedding")
    inputSize = Setting("elements of a usable vector", SENTENCE_VECTOR_SIZE)
    prefix = Setting("start of the coordinate columns' names", "umap")
    clusterCol = Setting("cluster number, or -1 for noise", "cluster_label")
    count = Setting("number of coordinates", 5)
    neighbors = Setting("nearest neighbours that the layout keeps close", 10)
    minDist = Setting("spacing below which neighbours are not pulled together", 0.1)
    minSamples = Setting("rank of the neighbour that gives the core distance", 5)
    minClusterSize = Setting("fewest distinct vectors in a cluster", 5)
    blockSize = Setting(
        "most points that are moved together while the others stand still", 4096
    )
    seed = Setting("seed of the layout's sampling", 0)


class ManifoldModel(_ManifoldStage, Model):
    """Projects vectors into the layout of the fitted ``points``. All output columns are null for invalid vectors.

    Each result depends only on the row's vector, and training vectors get their fitted position and cluster.
    The neighbor search trees built during fitting are stored as the tables ``level0``, ``level1`` and so on.
    """

    treeCount = Setting(
        "trees in which a vector's neighbours are looked up; 0 for an exact search", 0
    )
    treeReach = Setting(
        "share of a vector's search radius within which other leaves than its own are looked into",
        0.0,
    )

    def __init__(self, points: DataFrame, **settings: Any):
        self.levels = {
            name: settings.pop(name)
            for name in list(settings)
            if name.startswith("level")
        }
        super().__init__(**settings)
        self.points = points
        self._kept_searches: dict[
            tuple[int, int], tuple[FittedPoints, FittedPoints]
        ] = {}

    def parts(self) -> dict:
        return {"points": self.points, **self.levels}

    def output_columns(self) -> list[str]:
        """Return the coordinate and cluster column names."""
        return [*element_names(self["prefix"], self["count"]), self["clusterCol"]]

    def fitted_places(self) -> DataFrame:
        """Return each distinct training vector with its coordinates and cluster."""
        coordinates = element_columns(col("position"), self["prefix"], self["count"])
        positions_df = self.points.withColumns(coordinates).select(
            "vector", *coordinates, "cluster_id"
        )
        return positions_df.withColumnsRenamed(
            {"vector": self["inputCol"], "cluster_id": self["clusterCol"]}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector_index, position_index = self._searches()
        vector = when(
            is_usable(col(self["inputCol"]), self["inputSize"]), col(self["inputCol"])
        )
        if not (vector_index.is_shipped and position_index.is_shipped):
            return apply_per_distinct_vector(
                dataset.drop(*self.output_columns()), vector, self._place_distinct
            )
        df = vector_index.with_neighbors(
            dataset.withColumn("_vector", vector), "_vector", "_similar"
        )
        df = df.withColumn(
            "_position", weighted_position(col("_similar"), snap=True)
        ).drop("_vector", "_similar")
        df = position_index.with_neighbors(df, "_position", "_near")
        return df.withColumns(self._outputs(col("_position"), col("_near"))).drop(
            "_position", "_near"
        )

    def _place_distinct(self, vectors_df: DataFrame) -> DataFrame:
        """Look up training vectors by digest (the ``id`` column) and run a neighbor search only for the rest."""
        if _HAS_EXACT_MATCH not in self.points.columns:
            return self._place_by_joins(vectors_df)
        coordinates = element_columns(
            col("position"), self["prefix"], self["count"]
        ).values()
        known_df = self.points.filter(~col(_HAS_EXACT_MATCH)).select(
            compute_digest(col("vector")), *coordinates, "cluster_id"
        )
        known_df = materialize(
            known_df.toDF("id", *self.output_columns()), "known-places"
        )
        unseen_df = materialize(
            vectors_df.join(known_df, "id", "left_anti"), "unseen-vectors"
        )
        return (
            known_df
            if unseen_df.isEmpty()
            else known_df.unionByName(self._place_by_joins(unseen_df))
        )

    def _place_by_joins(self, vectors_df: DataFrame) -> DataFrame:
        vector_index, position_index = self._searches()
        position = weighted_position(col("neighbors"), snap=True).alias("vector")
        positions_df = materialize(
            vector_index.search(vectors_df).select("id", position), "positions"
        )
        if position_index.is_shipped:
            neighbors_df = position_index.with_neighbors(
                positions_df, "vector", "neighbors"
            )
        else:
            neighbors_df = positions_df.join(position_index.search(positions_df), "id")
        return neighbors_df.withColumns(
            self._outputs(col("vector"), col("neighbors"))
        ).drop("vector", "neighbors")

    def _outputs(self, position: Column, neighbors: Column) -> dict[str, Column]:
        nearest = get(neighbors, 0)
        cluster = coalesce(
            when(nearest["distance"] == 0, nearest["cluster_id"]),
            best_anchor(neighbors, self["minSamples"])["cluster_id"],
            when(position.isNotNull(), NOISE),
        )
        return {
            **element_columns(position, self["prefix"], self["count"]),
            self["clusterCol"]: cluster,
        }

    def _searches(self) -> tuple[FittedPoints, FittedPoints]:
        """Return the vector and position search indexes, cached so the points are sized and broadcast only once."""
        neighbor_counts = self["neighbors"], 2 * self["minSamples"]
        if neighbor_counts not in self._kept_searches:
            levels = [
                TreeLevel(self.levels[f"level{depth}"], COSINE)
                for depth in range(len(self.levels))
            ]
            trees = (
                CellTrees(range(self["treeCount"]), levels, self["treeReach"])
                if self["treeCount"]
                else None
            )
            anchors_df = self.points.drop("vector", _HAS_EXACT_MATCH).withColumnRenamed(
                "position", "vector"
            )
            self._kept_searches[neighbor_counts] = (
                FittedPoints(
                    self.points.select("id", "vector", "position"),
                    neighbor_counts[0],
                    COSINE,
                    trees,
                ),
                FittedPoints(
                    anchors_df.select("id", *anchors_df.drop("id").columns),
                    neighbor_counts[1],
                    EUCLIDEAN,
                ),
            )
        return self._kept_searches[neighbor_counts]


class ManifoldClusterer(_ManifoldStage, Estimator):
    """Computes a layout from the cosine neighbor graph of the distinct valid vectors and clusters it by density."""

    keyCol = Setting("unique integer id, which breaks ties", "_unit_id")
    spectralStart = Setting(
        "start from the graph's eigenvectors, not principal components; slower", False
    )

    def _fit(self, dataset: DataFrame) -> ManifoldModel:
        vector = col(self["inputCol"])
        vector_groups = dataset.filter(is_usable(vector, self["inputSize"])).groupBy(
            vector.alias("vector")
        )
        points_df = materialize(
            vector_groups.agg(F.min(self["keyCol"]).cast("long").alias("id")), "points"
        )

        neighbors_df, trees = find_approximate_neighbors(
            points_df, self["neighbors"], PLACING_RECALL
        )
        neighbors_df = materialize(neighbors_df, "neighbor-lists")
        graph_df = fuzzy_union(directed_weights(neighbors_df))
        initial_layout_df = pca_layout(points_df, self["inputSize"], self["count"])
        if self["spectralStart"]:
            graph_df = materialize(graph_df, "graph")
            initial_layout_df = spectral_layout(
                graph_df, self["count"], guess=initial_layout_df
            )
        layout_df = optimize_layout(
            graph_df,
            initial_layout_df,
            self["minDist"],
            self["blockSize"],
            self["seed"],
        )
        clusters_df = find_stable_clusters(
            layout_df, self["minSamples"], self["minClusterSize"]
        )
        positions_df = layout_df.join(
            clusters_df.drop("id"), "vector"
        ).withColumnRenamed("vector", "position")
        has_exact_match = (
            get("neighbors.distance", 0).eqNullSafe(0.0).alias(_HAS_EXACT_MATCH)
        )
        positions_df = positions_df.join(
            neighbors_df.select("id", has_exact_match), "id"
        )
        fitted_df, trees = materialize(
            points_df.join(positions_df, "id"), "fitted-points"
        ), trees or CellTrees(range(0), [])
        levels = {
            f"level{depth}": level.table for depth, level in enumerate(trees.levels)
        }
        return self._copyValues(
            ManifoldModel(
                fitted_df, treeCount=len(trees.roots), treeReach=trees.reach, **levels
            )
        )
