"""Find near-duplicates with an exact Jaccard self-join on word shingles, using R-trees over count vectors.

Spark groups candidate texts into cells (:mod:`~hitsieve.llm.prefix_cells`) and splits large cells into tiles.
Each tile is indexed and self-joined with a :class:`~hitsieve.llm.count_tree.CountTree`. Cross-tile comparisons
then run only for outliers: texts outside their cell's largest connected component. A large cluster of
near-duplicates therefore takes linear work, plus one pass per outlier. Candidates are never capped. Shingles
are compared as 64-bit hashes.

A-Z is lowercased and words are split on ASCII whitespace. A text shorter than the shingle width yields a single
shingle of all its words. Null texts and texts without words match nothing, not even their exact duplicates. Rows
are matched on text alone, so ids may be duplicated or null. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from hitsieve.functions.keys import compute_digest
from hitsieve.llm.count_tree import CountTree
from hitsieve.llm.expressions import text_or_empty
from hitsieve.llm.prefix_cells import DIGEST_TYPE, build_cell_members, sketch
from hitsieve.llm.words import shingle_sets
from hitsieve.operators.components import connected_components
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize

# Per-text overhead added to the shingle count when sizing tiles, which bounds the number of short texts per tile.
TEXT_WEIGHT = 100


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Work is split into tiles of about ``tile_shingles`` shingles.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError("threshold must be in (0, 1] and width at least 1.")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id, if any)."""
        labeled = self._linked_rows(docs)
        min_ids = labeled.groupBy("component").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("rows")
        )
        joined = lookup_join(
            labeled,
            materialize(min_ids.filter("rows > 1"), "least-ids"),
            "component",
            "left",
        )
        component_id = coalesce(when(col("n_shingles") > 0, col("least_id")), "doc_id")
        return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row with the minimum id per component, even if that id is duplicated.

        All columns are preserved. Rows without words are singleton components, so they are always kept.
        """
        doc_id = col("doc_id").cast("long")
        row_key = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "digest")
        counts = (
            self._linked_rows(docs)
            .filter("n_shingles > 0")
            .groupBy("component", row_key.alias("identity"))
            .count()
        )
        canonical_keys = counts.groupBy("component").agg(
            F.min("identity").alias("keeper"), F.sum("count").alias("rows")
        )
        duplicates = lookup_join(
            counts,
            materialize(canonical_keys.filter("rows > 1"), "keepers"),
            "component",
        )
        # Most rows pass through unchanged, so exclude them to keep the lookup table small.
        unresolved = duplicates.filter("identity != keeper OR count > 1")
        keep_flags = materialize(
            unresolved.select("identity", expr("identity = keeper AS is_keeper")),
            "verdicts",
        )

        packed = docs.select(
            struct("*").alias("row"),
            "doc_id",
            compute_digest(text_or_empty()).alias("digest"),
        )
        flagged = lookup_join(
            packed.select("row", row_key.alias("identity")),
            keep_flags,
            "identity",
            "left",
        )
        deduped = (
            flagged.filter("is_keeper")
            .groupBy("identity")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return (
            flagged.filter("is_keeper IS NULL")
            .select("row.*")
            .union(deduped.select("row.*"))
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches (``left_id``, ``right_id``) between distinct texts, and each row's ``representative_id``.

        Each text is represented by the minimum id among its exact duplicates. Unlike :meth:`components`, the
        output is quadratic in the size of a near-duplicate cluster.
        """
        texts, sketches, members = self._prepare(docs)
        multi_tile = members.filter("tiles > 1").withColumns(
            {"known": _null_digest(), "is_stray": lit(True)}
        )
        tiles = _assign_home_tiles(members.filter("tiles = 1")).unionByName(
            self._crossed_tiles(multi_tile)
        )
        edges = self._search(texts, tiles, spanning=False)
        min_ids = materialize(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("representative_id")),
            "firsts",
        )
        for endpoint in "ab":
            edges = lookup_join(
                edges, min_ids.toDF(endpoint, f"{endpoint}_id"), endpoint
            )
        ordered = edges.select(
            least("a_id", "b_id").alias("left_id"),
            greatest("a_id", "b_id").alias("right_id"),
        )
        return ordered.distinct(), lookup_join(sketches, min_ids, "digest").select(
            "doc_id", "representative_id"
        )

    def _linked_rows(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and the digest identifying its ``component``."""
        texts, sketches, members = self._prepare(docs)
        components = connected_components(
            self._search(texts, _assign_home_tiles(members), spanning=True)
        )
        if not (multi_tile := members.filter("tiles > 1")).isEmpty():
            edges = self._search(
                texts,
                self._crossed_tiles(
                    _flag_outside_largest_component(multi_tile, components)
                ),
                spanning=True,
            )
            components = connected_components(components.union(edges))
        doc_digests = sketches.select("doc_id", "digest", "n_shingles")
        joined = lookup_join(
            doc_digests, components.toDF("digest", "component"), "digest", "left"
        )
        return materialize(
            joined.withColumn("component", coalesce("component", "digest")), "linked"
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the texts, their sketches, and cell members with a ``weight`` and per-cell tile count (``tiles``)."""
        text = text_or_empty()
        texts = docs.select(
            col("doc_id").cast("long"),
            compute_digest(text).alias("digest"),
            text.alias("text"),
        )
        sketches = sketch(texts, self.threshold, self.width)
        members = materialize(
            build_cell_members(sketches).withColumn(
                "weight", col("n_shingles") + TEXT_WEIGHT
            ),
            "cells",
        )
        cells = members.groupBy("cell").agg(
            self._tile_count().alias("tiles"), count("*").alias("texts")
        )
        return (
            texts,
            sketches,
            materialize(
                lookup_join(members, cells.filter("texts > 1"), "cell"), "tiled"
            ),
        )

    def _tile_count(self) -> Column:
        return least(ceil(F.sum("weight") / self.tile_shingles), count("*"))

    def _crossed_tiles(self, members: DataFrame) -> DataFrame:
        """Replicate members across a tile grid so that each outlier shares a tile with every member of its cell."""
        counts = (
            members.filter("is_stray")
            .groupBy("cell")
            .agg(self._tile_count().alias("stray_tiles"))
        )
        members = lookup_join(members, counts, "cell")
        tiles = col("tiles")
        outlier_tiles = col("stray_tiles")
        row_start = pmod("key", outlier_tiles) * tiles
        grid_row = when(
            col("is_stray"), sequence(row_start, row_start + tiles - 1)
        ).otherwise(array())
        grid_column = sequence(pmod("key", tiles), outlier_tiles * tiles - 1, tiles)
        return members.select(
            "cell",
            explode(array_union(grid_row, grid_column)).alias("tile"),
            "key",
            "known",
        )

    def _search(self, texts: DataFrame, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return digest edges (``a``, ``b``) within each tile, skipping pairs in the same ``known`` component."""
        threshold, width = self.threshold, self.width

        def join_tile(tile: pa.Table) -> pa.Table:
            sets = shingle_sets(tile["text"].combine_chunks(), width)
            tile = tile.filter([len(shingles) > 0 for shingles in sets])
            tree = CountTree(
                [shingles for shingles in sets if len(shingles)], threshold
            )
            known_components = np.column_stack(
                [field.to_numpy() for field in tile["known"].flatten()]
            )
            labels = np.unique(
                known_components.view("V16").ravel(), return_inverse=True
            )[1]
            edges = np.array(
                list(tree.spanning_links(labels) if spanning else tree.links()),
                np.int64,
            ).reshape(-1, 2)
            digests = tile["digest"].cast(
                pa.struct({"high": pa.int64(), "low": pa.int64()})
            )
            return pa.table(
                {"a": digests.take(edges[:, 0]), "b": digests.take(edges[:, 1])}
            )

        tiles = materialize(tiles, "tiles")
        keyed_texts = texts.select(col("digest.high").alias("key"), "digest", "text")
        candidates = lookup_join(
            keyed_texts, materialize(tiles.select("key").distinct(), "wanted"), "key"
        ).distinct()
        tiled = lookup_join(candidates, tiles, "key", hot_keys=[]).withColumn(
            "known", coalesce("known", "digest")
        )
        # Materialize so the next step's Python workers do not run concurrently with these and double memory usage.
        return materialize(
            tiled.groupBy("cell", "tile").applyInArrow(
                join_tile, f"a {DIGEST_TYPE}, b {DIGEST_TYPE}"
            ),
            "links",
        )


def _null_digest() -> Column:
    return lit(None).cast(DIGEST_TYPE)


def _assign_home_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile and replicate the cell's leader to all its tiles, which usually connects them."""
    all_tiles = sequence(lit(0), col("tiles") - 1)
    home_tile = array(pmod("key", "tiles"))
    tiles = when(col("key") == col("cell"), all_tiles).otherwise(home_tile)
    return members.select(
        "cell", explode(tiles).alias("tile"), "key", _null_digest().alias("known")
    )


def _flag_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each member's ``known`` component and set ``is_stray`` for those outside their cell's largest component."""
    component_lookup = components.select(
        col("vertex.high").alias("key"), col("component").alias("known")
    )
    members = materialize(members.join(component_lookup, "key", "left"), "known")
    sizes = members.filter("known IS NOT NULL").groupBy("cell", "known").count()
    largest = sizes.groupBy("cell").agg(
        F.max(struct("count", "known"))["known"].alias("core")
    )
    is_outlier = coalesce(col("known") != col("core"), lit(True))
    return materialize(
        lookup_join(members, largest, "cell", "left").withColumn(
            "is_stray", is_outlier
        ),
        "strays",
    )
