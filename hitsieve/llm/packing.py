"""Bin-pack document chunks into as few sequences as possible with an island-model genetic algorithm.

Chunks are sorted by length and assigned round-robin to pools of bounded size, so every pool reflects the corpus's
length distribution regardless of ties. Each pool is packed by several islands, which are Spark groups that run
:mod:`~hitsieve.llm.genetic`. Between epochs, a shuffle migrates each island's best packing to the next island
in a ring. Islands receive only lengths and are seeded by pool, island and epoch, so task retries are deterministic.

Every row is packed exactly once, even if its id is null or duplicated, and empty input yields no sequences. Other
columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from hitsieve.functions.matrices import from_matrix
from hitsieve.llm.genetic import Island
from hitsieve.llm.numbering import with_row_index
from hitsieve.sources.scratch import materialize


@dataclass(frozen=True)
class SequencePacker:
    """Runs ``islands`` islands per pool, each with ``population`` packings and ``births`` offspring per epoch."""

    capacity: int = 2048
    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    births: int = 25
    epochs: int = 3

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within it."""
        keyed_chunks = chunks.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        )
        keyed_chunks = materialize(keyed_chunks, "pieces")
        items = keyed_chunks.select("item", "row.doc_id", "row.piece", "row.length")
        count, valid_count = items.agg(
            F.count("*"), count_if(col("length").between(1, self.capacity))
        ).first()
        if valid_count < count:
            raise ValueError(
                f"{count - valid_count} pieces have no length from 1 to {self.capacity}."
            )
        pool_count = max(1, math.ceil(count / self.pool_size))
        pool_cols = {
            "pool": col("position") % pool_count,
            "seat": expr(f"position div {pool_count}"),
        }
        items = with_row_index(
            items, "position", ["length", "doc_id", "piece"]
        ).withColumns(pool_cols)

        bins = self._best_packings(items).select(
            "pool", posexplode("packing").alias("seat", "bin")
        )
        offset = F.sum("length").over(
            Window.partitionBy("pool", "bin").orderBy(desc("seat"))
        ) - col("length")
        sequence_id = col("pool") * self.pool_size + col("bin")
        assignment_cols = sequence_id.alias("sequence"), offset.alias("offset")
        assignments = items.join(bins, ["pool", "seat"]).select(
            "item", *assignment_cols
        )
        output_row = (
            col("row")
            .withField("sequence_id", col("sequence"))
            .withField("offset", col("offset"))
        )
        return (
            keyed_chunks.join(assignments, "item")
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _best_packings(self, items: DataFrame) -> DataFrame:
        sizes = sort_array(
            collect_list(struct("seat", col("length").cast("int").alias("size")))
        )["size"]
        pools = materialize(items.groupBy("pool").agg(sizes.alias("sizes")), "pools")
        islands = pools.withColumn(
            "island", explode(sequence(lit(0), lit(self.islands - 1)))
        )
        packings = self._epoch(
            islands.withColumn("packing", lit(None).cast("array<int>")), 0
        )
        for epoch in range(1, self.epochs):
            migrants = packings.filter("rank = 0").withColumn(
                "island", (col("island") + 1) % self.islands
            )
            populations = packings.union(migrants).select("pool", "island", "packing")
            packings = self._epoch(
                islands.unionByName(populations, allowMissingColumns=True), epoch
            )
        best = min_by("packing", struct("bins", "evenness", "island")).alias("packing")
        return packings.filter("rank = 0").groupBy("pool").agg(best)

    def _epoch(self, df: DataFrame, epoch: int) -> DataFrame:
        """Evolve each island for one epoch, given a row with its pool's ``sizes`` and one per inherited ``packing``."""
        capacity = self.capacity
        population_size = self.population
        offspring_count = self.births

        def evolve_island(group: pa.Table) -> pa.Table:
            pool_id = group["pool"][0]
            island_id = group["island"][0]
            sizes = group["sizes"].drop_null()[0].values.to_numpy().astype(np.int64)
            island = Island(
                sizes,
                capacity,
                np.random.default_rng([pool_id.as_py(), island_id.as_py(), epoch]),
            )
            inherited = sorted(
                (packing.values.to_numpy() for packing in group["packing"].drop_null()),
                key=bytes,
            )
            survivors = island.evolve(
                inherited or island.founders(population_size),
                population_size,
                offspring_count,
            )
            bins, evenness = zip(*map(island.cost, survivors))
            return pa.table(
                {
                    "pool": pa.repeat(pool_id, len(survivors)),
                    "island": pa.repeat(island_id, len(survivors)),
                    "rank": np.arange(len(survivors)),
                    "bins": bins,
                    "evenness": evenness,
                    "packing": from_matrix(np.array(survivors, np.int32)),
                }
            )

        # These partitions are small but CPU-heavy, so set their count explicitly to stop AQE from coalescing them.
        spark = df.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        groups = df.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        schema = "pool long, island int, rank long, bins long, evenness long, packing array<int>"
        return materialize(groups.applyInArrow(evolve_island, schema), "packings")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` in order per ``sequence_id``, with chunk ``doc_ids`` and ``offsets`` for masking."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, *boundary_cols)
    )
