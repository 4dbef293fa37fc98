"""Prefix filtering: group texts into cells for comparison within a task, so that every similar pair shares a cell.

Under a global shingle ordering, two sets with Jaccard similarity of at least ``t`` share a shingle in the
first ``1 - t`` of both (their prefixes) and in the first ``(1 - t) / (1 + t)`` of the smaller one (its head).
Each shingle's leader is the text with the smallest key that has it in its head, and texts are assigned to the
cells of their prefix shingles' leaders. Frequent shingles sort last, so boilerplate does not create candidates.

Extending the prefixes by a margin guarantees that many more shared shingles (Wang, Li and Feng, 2012). Texts
with fewer matches than this minimum overlap are pruned before any text is fetched. The rest can skip their
lowest-overlap cells, totaling less than half the minimum overlap: a similar pair still shares a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, log2

from hitsieve.functions.matrices import to_lists
from hitsieve.llm.words import rebatch_by_size, shingle_sets
from hitsieve.operators.components import relabel
from hitsieve.operators.joins import salted_join
from hitsieve.sources.scratch import materialize

DIGEST_TYPE = "struct<high long, low long>"
BLOCK_BYTES = 4 * 1024 * 1024
# Size in bytes of the shingle ordering table. It affects only performance, never which pairs are found.
ORDER_SLOTS = 1 << 24
MAX_DEMOTED_FRACTION = 0.25
SHINGLES_PER_MARGIN = 25


def sketch(texts: DataFrame, threshold: Fraction, shingle_size: int) -> DataFrame:
    """Compute a prefix sketch for each row of ``doc_id``, ``digest`` and ``text``.

    Returns ``doc_id``, ``digest``, ``n_shingles``, ``prefix``, ``head_size`` and ``least_shared``, the minimum
    prefix overlap with a similar text. Among duplicate texts in a batch, only the first gets a prefix.
    """
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _frequency_levels(texts, shingle_size)
    )
    head_overlap = 2 * threshold / (1 + threshold)

    def compute_sizes(count: int) -> tuple[int, int, int, int]:
        overlap = math.ceil(threshold * count)
        margin = 2 + count // SHINGLES_PER_MARGIN
        min_overlap = min(overlap, 2 + overlap // SHINGLES_PER_MARGIN)
        head_size = count - math.ceil(head_overlap * count) + margin
        return count, min(count, count - overlap + margin), head_size, min_overlap

    def sort_by_frequency(shingles: np.ndarray) -> np.ndarray:
        return shingles[
            np.argsort(broadcast_levels.value[_shingle_slots(shingles)], kind="stable")
        ]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BLOCK_BYTES):
            encoded = batch["text"].dictionary_encode()
            sets, text_indices = (
                shingle_sets(encoded.dictionary, shingle_size),
                encoded.indices.to_numpy(),
            )
            counts, prefix_sizes, head_sizes, min_overlaps = np.array(
                [compute_sizes(len(shingles)) for shingles in sets]
            ).T
            prefixes = [
                sort_by_frequency(shingles)[:size]
                for shingles, size in zip(sets, prefix_sizes)
            ]
            lengths = np.zeros(len(batch), np.int64)
            lengths[np.unique(text_indices, return_index=True)[1]] = prefix_sizes
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": counts[text_indices],
                    "prefix": to_lists(
                        pa.array(np.concatenate(prefixes).view(np.int64)), lengths
                    ),
                    "head_size": head_sizes[text_indices].astype(np.int32),
                    "least_shared": min_overlaps[text_indices],
                }
            )

    schema = f"doc_id long, digest {DIGEST_TYPE}, n_shingles long, prefix array<long>, head_size int, least_shared long"
    sketches = materialize(texts.mapInArrow(sketch_batches, schema), "sketches")
    broadcast_levels.unpersist()
    return sketches


def _shingle_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (ORDER_SLOTS - 1)


def _frequency_levels(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return each hash slot's log-scaled count of shingle repeats between distinct texts in the same batch."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BLOCK_BYTES):
            shingles = np.sort(
                np.concatenate(shingle_sets(batch["text"].unique(), shingle_size))
            )
            slots, repeats = np.unique(
                _shingle_slots(shingles[1:][shingles[1:] == shingles[:-1]]),
                return_counts=True,
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "repeats": repeats})

    repeats = texts.select("text").mapInArrow(count_repeats, "slot int, repeats long")
    level = (log2(F.sum("repeats")) + 1).cast("tinyint").alias("level")
    slots = materialize(repeats.groupBy("slot").agg(level), "levels")
    levels = np.zeros(ORDER_SLOTS, np.int8)
    max_demoted_slots = MAX_DEMOTED_FRACTION * ORDER_SLOTS
    histogram = sorted(slots.groupBy("level").count().collect(), reverse=True)
    within_limit = np.cumsum([count for _, count in histogram]) <= max_demoted_slots
    top_levels = [level for (level, _), fits in zip(histogram, within_limit) if fits]
    demoted = slots.filter(col("level").isin(top_levels)).toArrow()
    levels[demoted["slot"].to_numpy()] = demoted["level"].to_numpy()
    return levels


def build_cell_members(sketches: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``cell`` and text ``key``, with the text's ``n_shingles``.

    Keys are the high half of the digest. They only route texts, so a collision just adds an extra text to a cell.
    """
    texts = sketches.withColumn("key", col("digest.high"))
    head_shingles = texts.select(
        explode(F.slice("prefix", 1, col("head_size"))).alias("shingle"), "key"
    )
    leaders = head_shingles.groupBy("shingle").agg(F.min("key").alias("leader"))
    prefix_matches = salted_join(
        texts.select(explode("prefix").alias("shingle"), "key"), leaders, "shingle"
    )
    assignments = prefix_matches.filter("key != leader").select(
        "leader", explode(array("key", "leader")).alias("key")
    )
    match_counts = materialize(assignments.groupBy("leader", "key").count(), "meetings")

    min_overlaps = texts.groupBy("key").agg(
        F.min("least_shared").alias("least"), F.max("n_shingles").alias("n_shingles")
    )
    # A text has at most one row per prefix shingle, so these window partitions are bounded.
    text_window = Window.partitionBy("key")
    cumulative_window = text_window.orderBy("count", "leader")
    overlap_sums = {
        "shared": F.sum("count").over(text_window),
        "weakest": F.sum("count").over(cumulative_window),
    }
    filtered = (
        match_counts.withColumns(overlap_sums)
        .join(min_overlaps, "key")
        .filter("shared >= least AND 2 * weakest >= least")
    )
    members = materialize(filtered.select("leader", "key", "n_shingles"), "members")
    # Near-duplicates produce several leaders. Merge each cell into its leader's lowest-keyed cell to avoid
    # repeated comparisons.
    cell_mapping = members.groupBy("key").agg(F.min("leader"))
    return (
        relabel(members, "leader", cell_mapping)
        .withColumnRenamed("leader", "cell")
        .distinct()
    )
