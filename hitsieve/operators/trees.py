"""Value propagation along the edges of a forest that may be too large and too deep for one task.

Nodes are ``struct<size, id>`` and a parent sorts after its children, so range partitioning co-locates
path segments. Each task resolves as much as possible within its partition, and joins handle the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from hitsieve import limits
from hitsieve.operators.components import iterate_rows, to_batch
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.local_graphs import factorize_columns
from hitsieve.sources.scratch import materialize


def climb(links: DataFrame, mark: Column | None = None) -> DataFrame:
    """Follow ``(node, parent)`` links to their roots by pointer jumping, doubling the stride in each pass.

    Returns each ``node`` with its root as ``top``, the number of ``hops`` to it, and the last
    non-null ``mark`` on the path.
    """
    mark = lit(None).cast("boolean") if mark is None else mark
    paths = links.select(
        "node", col("parent").alias("top"), lit(1).alias("hops"), mark.alias("mark")
    )
    schema = paths.schema.toNullable()

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            yield from _compress_paths(pa.Table.from_batches(non_empty)).cast(
                to_arrow_schema(schema)
            ).to_batches()

    num_tasks = limits.get_task_count(links.sparkSession, links.count())
    paths = materialize(
        paths.repartitionByRange(num_tasks, "node").mapInArrow(
            compress_partition, schema
        ),
        "paths",
    )
    finished, active = [], paths
    while num_tasks > 1 and not active.isEmpty():
        next_paths = reduce(DataFrame.union, finished, active).toDF(
            "top", "end", "further_hops", "later_mark"
        )
        has_moved = col("further_hops").isNotNull()
        extended = lookup_join(active, next_paths, "top", "left").select(
            "node",
            when(has_moved, col("end")).otherwise(col("top")).alias("top"),
            (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
            coalesce("later_mark", "mark").alias("mark"),
            has_moved.alias("has_moved"),
        )
        extended = materialize(extended, "paths")
        finished.append(extended.where(~col("has_moved")).drop("has_moved"))
        active = extended.where("has_moved").drop("has_moved")
    return reduce(DataFrame.union, finished, active)


def _compress_paths(paths: pa.Table) -> pa.Table:
    """Extend each path as far as possible using only paths in the same partition."""
    nodes, ancestors = np.split(factorize_columns(paths["node"], paths["top"]), 2)
    last_row = np.arange(len(paths))
    row_by_node = np.full(2 * len(paths), -1)
    row_by_node[nodes] = last_row
    next_row = row_by_node[ancestors]
    hops = paths["hops"].to_numpy().copy()
    mark_row = last_row.copy()
    has_mark = paths["mark"].is_valid().to_numpy()
    while len(active := np.flatnonzero(next_row >= 0)):
        successors = next_row[active]
        hops[active] += hops[successors]
        mark_row[active] = np.where(
            has_mark[mark_row[successors]], mark_row[successors], mark_row[active]
        )
        last_row[active], next_row[active] = last_row[successors], next_row[successors]
    return pa.table(
        [
            paths["node"],
            paths["top"].take(last_row),
            hops,
            paths["mark"].take(mark_row),
        ],
        paths.column_names,
    )


def best_descendant_totals(nodes: DataFrame) -> DataFrame:
    """Add ``below`` to ``(node, parent, value)``: the maximum total of descendants, none an ancestor of another.

    ``below`` is a sum of terms ``max(floor, below(target) + shift)``, initially one per child. Each pass of
    this tree contraction (Miller and Reif, 1985) substitutes the resolved targets and splices out those
    with one unresolved term left. This takes a logarithmic number of passes on a tree of any shape, and
    stops early once the remaining terms fit in one task.
    """
    null_target = lit(None).cast(nodes.schema["node"].dataType)
    base_terms = nodes.select(
        "node",
        null_target.alias("target"),
        lit(0.0).alias("floor"),
        lit(0.0).alias("shift"),
    )
    terms = base_terms.union(
        nodes.where("parent IS NOT NULL").select("parent", "node", "value", lit(0.0))
    )
    resolved = []
    while terms.count() > limits.get_rows_per_task(nodes.sparkSession):
        sums = materialize(_sum_terms(terms), "sums")
        resolved.append(sums.where("open_terms = 0"))
        substitutes = reduce(DataFrame.union, resolved, sums.where("open_terms = 1"))
        constants = sums.where("open_terms > 0").select(
            "node", null_target, "known", lit(0.0)
        )
        terms = materialize(
            _substitute_targets(terms.where("target IS NOT NULL"), substitutes).union(
                constants
            ),
            "terms",
        )
    if resolved:
        terms = _substitute_targets(terms, reduce(DataFrame.union, resolved))
    totals = reduce(
        DataFrame.union,
        (df.select("node", "known") for df in resolved),
        _evaluate_locally(terms),
    )
    return materialize(
        nodes.select("node", "parent", "value").join(totals, "node"), "totals"
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    is_unresolved = col("target").isNotNull()
    return terms.groupBy("node").agg(
        F.sum(when(~is_unresolved, col("floor"))).alias("known"),
        count_if(is_unresolved).alias("open_terms"),
        F.max(when(is_unresolved, struct("target", "floor", "shift"))).alias("last"),
    )


def _substitute_targets(terms: DataFrame, sums: DataFrame) -> DataFrame:
    """Replace each target found in ``sums`` with its known part and its last unresolved term, if any."""
    joined = lookup_join(
        terms, sums.withColumnRenamed("node", "target"), "target", "left"
    )
    offset = col("shift") + col("known")
    return joined.select(
        "node",
        when(offset.isNull(), col("target"))
        .otherwise(col("last.target"))
        .alias("target"),
        greatest("floor", offset + coalesce("last.floor", lit(0.0))).alias("floor"),
        coalesce(offset + col("last.shift"), "shift").alias("shift"),
    )


def _evaluate_locally(terms: DataFrame) -> DataFrame:
    """Compute ``below`` per ``node`` for terms that fit in a single task. Targets sort before their nodes."""
    schema = terms.select("node", col("floor").alias("below")).schema.toNullable()

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, float] = defaultdict(float)
        for node, target, floor, shift in iterate_rows(batches):
            totals[node] += (
                floor if target is None else max(floor, totals[target] + shift)
            )
        yield to_batch(list(totals.items()), to_arrow_schema(schema))

    return (
        terms.repartition(1)
        .sortWithinPartitions("node", "floor")
        .mapInArrow(evaluate, schema)
    )
