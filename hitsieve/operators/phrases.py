"""Keyword phrase matching on tokenised texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    posexplode_outer,
    transform,
)

from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize


def distinct_ngrams(tokens: Column, max_length: int) -> Column:
    """Return the distinct space-separated n-grams of one to ``max_length`` tokens."""

    def build_ngrams(length: int) -> Column:
        starts = F.slice(tokens, 1, greatest(array_size(tokens) - length + 1, lit(0)))
        return transform(
            starts,
            lambda _, i: concat_ws(
                " ", *(tokens[i + offset] for offset in range(length))
            ),
        )

    return array_distinct(concat(*map(build_ngrams, range(1, max_length + 1))))


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per text, distinct matching phrase and one-based start ``position``.

    Both inputs need a ``tokens`` column; their other columns are passed through. N-grams of each phrase
    length are matched with an equi-join, so the cost does not grow with the number of phrases.
    """
    lookup = phrases.withColumns(
        {"_phrase": array_join("tokens", " "), "_length": array_size("tokens")}
    )
    lookup = materialize(lookup.drop("tokens").distinct(), "phrases").filter(
        col("_length") > 0
    )
    lengths = lookup.agg(collect_set("_length")).first()[0]

    ngrams = (
        texts.select("*", posexplode_outer("tokens").alias("_index", "_token"))
        .withColumn("_length", explode(lit(lengths).cast("array<int>")))
        .filter(col("_index") + col("_length") <= array_size("tokens"))
        .withColumn("position", col("_index") + 1)
        .withColumn(
            "_phrase", array_join(F.slice("tokens", "position", "_length"), " ")
        )
        .drop("tokens", "_index", "_token", "_length")
    )
    return lookup_join(ngrams, lookup.drop("_length"), "_phrase").drop("_phrase")
