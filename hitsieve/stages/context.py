"""Encoding of a hit's market, keyword and mentions as vectors for MLlib feature transformers."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    lower,
    transform,
    trim,
)

from hitsieve.functions.vectors import unit_vector
from hitsieve.stages.base import Setting, Stage

# Hash each market into several buckets so that markets remain distinguishable if one bucket collides.
BUCKETS_PER_MARKET = 3


class ContextTerms(Stage, Transformer):
    """Adds the ML vectors ``market``, ``context`` (keyword, mentions and their lenses) and ``text_direction``.

    Feature hashing includes every term regardless of cardinality, without building a vocabulary. Values are
    lowercased and trimmed, and null fields are treated as empty.
    """

    vectorCol = Setting("array that embeds the message", "word_mean")
    vectorSize = Setting("elements of that array")
    marketBuckets = Setting("elements of the market's encoding", 256)
    contextBuckets = Setting(
        "elements of the encoding of keyword and mentions", 1 << 16
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_term(prefix: str, value: Column) -> Column:
            return concat_ws("", lit(f"{prefix}="), lower(trim(value)))

        def build_mention_terms(mention: Column) -> Column:
            return array(
                build_term("mention", mention["topic"]),
                build_term("lens", mention["lens"]),
            )

        mention_terms = coalesce(
            flatten(transform("taxonomies", build_mention_terms)), array()
        )
        terms = {
            "market": array(
                *(
                    build_term(f"market{i}", col("category"))
                    for i in range(BUCKETS_PER_MARKET)
                )
            ),
            "context": array_prepend(mention_terms, build_term("topic", col("topic"))),
        }
        df = dataset.withColumn(
            "text_direction", array_to_vector(unit_vector(col(self["vectorCol"])))
        )
        for name, column in terms.items():
            hasher = HashingTF(
                numFeatures=self[f"{name}Buckets"],
                binary=True,
                inputCol="_terms",
                outputCol=name,
            )
            df = hasher.transform(df.withColumn("_terms", column)).drop("_terms")
        return _with_vector_metadata(
            _with_vector_metadata(df, "market", self["marketBuckets"]),
            "text_direction",
            self["vectorSize"],
        )


def _with_vector_metadata(df: DataFrame, col_name: str, size: int) -> DataFrame:
    """Attach the per-element attribute metadata that MLlib's Interaction requires on vector columns."""
    attributes = [{"idx": index, "name": str(index)} for index in range(size)]
    return df.withMetadata(
        col_name, {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": size}}
    )
