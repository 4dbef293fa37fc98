"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each stage's operator for how it handles nulls, duplicate rows, empty tables
and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hitsieve.llm import pii, quality, steps
from hitsieve.llm.near_duplicates import JaccardJoin
from hitsieve.sources.scratch import materialize
from hitsieve.sources.tables import repartition_small_scan, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_accepted(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(repartition_small_scan(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    docs = repartition_small_scan(docs)
    return pii.redact(docs, pii.fit_span_classifier(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Never upsample, as that would reintroduce duplicates."""
    docs = repartition_small_scan(docs)
    return steps.language_mixture(docs, max_rate=1.0).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the assigned sequence and offset for each chunk of a tokenized document."""
    return steps.build_packing_manifest(repartition_small_scan(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
