"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from hitsieve.llm import html_text, pii, quality, sharding, steps, toxicity
from hitsieve.llm.corpus import is_held_out, read_corpus_table
from hitsieve.llm.expressions import text_or_empty
from hitsieve.llm.language_model import NgramScorer
from hitsieve.llm.near_duplicates import JaccardJoin
from hitsieve.llm.permutation_index import build_index
from hitsieve.sources.scratch import materialize

SHARD_COUNT = 16
MAX_EPOCHS = 4.0
NEIGHBOR_COUNT = 20
QUERY_SPACING = 20
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base rules and the standard policy."""
    metrics = materialize(
        quality.build_quality_metrics(read_corpus_table(spark, sf_dir, "documents")),
        "ledger",
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE.accepts(col("failure_bits"))).alias("base_failed")
    return quality.apply_policy(metrics).select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if the shard count grew by one.

    Null text is treated as empty, so its size is 1 (the separator) and its checksum is 0.
    """
    text = text_or_empty()
    manifest = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    grown_shard = sharding.shard_for_key(col("doc_id"), SHARD_COUNT + 1).alias(
        "grown_shard"
    )
    sharded = sharding.assign_shards(manifest, SHARD_COUNT)
    return sharded.select(
        *manifest.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, their SHA-256, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            array_size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, sf_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii.find_spans(docs, pii.fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component.

    Two documents are connected when their Jaccard similarity is at least 0.75.
    """
    return JaccardJoin().components(read_corpus_table(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, and its sampling rate and copy count for the target mixture."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return steps.language_mixture(docs, MAX_EPOCHS).plan(docs)


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each tokenized piece's position in its document, checksum, and position in a packed sequence."""
    return steps.build_packing_manifest(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_dir
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors by inner product for every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), NEIGHBOR_COUNT
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram model and a trigram model fit on 90% of the corpus."""
    return NgramScorer().score(
        read_corpus_table(spark, sf_dir, "documents"),
        ~is_held_out(LANGUAGE_MODEL_FOLDS),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with its length in code points."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    texts = html_text.extract_text(pages, html_text.infer_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of 80% of the ids."""
    held_out = is_held_out(TOXICITY_FOLDS)
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = toxicity.score_toxicity(docs, labels.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits"
    )
