"""A naive Bayes classifier over hashed words that estimates each text's domain probabilities in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hitsieve.llm.corpus import bounded_sample
from hitsieve.llm.expressions import text_or_empty, extract_words
from hitsieve.sources.scratch import materialize

NUM_BUCKETS = 1 << 15
SMOOTHING = 0.5
# Store log-probabilities as fixed-point thousandths so that sums do not depend on the order of addition.
_UNITS_PER_NAT = 1000


def text_key() -> Column:
    """Return the text hash used as the join key for domain memberships."""
    return xxhash64(text_or_empty())


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes domain classifier.

    ``weights`` has one row per hash bucket, at most ``NUM_BUCKETS``. The domain ``None`` represents all others.
    """

    domains: tuple[str | None, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return the ``key``, row count (``rows``), ``n_tokens`` and ``posterior`` array of each distinct text.

        Tokens are words. They are far from independent, so the log-likelihood is divided by the square root of
        the token count; otherwise every posterior would saturate at 0 or 1. A text without words gets the priors.
        """
        indices = range(len(self.domains))
        # The first generator prevents Spark from recomputing the key for every word.
        texts = docs.select(
            inline(
                array(struct(text_key().alias("key"), text_or_empty().alias("text")))
            )
        )
        words = texts.select(
            "key", posexplode_outer(extract_words(col("text"))).alias("at", "word")
        )
        weighted = words.withColumn("bucket", _word_bucket()).join(
            broadcast(self.weights), "bucket", "left"
        )
        sums = weighted.groupBy("key").agg(
            count_if(coalesce("at", lit(0)) == 0).alias("rows"),
            F.count("word").alias("words"),
            *(
                coalesce(F.sum(f"weight{i}"), lit(0)).alias(f"evidence{i}")
                for i in indices
            ),
        )
        sums = sums.withColumn("n_tokens", expr("words div rows"))
        scale = _UNITS_PER_NAT * col("rows") * sqrt(greatest("n_tokens", lit(1)))
        logits = array(
            *(self.log_priors[i] + col(f"evidence{i}") / scale for i in indices)
        ).cast("array<double>")
        odds = transform(logits, lambda logit: exp(logit - array_max(logits)))
        posterior = transform(
            "odds", lambda x: x / aggregate("odds", lit(0.0), lambda a, b: a + b)
        )
        return sums.withColumn("odds", odds).select(
            "key", "rows", "n_tokens", posterior.alias("posterior")
        )


def fit_domain_classifier(
    labelled_docs: DataFrame,
    domain_col: str,
    domains: Sequence[str],
    max_documents: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier on ``text`` and its label, using a hash-based sample of at most ``max_documents`` rows.

    Rows without a label or without words are ignored. Labels outside ``domains`` are grouped into one
    catch-all domain, and domains without training examples are omitted.
    """
    label = col(domain_col).cast("string")
    examples = labelled_docs.filter(label.isNotNull()).select(
        "text", when(label.isin(*domains), label).alias("domain")
    )
    words = bounded_sample(examples, max_documents, col("text")).select(
        "domain", posexplode(extract_words(col("text"))).alias("at", "word")
    )
    grouped = words.groupBy("domain", _word_bucket().alias("bucket"))
    counts = materialize(
        grouped.agg(
            F.count("*").alias("words"), count_if(col("at") == 0).alias("texts")
        ),
        "words",
    )
    totals = (
        counts.groupBy("domain")
        .agg(F.sum("words"), F.sum("texts"))
        .orderBy("domain")
        .collect()
    )

    def build_weight(domain: str | None, num_words: int) -> Column:
        count = F.sum(when(col("domain").eqNullSafe(domain), col("words")).otherwise(0))
        return F.round(
            _UNITS_PER_NAT
            * log((count + SMOOTHING) / (num_words + SMOOTHING * NUM_BUCKETS))
        ).cast("int")

    columns = [
        build_weight(domain, num_words).alias(f"weight{i}")
        for i, (domain, num_words, _) in enumerate(totals)
    ]
    weights = materialize(
        counts.groupBy("bucket").agg(F.sum("words").alias("seen"), *columns),
        "domain-weights",
    )
    return DomainClassifier(
        tuple(row[0] for row in totals),
        tuple(math.log(row[2]) for row in totals),
        weights,
    )


def _word_bucket() -> Column:
    return when(col("word").isNotNull(), xxhash64("word").bitwiseAND(NUM_BUCKETS - 1))
