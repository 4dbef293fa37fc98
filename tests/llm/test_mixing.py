"""Tests for soft-membership data mixing on synthetic domains with overlapping vocabularies."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from hitsieve.llm.corpus import bounded_sample
from hitsieve.llm.domains import fit_domain_classifier
from hitsieve.llm.mixing import fit_mixture
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, word

WEIGHTS = {"web": 1, "code": 1, "law": 2}
VOCABULARY_OFFSETS = {"web": 0, "code": 25, "law": 50, "spam": 400}


def get_domain(key):
    return ["web", "web", "web", "web", "web", "code", "code", "law", "law", "spam"][
        key % 10
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)

    def generate_text(key):
        return " ".join(
            word(VOCABULARY_OFFSETS[get_domain(key)] + rng.randrange(100))
            for _ in range(rng.randrange(3, 40))
        )

    labels = lit([get_domain(key) for key in range(10)])[
        pmod("doc_id", lit(10)).cast("int")
    ]
    df = documents(
        spark, [(key, generate_text(key)) for key in range(3000)] + EDGE_CASE_ROWS[:-2]
    )
    return df.withColumn("domain", when(col("doc_id").between(0, 1499), labels))


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(
        docs, "domain", [*WEIGHTS, "unseen"], max_documents=1000
    )


def test_expected_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, WEIGHTS | {"unseen": 5}, token_budget=40_000
    )
    assert mixture.targets == {None: 0, "code": 10_000, "law": 20_000, "web": 10_000}
    rates = mixture.rates.collect()
    for i, target in enumerate(mixture.targets.values()):
        expected = sum(
            row["rate"] * row["rows"] * row["n_tokens"] * row["posterior"][i]
            for row in rates
        )
        assert expected == pytest.approx(target, abs=60)
    assert (
        all(0 <= row["rate"] <= 4 for row in rates)
        and len({row["rate"] for row in rates}) > 1000
    )

    plan = mixture.plan(docs).collect()
    unlabelled = [row for row in plan if (row["doc_id"] or 0) >= 1500]
    assert len(plan) == docs.count()
    assert (
        sum(
            (row["domain"] or "spam") == get_domain(row["doc_id"]) for row in unlabelled
        )
        > 1250
    )
    assert sum(row["copies"] * row["n_tokens"] for row in plan) == pytest.approx(
        40_000, rel=0.04
    )

    sampled = mixture.draw(docs)
    assert sampled.dtypes == docs.dtypes
    planned_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in sampled.collect()) == planned_copies


def test_default_budget_respects_max_rate(docs, classifier, as_if_large):
    mixture = fit_mixture(docs, classifier, WEIGHTS, max_rate=1.0)
    assert mixture.expected["law"] / sum(mixture.expected.values()) == pytest.approx(
        0.5, abs=0.02
    )
    assert mixture.plan(docs).agg(F.max("copies")).first()[0] == 1


def test_corpus_matching_target_weights_keeps_all_rows(docs):
    in_domain_docs = docs.filter("domain != 'spam'")
    classifier = fit_domain_classifier(in_domain_docs, "domain", list(WEIGHTS))
    token_counts = fit_mixture(in_domain_docs, classifier, {}).expected
    assert (
        fit_mixture(in_domain_docs, classifier, token_counts, max_rate=1.0)
        .draw(in_domain_docs)
        .count()
        == in_domain_docs.count()
    )


def test_single_domain_corpus_keeps_all_rows(docs):
    web_docs = docs.filter("domain = 'web'")
    mixture = fit_mixture(
        web_docs,
        fit_domain_classifier(web_docs, "domain", list(WEIGHTS)),
        WEIGHTS,
        max_rate=1.0,
    )
    assert mixture.draw(web_docs).count() == web_docs.count()


def test_default_budget_is_largest_that_satisfies_weights(spark):
    rows = [(0, 1, 1000, [0.99, 0.01]), (1, 1, 4000, [0.01, 0.99])]
    memberships = spark.createDataFrame(
        rows, "key long, rows long, n_tokens long, posterior array<double>"
    )
    classifier = SimpleNamespace(
        domains=("law", "web"), memberships=lambda _: memberships
    )
    mixture = fit_mixture(memberships, classifier, {"law": 1, "web": 1}, max_rate=1.0)
    # The first text is sampled at a rate of 1 and the second at 0.25.
    assert mixture.expected == pytest.approx({"law": 1000, "web": 1000}, abs=3)


def test_infeasible_targets_saturate_at_max_rate(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"law": 1}, max_rate=1.0, token_budget=1e6)
    assert (
        mixture.plan(docs)
        .filter("domain = 'law' AND n_tokens > 0")
        .agg(F.min("rate"))
        .first()[0]
        == 1.0
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:8]])
def test_unlabelled_corpus_keeps_each_row_once(spark, rows):
    docs = documents(spark, rows).withColumn("domain", lit(None))
    mixture = fit_mixture(
        docs, fit_domain_classifier(docs, "domain", list(WEIGHTS)), WEIGHTS
    )
    assert sort_rows(row[:2] for row in mixture.draw(docs).collect()) == sort_rows(rows)
    assert [row[2:] for row in mixture.plan(docs).collect()] == [
        (None, None, 1.0, 1)
    ] * len(rows)


def test_sample_is_bounded_when_most_rows_are_duplicates(spark):
    docs = documents(spark, [(key, word(min(key, 30))) for key in range(300)])
    assert [
        bounded_sample(docs, limit, col("text")).count() for limit in (10, 100)
    ] == [10, 31]
