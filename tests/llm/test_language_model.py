"""Tests comparing n-gram automaton scores with a recursive reference implementation. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hitsieve.llm.automaton import END, NgramAutomaton, Smoothing, list_ngrams
from hitsieve.llm.language_model import NgramScorer
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, lower_words, word
from tests.support import get_physical_plan


def generate_markov_text(seed, length):
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        state = (7 * state + rng.choice([1, 2, 3])) % 40
        words.append(word(state))
    return " ".join(words)


def expected_scores(rows, is_training, order, smoothing=Smoothing()):
    def extract_ngrams(text):
        tokens = [None, *lower_words(text), None]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for key, text in rows
        if is_training(key)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1))
        prior = (
            smoothing.strength * max(context_counts[ngram[:-1]], 1) ** smoothing.growth
        )
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for key, text in rows:
        doc_ngrams = extract_ngrams(text)
        scores = (
            sum(math.log10(probability(ngram[-length:])) for ngram in doc_ngrams)
            for length in (1, order)
        )
        in_vocab_count = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        yield key, not is_training(key), len(doc_ngrams), in_vocab_count, len(
            train_ngrams
        ), *scores


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        (key, generate_markov_text(key, key % 60).title()) for key in range(200)
    ] + EDGE_CASE_ROWS
    scorer = NgramScorer(order, block_bytes=8000, shard_keys=5000)
    actual = sort_rows(
        scorer.score(documents(spark, rows), col("doc_id") % 7 != 0).collect()
    )
    expected = sort_rows(
        expected_scores(rows, lambda key: key is not None and key % 7 != 0, order)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


def test_word_order_affects_held_out_scores_and_blocks_are_not_shuffled(spark):
    fluent = generate_markov_text("held out", 200)
    rows = [(key, generate_markov_text(key, 200)) for key in range(100)] + [
        (-1, fluent),
        (-2, " ".join(sorted(fluent.split()))),
    ]
    scores = NgramScorer().score(documents(spark, rows), col("doc_id") >= 0)
    reordered, original = sorted(scores.filter("held_out").collect())
    assert (
        original["score"] > 0.8 * original["base_score"]
        and reordered["score"] < reordered["base_score"]
    )
    assert "Bucketed: true" in get_physical_plan(scores)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("hitsieve")
    ]


def test_next_word_probabilities_sum_to_one():
    train_tokens = np.random.default_rng(0).integers(0, 4, 60)
    probes = [[1, second, word_id, END] for second in (2, 4) for word_id in range(5)]
    tokens = np.concatenate([train_tokens, [END], *probes]).astype(np.int32)
    levels = list_ngrams(
        tokens, np.arange(len(tokens)) <= 60, np.arange(5, dtype=np.uint64), 3
    )
    counts = [level.counts for level in levels]
    log_probs = NgramAutomaton(
        levels, counts, Smoothing().word_probabilities(counts[0], 61, 4), Smoothing()
    ).walk(tokens)
    np.testing.assert_allclose((10 ** log_probs[63::4]).reshape(2, 5).sum(axis=1), 1.0)


@pytest.mark.parametrize("rows", [[], [(1, "no training"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    actual = NgramScorer().score(documents(spark, rows), lit(False))
    assert sort_rows(actual.collect()) == [
        (key, True, len(lower_words(text)) + 1, 0, 0, 0.0, 0.0) for key, text in rows
    ]
