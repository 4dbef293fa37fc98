"""Tests for the quality metrics against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from hitsieve.llm import quality
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, prose, split_words
from tests.support import get_physical_plan

GOOD_TEXT = prose(0, 80)
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(2, 26)] * 2 + [prose(3, 49)]),
    "many_symbols": " | ".join(prose(4, 60).split()),
    "repeated_lines": "\n".join([GOOD_TEXT, "Notice", "Notice", "Notice"]),
    "short_words": " ".join(map(chr, range(0x4E00, 0x4E50))),
    "long_words": " ".join(word * 4 for word in GOOD_TEXT.split()),
    "few_letters": " ".join(f"{number}.5" for number in range(80)),
    "shouting": GOOD_TEXT.upper(),
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "a\t", "#é ", "\n", " \n", "a\r\n", "<|> "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    metrics_df = quality.build_quality_metrics(documents(spark, rows))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, *measured(text)) for doc_id, text in rows
    )


def test_each_failed_rule_sets_its_own_bit(spark):
    passing_texts = [
        GOOD_TEXT,
        prose(5, 50),
        " ".join([prose(2, 25)] * 2 + [prose(3, 50)]),
    ]
    metrics_df = quality.build_quality_metrics(
        documents(spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), *passing_texts])))
    )
    expected = [1 << list(quality.RULES).index(rule) for rule in LOW_QUALITY_TEXTS] + [
        0
    ] * len(passing_texts)
    assert [row["failure_bits"] for row in sorted(metrics_df.collect())] == expected


def test_policies_and_ablations_require_only_metrics(spark):
    texts = [
        GOOD_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        LOW_QUALITY_TEXTS["too_short"].upper(),
    ]
    metrics_df = quality.build_quality_metrics(documents(spark, list(enumerate(texts))))
    accepted_counts = {
        policy.version: quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in quality.POLICIES
    }
    assert accepted_counts == {"base-1": 7, "standard-1": 2, "strict-1": 1}

    report = {
        row[:2]: row[2:] for row in quality.compute_ablations(metrics_df).collect()
    }
    assert report["standard-1", "too_short"] == (True, 2, 2, 1, 49, 1)
    assert report["base-1", "too_short"] == (True, 7, 2, 2, 98, 1)
    assert report["base-1", "shouting"] == (False, 7, 2, 1, 80, 1 << 7)


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [-1, -1, -2, -2, 2**63 - 1, None]), ([], [])]
)
def test_filter_keeps_full_rows_without_python_udf_or_shuffle(
    spark, tmp_path, rows, kept
):
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    accepted_df = quality.filter_accepted(docs_df)
    assert (
        accepted_df.columns == docs_df.columns
        and sorted((row[0] for row in accepted_df.collect()), key=repr) == kept
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(accepted_df))
