"""Tests for JaccardJoin against a brute-force all-pairs comparison. All texts are synthetic."""

import itertools
from fractions import Fraction
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitsieve.llm.count_tree import CountTree
from hitsieve.llm.near_duplicates import JaccardJoin
from hitsieve.llm.words import shingle_sets
from tests.brute_force import pieces
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    edit_random_words,
    lower_words,
    prose,
)


@cache
def shingles(text):
    words = lower_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_similar(left, right, threshold=Fraction(3, 4)):
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def linked(rows):
    pairs = itertools.combinations(range(len(rows)), 2)
    return [
        (a, b)
        for a, b in pairs
        if is_similar(shingles(rows[a][1]), shingles(rows[b][1]))
    ]


def expected_components(rows):
    for component in pieces(range(len(rows)), linked(rows)):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], len(shingles(rows[i][1])), component_id) for i in component
        )


def make_edge_case_rows():
    """Build rows with near-duplicates around the threshold, a chain, boilerplate, exact ties and many duplicates."""
    base = prose("base", 120)
    passage = prose("passage", 60)
    long_text = prose("chain", 500).split()
    texts = (
        [edit_random_words(base, seed, 1 + seed % 5) for seed in range(70)]
        + [base] * 40
        + [base.upper().replace("É", "é")]
    )
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {prose(seed, 4 + seed)}" for seed in range(30)]
    texts += [prose("tie", count) for count in (44, 34, 26)] + [
        "a b",
        "A\tb",
        "a b c",
        "one",
        "",
        " ",
    ]
    return (
        list(enumerate(texts))
        + EDGE_CASE_ROWS
        + [(None, base), (7, prose("second", 79))]
    )


@pytest.mark.parametrize("tile_shingles", [500_000, 4000])
def test_components_match_brute_force(spark, tile_shingles):
    components_df = JaccardJoin(tile_shingles=tile_shingles).components(
        documents(spark, make_edge_case_rows())
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        expected_components(make_edge_case_rows())
    )


def test_finds_all_similar_pairs_of_distinct_texts_without_broadcast(
    spark, as_if_large
):
    rows = [row for row in make_edge_case_rows()[:180] if row[0] % 2]
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    distinct = sorted((doc_id, text) for text, doc_id in first_id_by_text.items())
    pairs_df, membership_df = JaccardJoin(tile_shingles=2000).pairs(
        documents(spark, rows)
    )
    assert sorted(pairs_df.collect()) == [
        (distinct[a][0], distinct[b][0]) for a, b in linked(distinct)
    ]
    assert sorted(membership_df.collect()) == [
        (doc_id, first_id_by_text[text]) for doc_id, text in rows
    ]


def test_deduplicate_keeps_one_full_row_per_component(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    components = (
        [rows[i] for i in component]
        for component in pieces(range(len(rows)), linked(rows))
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = (
        min(component, key=lambda row: (row[0] is None, row[0]))
        for component in components
    )
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_components_handle_empty_input_and_null_texts(spark, rows):
    assert sort_rows(JaccardJoin().components(documents(spark, rows)).collect()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=60),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
@settings(deadline=None, database=None, derandomize=True)
def test_count_tree_links_match_brute_force(sets, threshold):
    tree = CountTree(
        [np.array(sorted(shingle_set), np.uint64) for shingle_set in sets], threshold
    )
    indices = range(len(sets))
    pairs = [
        (a, b)
        for a, b in itertools.combinations(indices, 2)
        if is_similar(sets[a], sets[b], threshold)
    ]
    assert sorted(tuple(sorted(link)) for link in tree.links()) == pairs
    spanning_links = list(tree.spanning_links(np.arange(len(sets))))
    assert sorted(map(sorted, pieces(indices, spanning_links))) == sorted(
        map(sorted, pieces(indices, pairs))
    )


def test_count_tree_prunes_unrelated_sets_and_verifies_near_duplicates_at_linear_cost():
    texts = [prose(seed, 200) for seed in range(300)] + [
        edit_random_words(prose(0, 200), seed, 1) for seed in range(300)
    ]
    tree = CountTree(shingle_sets(pa.array(texts), 5), Fraction(3, 4))
    with patch.object(tree, "_verified", wraps=tree._verified) as verify_spy:
        assert len(list(tree.spanning_links(np.arange(600)))) == 300
    assert sum(len(call.args[1]) for call in verify_spy.call_args_list) < 5 * 300
