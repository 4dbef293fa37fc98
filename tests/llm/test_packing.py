"""Tests for tokenization against the reference tokenizer and for lossless packing. All texts are synthetic."""

import os
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hitsieve.llm import tokenizing
from hitsieve.llm.genetic import Island
from hitsieve.llm.packing import SequencePacker, assemble_sequences
from hitsieve.llm.tokenizing import BlockEncoder, tokenize_pieces
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, prose

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0    　'sé1.ßà中\N{COOKIE}",
    "  ",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_and_tokenizer(name):
    path = tokenizer_path(name)
    return BlockEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    ids, counts = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    encoder, tokenizer = encoder_and_tokenizer("byte_bpe_50k.json")
    for text in (prose(seed, 300, vocabulary=200) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_round_trips_every_document(spark):
    rows = (
        [(doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(400)]
        + [(400, " a" * 255), (401, " a" * 256)]
        + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_pieces(
        documents(spark, rows), tokenizer_path(), capacity=256, separator_id=0
    )
    packed_df = SequencePacker(capacity=256, pool_size=500).pack(
        pieces_df.withColumn("offset", lit("replaced"))
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:3],
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]].tolist(),
        )
        for row in packed_df.collect()
    ]

    expected = []
    for doc_id, text in rows:
        ids = encoder_and_tokenizer("byte_bpe_50k.json")[1].encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        ends = range(len(ids), 0, -256)[::-1]
        expected += [
            (doc_id, piece, max(0, end - 256), ids[max(0, end - 256) : end])
            for piece, end in enumerate(ends)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(piece[3]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= total_tokens / 256 + 5


def test_packing_balances_duplicates_across_pools_and_ignores_input_order_and_partitioning(
    spark,
):
    piece_rows = [(0, 0, 30)] * 300 + [
        (doc_id, 0, 1 + doc_id * 37 % 100) for doc_id in range(1, 301)
    ]

    def pack(rows, partitions):
        pieces_df = spark.createDataFrame(
            rows, "doc_id long, piece int, length long"
        ).repartition(partitions)
        return sort_rows(
            SequencePacker(capacity=100, pool_size=100, epochs=2)
            .pack(pieces_df)
            .collect()
        )

    packed = pack(piece_rows, 2)
    pool_sizes = defaultdict(int)
    for *_, sequence_id, _ in packed:
        pool_sizes[sequence_id // 100] += 1
    assert (
        list(pool_sizes.values()) == [100] * 6 and pack(piece_rows[::-1], 5) == packed
    )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    rng = np.random.default_rng(0)
    pairs = rng.integers(260, 370, (80, 2))
    island = Island(np.append(pairs, 1000 - pairs.sum(axis=1)), 1000, rng)
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, births=300)[0]
    assert np.bincount(best, island.sizes).max() <= 1000
    assert 80 <= island.cost(best)[0] < island.cost(initial_population[0])[0]


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        SequencePacker()
        .pack(tokenize_pieces(documents(spark, []), tokenizer_path(), 2048, 0))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces"):
        SequencePacker(capacity=8).pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long")
        )
