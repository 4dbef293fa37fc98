"""Score texts with a backoff n-gram model trained on the same corpus, at any scale.

Texts are tokenized once and stored in size-bounded blocks. The model is fully distributed: each block fetches
the corpus-wide counts of only its own n-grams (:mod:`~hitsieve.llm.count_exchange`), builds the reachable
states and arcs (:mod:`~hitsieve.llm.automaton`), and runs its texts through that automaton. No word or n-gram
is pruned.

Tokens are the words, with A-Z lowercased, followed by one end token. A null or empty text has only the end
token. Every row is scored in full, and training rows are not deduplicated by text or id. Without training
rows, every token is out of vocabulary and every score is 0. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from hitsieve.functions.matrices import to_lists
from hitsieve.llm.automaton import END, NgramAutomaton, Ngrams, Smoothing, list_ngrams
from hitsieve.llm.count_exchange import (
    REQUEST_SCHEMA,
    build_count_responses,
    pack,
    build_count_requests,
    extract_totals,
    unpack,
)
from hitsieve.llm.words import rebatch_by_size, split_words
from hitsieve.sources.scratch import materialize, new_scratch_path

# Words are identified by 64-bit hashes. Longer n-grams keep this many bits beyond those needed to index the
# corpus's tokens, so the hash collision rate stays at about one in a million for any corpus size.
SPARE_BITS = 20
BLOCKS_PER_BUCKET = 2

_END_HASH = np.uint64(0x5851F42D4C957F2D)
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class NgramScorer:
    """Scores texts with a distributed n-gram model.

    Each task holds a block of about ``block_bytes`` of text or a shard of about ``shard_keys`` n-grams.
    """

    order: int = 3
    smoothing: Smoothing = Smoothing()
    block_bytes: int = 6 * 1024 * 1024
    shard_keys: int = 1_500_000

    def score(self, docs: DataFrame, is_training: Column) -> DataFrame:
        """Train on the rows where ``is_training`` is true, then score all rows.

        Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the
        corpus-wide ``train_tokens``, and the text's log10 probability under the unigram model (``base_score``)
        and the full model (``score``).
        """
        blocks = self._blocks(docs, is_training)
        smoothing = self.smoothing
        order = self.order
        total_tokens, train_tokens = (
            n or 0 for n in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
        )
        key_bits = min(64, total_tokens.bit_length() + SPARE_BITS)
        num_shards = math.ceil(total_tokens / self.shard_keys)
        unigram_responses = materialize(
            _fetch_ngram_counts(blocks, range(1, 2), key_bits, num_shards),
            "word-counts",
        )
        vocab_size = unigram_responses.agg(F.sum("counted_keys")).first()[0] or 0

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens, lengths, levels = _decode_block(block, order)
            totals = [
                extract_totals(_ngram_keys(levels, n, key_bits), responses, n)
                for n in range(1, order + 1)
            ]
            word_probabilities = smoothing.word_probabilities(
                totals[0], train_tokens, vocab_size
            )
            log_probs = NgramAutomaton(
                levels, totals, word_probabilities, smoothing
            ).walk(tokens)
            starts = np.cumsum(lengths) - lengths
            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "held_out": block["held_out"][0].values,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        totals[0][tokens] > 0, starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(lengths), train_tokens),
                    "base_score": np.add.reduceat(
                        np.log10(word_probabilities)[tokens], starts
                    ),
                    "score": np.add.reduceat(log_probs, starts),
                }
            )

        responses = unigram_responses.union(
            _fetch_ngram_counts(blocks, range(2, order + 1), key_bits, num_shards)
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )

    def _blocks(self, docs: DataFrame, is_training: Column) -> DataFrame:
        block_bytes = self.block_bytes

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_size(batches, block_bytes):
                words = split_words(block["text"])
                lengths = words.per_text.astype(np.int64) + 1
                yield pa.record_batch(
                    {
                        "doc_ids": to_lists(block["doc_id"], [len(block)]),
                        "held_out": to_lists(block["held_out"], [len(block)]),
                        "lengths": [lengths],
                        "word_hashes": [
                            np.append(_END_HASH, words.hashes).astype("<u8").tobytes()
                        ],
                        "tokens": [
                            pack(
                                np.insert(words.ids + 1, np.cumsum(words.per_text), END)
                            )
                        ],
                        "n_tokens": [lengths.sum()],
                        "train_tokens": [
                            lengths[
                                ~block["held_out"].to_numpy(zero_copy_only=False)
                            ].sum()
                        ],
                    }
                )

        held_out = ~coalesce(is_training, lit(False))
        texts = docs.select(
            col("doc_id").cast("long"), held_out.alias("held_out"), "text"
        )
        schema = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, word_hashes binary, tokens binary"
        blocks = texts.mapInArrow(
            tokenize, f"{schema}, n_tokens long, train_tokens long"
        )
        estimated_blocks = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) / block_bytes
        return _write_bucketed(
            blocks.withColumn("block", monotonically_increasing_id()), estimated_blocks
        )


def _write_bucketed(blocks: DataFrame, estimated_blocks: float) -> DataFrame:
    """Write the blocks to shared scratch storage as a bucketed table, so only the count responses are shuffled.

    Spark reads bucketing metadata only from its catalog. The entry can be dropped once the scan is planned.
    """
    spark = blocks.sparkSession
    name = f"hitsieve_blocks_{uuid.uuid4().hex}"
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_blocks / BLOCKS_PER_BUCKET),
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    blocks.write.bucketBy(num_buckets, "block").saveAsTable(
        name, format="parquet", path=new_scratch_path(spark, "blocks")
    )
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def _fetch_ngram_counts(
    blocks: DataFrame, orders: range, key_bits: int, num_shards: int
) -> DataFrame:
    """Fetch the corpus-wide counts of each block's n-grams of the given orders."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            _, _, levels = _decode_block(block, orders.stop - 1)
            for order in orders:
                keys = _ngram_keys(levels, order, key_bits)
                counts = levels[order - 1].counts
                yield build_count_requests(
                    block["block"][0].as_py(), order, keys, counts, num_shards
                )

    return build_count_responses(
        blocks.drop("doc_ids").mapInArrow(emit_requests, REQUEST_SCHEMA)
    )


def _decode_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, list[Ngrams]]:
    """Decode a stored block into its tokens, text lengths and n-grams."""
    tokens = unpack(block["tokens"][0]).astype(np.int32)
    lengths = block["lengths"][0].values.to_numpy()
    is_training = np.repeat(
        ~block["held_out"][0].values.to_numpy(zero_copy_only=False), lengths
    )
    word_hashes = np.frombuffer(block["word_hashes"][0].as_py(), "<u8")
    return tokens, lengths, list_ngrams(tokens, is_training, word_hashes, order)


def _ngram_keys(levels: list[Ngrams], order: int, key_bits: int) -> np.ndarray:
    unused_bits = np.uint64(0 if order == 1 else 64 - key_bits)
    return levels[order - 1].hashes >> unused_bits << unused_bits
