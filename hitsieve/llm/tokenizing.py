"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hitsieve.llm.expressions import text_or_empty
from hitsieve.llm.words import concatenated_ranges, dictionary_encode, rebatch_by_size

BLOCK_BYTES = 4 * 1024 * 1024
REMEMBERED_WORDS = 350_000
WORDS_PER_CALL = 256
TEXTS_PER_CALL = 128


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, separator_id: int
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start`` (document offset), ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids. Every document ends with ``separator_id``, so null or empty
    text yields only the separator. Only documents longer than ``capacity`` are split, and only their first
    piece can be shorter than that. Each row is a separate document, even if its id is null or duplicated.
    """
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, BLOCK_BYTES):
            if "encoder" not in state.value:
                state.value["encoder"] = BlockEncoder(state.value["definition"])
            ids, counts = state.value["encoder"].encode(block["text"])
            ids = np.insert(ids, np.cumsum(counts), separator_id)
            counts = counts + 1
            piece_counts = -(-counts // capacity)
            row_indices = np.repeat(np.arange(len(block)), piece_counts)
            piece_indices = concatenated_ranges(
                np.zeros(len(block), np.int64), piece_counts
            )
            ends = (
                counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": _to_binary_array(
                        ids.astype("<u4", copy=False),
                        4 * np.append(0, np.cumsum(lengths)),
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class BlockEncoder:
    """Tokenizer wrapper that caches token ids per word and returns the same ids as encoding the full texts.

    A byte-level tokenizer never merges across the start of a whitespace run, so texts can be split there.
    Other tokenizers bypass the cache and encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Default to a single-threaded tokenizer because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = (
            _token_byte_lengths(config) if _splits_at_white_space(config) else None
        )
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, np.uint32)
        self.id_edges = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.token_bytes is None:
            return self._encode_each(texts.to_pylist())
        words, word_offsets = _pretokenize(texts)
        # The cache is in first-seen order, so truncating it tends to keep the frequent words.
        n_cached = min(len(self.words), REMEMBERED_WORDS)
        self.words, word_indices = dictionary_encode(
            pa.concat_arrays([self.words[:n_cached], words])
        )
        new_ids, new_offsets = self._encode_words(self.words[n_cached:])
        self.ids = np.append(self.ids[: self.id_edges[n_cached]], new_ids)
        self.id_edges = np.append(
            self.id_edges[:n_cached], self.id_edges[n_cached] + new_offsets
        )

        starts = self.id_edges[word_indices[n_cached:]]
        counts = np.diff(self.id_edges)[word_indices[n_cached:]]
        token_offsets = np.append(0, np.cumsum(counts))[word_offsets]
        return self.ids[concatenated_ranges(starts, counts)], np.diff(token_offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the per-word offsets into them.

        Tokenizer calls are expensive, so words are concatenated at safe boundaries and their offsets are
        recovered from the token byte lengths.
        """
        data, offsets = _get_data_and_offsets(words)
        splits = offsets[
            ~_find_safe_boundaries(data)[offsets]
            | (np.arange(len(offsets)) % WORDS_PER_CALL == 0)
        ]
        ids, _ = self._encode_each(
            [data[start:stop].tobytes().decode() for start, stop in pairwise(splits)]
        )
        return ids, np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        ).astype(np.int32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[i : i + TEXTS_PER_CALL] for i in range(0, len(texts), TEXTS_PER_CALL)
        )
        encoded = chain.from_iterable(
            map(
                partial(self.tokenizer.encode_batch_fast, add_special_tokens=False),
                batches,
            )
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encoded]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )


def _splits_at_white_space(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = config["added_tokens"]
    spans_whitespace = any(
        tok["lstrip"] or tok["rstrip"] or re.search(r"\s", tok["content"])
        for tok in added_tokens
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or spans_whitespace
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. The vocabulary encodes each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offset into them plus a final end offset."""
    data, text_offsets = _get_data_and_offsets(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[text_offsets] = True
    word_boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return _to_binary_array(data, word_boundaries), np.searchsorted(
        word_boundaries, text_offsets
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or line feed follows a visible character.

    The mask has one extra entry for the end offset.
    """
    spaces = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    # Every non-ASCII whitespace character has one of these values as its second-to-last byte.
    may_follow_whitespace = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], (0x80, 0x81, 0x9A, 0xC2)
    )
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[spaces[~may_follow_whitespace]] = True
    return is_safe


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
